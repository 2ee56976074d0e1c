"""Batch jobs: read a snapshot and requests, apply operators and publish the next snapshot.

Each job takes ``source`` and ``output`` directories and returns a report read back from the
published data. If ``output`` is omitted, the job writes to a new directory under
``spark.checkpoint.dir``. The source is never modified, and an output can be the next job's source.
"""
