"""Structured Streaming jobs for the service's business rules and reports.

Each job has two entry points. The first takes streaming DataFrames and returns a
``DataStreamWriter`` for the caller to set a trigger on and start. The second, named ``stream_...``,
backfills the job from stored tables and returns the published result once it has caught up.
Rerunning it with the same output incrementally processes the rows added since the last run.

The jobs must count every row, however late it arrives. That rules out watermarks, and without them
a state store grows without bound. The jobs therefore keep their state in Parquet tables, and each
micro-batch reads only the range it affects.
"""
