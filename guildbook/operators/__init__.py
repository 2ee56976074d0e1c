"""Batch operators that apply the service's business rules to DataFrames of requests.

An operator takes a snapshot and requests with a unique ``seq``, and returns a ``Change``. The
result is equivalent to applying the requests serially in seq order. Rejected requests are no-ops.
"""
