"""Batch versions of the service's read queries, covering all users or servers.

Results are unordered and retain duplicates. Rows with no matching user or server are dropped,
as they are in the service.
"""
