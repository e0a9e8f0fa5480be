"""quarry: PySpark jobs over text lines, access logs, price files, ratings, specimen records and trips.

Subpackages: `functions` (column expressions), `operators` (reusable DataFrame
operators), `sources` (readers and sinks), `plans` (the jobs, by domain) and
`streaming` (Structured Streaming versions of the count jobs).
"""
