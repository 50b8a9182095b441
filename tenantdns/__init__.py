"""tenantdns: a PySpark library that normalizes multi-tenant DNS query logs.

The library reads Parquet or space-delimited text DNS logs, collapses repeated
queries, attributes them to the identities and organizations that asked them,
cleans names, decodes times and category masks, flags blocked requests, sets bad
rows aside, and writes per-tenant gzip text files with rejects and metric points.
Every step is a function from DataFrames to a DataFrame built on Spark's own
column expressions, so Catalyst plans and distributes the whole job.
"""

__version__ = "0.1.0"
