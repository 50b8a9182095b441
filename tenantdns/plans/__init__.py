"""Named queries over a dataset folder: each takes ``(spark, folder)`` and returns a DataFrame.

A dataset folder holds the tables side by side (``dns_queries``,
``dns_log_lines``, ``origin_identities``, ``tenant_routes``, ``excluded_orgs``,
``origin_candidates``, ``origin_types``) as Parquet or CSV.
"""
