"""End-to-end jobs and named queries, with one module per domain.

A named query takes ``(spark, data_dir)``, where ``data_dir`` holds Parquet tables stored by name.
Queries that can be expressed in plain SQL have an equivalent in the matching ``_sql`` module.
"""
