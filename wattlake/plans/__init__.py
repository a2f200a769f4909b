"""End-to-end datasets, dashboard queries and audits.

Each module holds DataFrame builders (frames in, frame out) and, for every
named query, a job function ``name(spark, data_dir, ...)`` that reads the raw
input tables from ``data_dir`` and returns the result as a DataFrame.
"""
