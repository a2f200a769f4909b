"""Energy and weather time-series jobs on Spark.

The package turns raw grid-operator records, production and weather files,
municipal feeds and building meter files into hourly tables, and computes
balances, buy advice, profiles and audits over them.  Every job is a chain of
DataFrame operations, so Catalyst plans it and the work runs on the executors.

Layout:

* ``functions`` -- column expressions (time parsing, units, rounding, bands).
* ``operators`` -- reusable DataFrame -> DataFrame steps (column cleaning,
  reshaping, resampling, deduplication, runs and gaps, ranking).
* ``sources``   -- readers and writers: input tables, raw landings, decoding,
  remote fetches and the table store.
* ``plans``     -- the end-to-end datasets, dashboard queries and audits.
* ``streaming`` -- continuous and incremental versions of the ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
