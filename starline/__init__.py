"""Dimensional ETL on Spark.

Reads raw JSON log lines, song metadata files, event CSV files, arrival
records, a SAS value-label program and city CSVs; shapes them into star
schemas and query-shaped lookup tables; loads them with append, reload and
keyed-upsert semantics; writes partitioned Parquet; checks data quality; and
answers analytical questions over two models: music listening activity and
international travel arrivals.

Subpackages:

* ``functions`` - column expressions (time, keys, SAS dates, text rules).
* ``sources``   - readers and parsers for every raw input.
* ``operators`` - reusable table operators (merges, sequence ids, joins,
  sinks, quality checks, profiling, distributed fill-forward).
* ``plans``     - the models: music star variants, listening lookups,
  travel warehouse, incremental loads, reports, and named jobs.
* ``streaming`` - the continuous music fact load.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
