"""Movie catalogue and rating analytics on Apache Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``cinelytics.sources``   - typed loading of the catalogue, genre tags, ratings
  and raw delimited deliveries (CSV, Parquet, text), plus sinks.
* ``cinelytics.functions`` - column expressions (profit, periods, UTC calendar
  arithmetic, word counts, tokens).
* ``cinelytics.operators`` - reusable relational building blocks: skew-aware
  joins, arg-max style aggregates, top-k, sketches, graph iterations.
* ``cinelytics.plans``     - the analytical, data-quality, text and model jobs.
* ``cinelytics.streaming`` - Structured Streaming versions of the rating feeds.
* ``cinelytics.jobs``      - one ``(spark, data_dir)`` entry point per job.

Nothing here collects table-sized data to the driver or changes session
settings; every job is a Spark plan that scales with its inputs.
"""

__version__ = "0.1.0"
