"""cinerank: ratings analytics and collaborative-filtering recommendations on Spark.

The package is a set of functions that take and return DataFrames:

* ``sources``    declared schemas, Parquet/CSV readers and a versioned table store
* ``functions``  column expressions shared by the jobs (parsing, validation, vectors)
* ``operators``  the analytics: statistics, search, rating updates, scoring, top-k
* ``plans``      multi-step jobs that train, publish and refresh (ALS, feeds, nightly)
* ``streaming``  Structured Streaming ingestion of rating clicks
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
