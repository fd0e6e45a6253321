"""tidemark: time-series telemetry analytics on Spark DataFrames.

The library loads single-measure and multi-measure CSV lines into typed
measurement tables, applies versioned upserts and retention, summarises
readings by time bucket, compares each source with its fleet, fills gaps on
regular grids (linear, carry-forward, constant, natural cubic spline), folds
series into threshold statistics and exports results as compressed,
optionally partitioned files that can be read back.

Every operator is an ordinary function over ``pyspark.sql.DataFrame``; the
plans are declared with the DataFrame API so Catalyst prunes columns, pushes
filters into the Parquet scan and chooses join strategies.
"""

__version__ = "0.1.0"
