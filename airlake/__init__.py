"""airlake: flight-operations analytics on Spark.

The library turns landed flight CSV lines and two dimension tables into a
layered lake (Bronze raw rows, Silver punctuality rollups, a denormalised
Gold table), checks data quality, answers ranking and period-over-period
questions, fits delay regressions and forecasts many monthly series in
parallel.  Every step is a function from DataFrames to DataFrames, so
Catalyst plans, prunes and distributes the work.

Subpackages:

* ``sources``     -- reading the tables and landed CSV lines
* ``functions``   -- column expressions (parsing, NaN handling, exact rounding)
* ``operators``   -- rollups, joins, rankings, quality checks, sampling, OLS
* ``forecasting`` -- monthly series and the per-series automatic forecasters
* ``plans``       -- Bronze, Silver, Gold and relational loads, and the
                     ``(spark, source_dir)`` jobs that read a table folder
* ``streaming``   -- continuous ingest and rollups with checkpointed state
"""

__version__ = "0.1.0"
