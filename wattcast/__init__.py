"""wattcast: hourly carbon-intensity forecasting for many grid areas on Spark.

The package lands raw energy exports, paged feed responses, station
observation files and weather-model blocks as typed hourly tables, aligns
them per area and hour, derives calendar and renewable features, fits and
backtests statistical and regression forecasters, and publishes seven-day
forecasts with quantiles. Every step is a DataFrame or SQL plan; Python runs
only inside grouped pandas functions where a recursion has no closed form.

Layout:

* ``sources``   typed reads and decoders for each landed input
* ``functions`` column expressions shared by all jobs (time parsing, calendar)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     jobs taking ``(spark, tables_dir)`` and returning a DataFrame
* ``sinks``     writers with replace-per-partition semantics
* ``streaming`` incremental versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
