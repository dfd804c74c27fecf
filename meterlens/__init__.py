"""meterlens: Spark-native analytics for building energy metering.

The library audits and cleans raw electricity, gas and water meter readings,
repairs gaps in hourly weather series, joins both with building attributes and
date-bounded tariffs, and computes consumption and cost rollups, efficiency
indicators, rankings, anomalies, correlations, regressions and chart-ready
distribution tables.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so the same code runs on a laptop or on a cluster.  The
layers are:

* ``meterlens.sources``   – declared schemas, table loaders, Parquet/CSV sinks
* ``meterlens.functions`` – column expressions (parsing, exact decimals, stats)
* ``meterlens.operators`` – DataFrame operators (cleaning, quality, enrichment,
  KPIs, statistics, models, time-series gaps)
* ``meterlens.plans``     – end-to-end jobs and the named queries over a folder
  of tables
* ``meterlens.streaming`` – incremental upsert and Structured Streaming jobs
"""

__version__ = "0.1.0"
