"""kitchenload: Spark-native analytics for restaurant kitchen operations.

The library measures how concurrent demand and staffing affect the time an
order takes, across all stores at once.  Everything is a plain
``DataFrame -> DataFrame`` transformation so that Catalyst can push filters and
projections to the Parquet scans and pick join strategies by size.

Sub-packages
------------
sources    declared schemas, table readers, writers and the warehouse extracts
functions  column expressions: business clock, calendar, channels, stations
operators  generic building blocks: latest version, interval sweeps, slot
           overlap, imputation cascades, trimming, curves, k-means, linear models
plans      the analytical jobs, each a function ``(spark, data_dir, **params)``
streaming  Structured Streaming ingest and live kitchen metrics
"""

__version__ = "0.1.0"
