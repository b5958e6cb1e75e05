"""smogcell: air-quality and road-traffic analytics on Spark.

The package turns landed PM2.5 readings and road-speed samples into validated,
deduplicated silver tables, derives an air quality index and a congestion index,
joins both feeds per ~1 km grid cell and UTC hour into a gold table, and computes
reports, data-quality views and a linear model of AQI on traffic.

Layout:

* ``smogcell.functions``  -- ``Column -> Column`` rules (keys, indices, time parsing).
* ``smogcell.operators``  -- ``DataFrame -> DataFrame`` operators (cleansing, gold,
  reports, quality, ingest shaping, model).
* ``smogcell.sources``    -- readers and writers (landing JSON, Parquet layers, catalog).
* ``smogcell.plans``      -- end-to-end jobs and named queries over a folder of tables.
* ``smogcell.streaming``  -- Structured Streaming versions of silver and gold.

Nothing runs at import time; every path is an argument.
"""

__version__ = "0.1.0"
