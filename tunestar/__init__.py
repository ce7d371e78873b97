"""tunestar: a Spark-native star-schema warehouse for music listening analytics.

Raw JSON activity logs and song-catalogue files are staged into typed tables,
turned into a song-play fact table with user, song, artist and time dimensions,
checked against the tables' declared rules, stored as bucketed and sorted
Parquet tables, and queried with built-in DataFrame operations.

Modules:

* ``tunestar.tables``       -- the seven table specifications (columns, rules, layout)
* ``tunestar.functions``    -- column expressions: epoch conversion, calendar parts, JSON values
* ``tunestar.sources``      -- raw file readers and the two JSON staging loaders
* ``tunestar.operators``    -- table rules (checks), identity keys, layouts, join helpers
* ``tunestar.plans``        -- star builds, analytics reports, warehouse and ETL runs
* ``tunestar.streaming``    -- Structured Streaming loaders and running reports
* ``tunestar.jobs``         -- ready-made ``(spark, data_dir)`` jobs over a folder of tables
* ``python -m tunestar``    -- command line: reset the warehouse, run the ETL, run a report
"""

__version__ = "0.1.0"
