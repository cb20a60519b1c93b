"""meterflow: taxi-trip ingestion and analytics on Apache Spark.

The package loads monthly trip files (CSV, gzip CSV, Parquet) and paged JSON
into typed tables, consolidates months into per-feed master tables with
file-level lineage and safe reruns, lays tables out by day partition and
cluster key, and answers trip questions with the DataFrame API.

Layout:

* ``feeds``      -- feed specifications: schemas, timestamp columns, month ranges.
* ``config``     -- session settings and shared work folders.
* ``sources``    -- readers: CSV/Parquet monthly files, JDBC, paged JSON API.
* ``functions``  -- column expressions: typing, time arithmetic, JSON flattening.
* ``operators``  -- reusable DataFrame operators: filters, lookup joins,
                    aggregates, table operations.
* ``plans``      -- the queries and pipelines built from those operators.
* ``streaming``  -- Structured Streaming loads and aggregates over arriving files.
"""

__version__ = "0.1.0"
