"""roadpulse: road-safety event analytics on Apache Spark.

The library ingests landed GeoJSON feed responses and a historic CSV export,
keeps one current row per event key in a versioned Parquet table (batch or
Structured Streaming upserts), and reports on that table with plain
DataFrame functions built from Spark's own operators.

Layout:

* ``roadpulse.schema``     canonical column names and Spark schemas
* ``roadpulse.functions``  Column expressions (parsing, exact percentages, geo math)
* ``roadpulse.sources``    readers and writers (Parquet tables, GeoJSON, CSV, table versions)
* ``roadpulse.operators``  DataFrame -> DataFrame operators (normalise, merge, reports, quality, geo)
* ``roadpulse.plans``      jobs of (spark, tables_dir) that read the tables and run operators
* ``roadpulse.streaming``  Structured Streaming ingestion and maintained aggregates
"""

__version__ = "0.1.0"
