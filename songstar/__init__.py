"""songstar: turn a music service's activity log and song catalog into
analytics tables with Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``songstar.sources``   read the raw inputs (JSON-lines, CSV, Parquet, JDBC)
* ``songstar.functions`` column expressions (epoch times, calendar parts, keys, casts)
* ``songstar.operators`` filters, joins, deduplication, numbering, dimension and
  fact builders, lookup tables, reports and data-quality checks
* ``songstar.sinks``     table loads: append, atomic replace, insert-if-absent,
  upsert, partitioned and bucketed writes
* ``songstar.plans``     end-to-end jobs and ready-made queries over a folder of
  input tables
* ``songstar.streaming`` incremental loads with Structured Streaming
"""

__version__ = "0.1.0"
