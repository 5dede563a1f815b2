"""fleetmart: a Spark-native lake and warehouse for vehicle-fleet events.

Devices post JSON-lines files with vehicle positions and operating-period
events. fleetmart lands those files in a raw zone, parses and flattens them
into a raw table, builds a star schema (entity, organization, location and
date dimensions around an incrementally loaded event fact), runs the declared
data checks, and answers fleet questions such as the average distance
vehicles travel during an operating period.

Layout:

- ``functions``: column expressions (timestamp parsing, surrogate keys,
  calendar attributes, great-circle distance).
- ``sources``: file listing, raw-zone copies, JSON-lines parsing, table I/O.
- ``operators``: DataFrame -> DataFrame building blocks (flatten, stage,
  dimensions, fact, checks, interval and step operators).
- ``plans``: whole jobs, each a function of ``(spark, data_dir)`` that reads
  the input tables, writes what the job owns and returns its result.
- ``streaming``: Structured Streaming jobs (file ingest, windowed counts,
  sessions, latest positions).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
