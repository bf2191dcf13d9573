"""pluvial: weather signals for marketing, built on Spark DataFrames.

The package turns landed hourly weather payloads into a scored daily table,
keeps that table current with append, replace and upsert loads, reports on
it, and joins it to ad-channel facts for the channel dashboard views.

Layout:

- ``pluvial.functions``  Column builders (rounding, scoring, text trimming).
- ``pluvial.sources``    Table readers with declared schemas, payload
                         decoding, request planning and the fetch source.
- ``pluvial.operators``  DataFrame -> DataFrame transforms: daily rollup,
                         reports, data-quality checks, channel metrics.
- ``pluvial.plans``      Whole jobs: loads that write tables, dashboard
                         refreshes, and one ``(spark, data_dir)`` entry per
                         query in ``pluvial.plans.jobs``.
- ``pluvial.streaming``  Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
