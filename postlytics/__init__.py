"""Spark-native analytics for social-media posts.

The package ingests posts from CSV exports and JSON message streams, labels them with a
lexicon rule, upserts them into a keyed table, keeps count tables current and answers the
dashboard queries (volumes, top tags and authors, search, feeds, run metrics).

Layout:

* ``functions``  -- Column expressions (sentiment, hashtags, time parsing, JSON, formatting).
* ``sources``    -- readers and writers (Parquet tables, CSV exports, message folders).
* ``operators``  -- DataFrame -> DataFrame building blocks shared by batch and streaming.
* ``plans``      -- batch jobs composed from operators (report, reset, CSV load).
* ``streaming``  -- Structured Streaming jobs with replay-safe ``foreachBatch`` sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
