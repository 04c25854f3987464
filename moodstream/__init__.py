"""Sentiment analytics for short social posts on Spark.

Raw broker or subscription messages are parsed against a fixed post schema,
given an event time, scored with a lexicon and a small set of valence rules,
and appended to a day-partitioned results table. Monitoring reports read that
table. Every step is a plain DataFrame or Column function, so the same code
runs on batch tables and on Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
