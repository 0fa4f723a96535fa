"""voxpop: audience-opinion analytics over public video comments, on Spark.

The package collects comment threads, cleans and deduplicates them, scores
document sentiment, entity sentiment and 28 emotions for every comment, and
keeps a per-comment and a per-entity table current in batch and in Structured
Streaming.  Reports over those tables show how opinion varies by video, entity
and time.

Layout:
  sources/    readers: stored tables, the comment topic, the paged comment service
  functions/  column expressions: text cleaning, tokens, URLs, labels, lexicons
  operators/  DataFrame -> DataFrame building blocks
  plans/      batch jobs composed from operators
  streaming/  streaming jobs, stateful dedup and sinks
"""

__all__ = ["session"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
