"""Operators over records of the comment topic.

A record's delivery order is (timestamp, partition, offset).  An id's *first
delivery* is its first record in that order; later redeliveries may carry
edits or higher like counts and are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxpop.schemas import COMMENT, COMMENT_FIELDS

ORDER_COLUMNS = ("timestamp", "partition", "offset")
# A payload is read as the only element of a list, between fixed marks: text after the
# object, a second object or a missing bracket then breaks the list or loses the end mark.
_BEFORE, _AFTER = '{"payload":[', '],"end":1}'
_WRAPPED = T.StructType([
    T.StructField("payload", T.ArrayType(COMMENT)), T.StructField("end", T.IntegerType()), T.StructField("flawed", T.StringType())])
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "flawed", "allowSingleQuotes": "false",
           "allowNonNumericNumbers": "false"}


def decode_value(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def envelope_decode(records: DataFrame) -> DataFrame:
    """Keep the payload as text and the record time; drop key, topic, partition and offset."""
    return records.select(decode_value(F.col("value")).alias("value"), F.col("timestamp"))


def parse_records(records: DataFrame) -> DataFrame:
    """Topic records with the payload decoded and parsed; keeps topic, partition and offset.

    Parsing is permissive about fields and strict about JSON: keys match
    case-sensitively, other keys are ignored, a wrongly typed or out-of-range
    field nulls only itself, and a payload that is not exactly one JSON object
    nulls every field.  ``corrupt`` holds the payload when it is not an object or
    a field had the wrong type.  The generator keeps the optimizer from copying
    the parser into every filter and column that reads a field.
    """
    decoded = records.select("topic", "partition", "offset", "timestamp", decode_value(F.col("value")).alias("value"))
    wrapped = F.from_json(F.concat(F.lit(_BEFORE), "value", F.lit(_AFTER)), _WRAPPED, _STRICT)
    parsed = decoded.select("*", F.explode(F.array(wrapped)).alias("_parsed"))
    comment = F.get("_parsed.payload", F.lit(0))
    is_object = F.coalesce((F.size("_parsed.payload") == 1) & comment.isNotNull() & (F.col("_parsed.end") == 1), F.lit(False))
    return parsed.select("topic", "partition", "offset", "timestamp", "value",
                         *[F.when(is_object, comment[name]).alias(name) for name in COMMENT_FIELDS],
                         F.when(~is_object | F.col("_parsed.flawed").isNotNull(), F.col("value")).alias("corrupt"),
                         is_object.alias("is_object"))


def comment_json_parse(records: DataFrame) -> DataFrame:
    """One row per record: the seven comment fields, the record time and ``corrupt``."""
    return parse_records(records).select(*COMMENT_FIELDS, "timestamp", "corrupt")


def delivery_order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def first_deliveries(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL id: the fields of its first delivery.

    A single aggregation keyed by id; ``min_by`` is computed partially before
    the shuffle, so each map task sends at most one row per id it holds.  The
    rows stay partitioned by id for later joins and groupings.
    """
    columns = (*COMMENT_FIELDS, "timestamp", *keep)
    record = F.struct(*[F.col(c) for c in columns if c != "id"])
    return (parsed.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min_by(record, delivery_order()).alias("r"))
            .select(*[F.col("id") if c == "id" else F.col(f"r.{c}").alias(c) for c in columns]))


def dedup_by_id(records: DataFrame) -> DataFrame:
    """Each comment id's first delivery from the topic."""
    return first_deliveries(parse_records(records))


def redelivered_comments(records: DataFrame) -> DataFrame:
    """Ids delivered more than once, with timing and like-count drift."""
    parsed = parse_records(records).where(F.col("id").isNotNull())
    return (parsed.groupBy("id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"),
                 F.min_by("like_count", delivery_order()).alias("first_like_count"),
                 F.max("like_count").alias("max_like_count"))
            .where(F.col("deliveries") >= 2))


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that cannot be keyed: NULL or missing id, or a payload that is not an object."""
    parsed = parse_records(records)
    return (parsed.where(F.col("id").isNull())
            .select("topic", "partition", "offset", "timestamp", F.col("value").alias("payload"),
                    F.when(F.col("is_object"), "missing id").otherwise("not an object").alias("reason")))


def hourly_ingest_volume(records: DataFrame) -> DataFrame:
    """Records and distinct comment ids per video and hour of ingest time."""
    parsed = parse_records(records)
    hour_start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / F.lit(3600)) * 3600)
    return (parsed.groupBy("video_id", hour_start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_ids")))


# Publish times in exactly the form yyyy-MM-ddTHH:mm:ssZ.
STRICT_PUBLISHED_AT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def ingest_lags(first: DataFrame) -> DataFrame:
    """video_id and lag (seconds from publication to the topic) for strictly dated comments."""
    published = F.try_to_timestamp(F.col("published_at"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    lag = (F.unix_micros("timestamp") - F.unix_micros(published)) / F.lit(1_000_000.0)
    return (first.where(F.col("published_at").rlike(STRICT_PUBLISHED_AT))
            .select("video_id", lag.alias("lag"))
            .where(F.col("lag").isNotNull()))


def comment_merge(existing: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Upsert a batch into a first-delivery table: only ids new to the table are inserted."""
    fresh = first_deliveries(parse_records(batch_records))
    inserted = fresh.join(existing.select("id"), "id", "left_anti")
    return existing.unionByName(inserted.select(*existing.columns))
