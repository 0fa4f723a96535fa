"""Schemas, label sets and output column orders shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 emotion labels of the GoEmotions taxonomy (27 emotions plus neutral),
# in the column order of the comment and entity tables.  Ties between equal
# scores go to the label that comes first here.
EMOTIONS = (
    "neutral", "approval", "realization", "disapproval", "annoyance", "disappointment", "admiration", "anger", "optimism",
    "disgust", "sadness", "surprise", "amusement", "excitement", "embarrassment", "confusion", "fear", "desire", "caring",
    "joy", "curiosity", "nervousness", "pride", "relief", "remorse", "grief", "gratitude", "love",
)

# Five document and entity sentiment labels, from most negative to most positive.
SENTIMENT_LABELS = ("very negative", "negative", "neutral", "positive", "very positive")

# Named-entity types of the language service; the set is open.
ENTITY_TYPES = ("PERSON", "LOCATION", "ORGANIZATION", "EVENT", "WORK_OF_ART", "CONSUMER_GOOD", "OTHER")

# Fields of a comment-thread page as the paged comment service returns it.
TOP_LEVEL_SNIPPET = T.StructType([
    T.StructField("authorDisplayName", T.StringType()),
    T.StructField("textDisplay", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("likeCount", T.IntegerType()),
])
THREAD_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("videoId", T.StringType()),
        T.StructField("totalReplyCount", T.IntegerType()),
        T.StructField("topLevelComment", T.StructType([
            T.StructField("snippet", TOP_LEVEL_SNIPPET),
        ])),
    ])),
])
THREAD_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("next_page_token", T.StringType()),
    T.StructField("items", T.ArrayType(THREAD_ITEM)),
])

# A flat comment record as it travels through the relay and the topic.
COMMENT_FIELDS = ("type", "id", "published_at", "author", "text", "like_count", "video_id")
COMMENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("video_id", T.StringType()),
])

# Records of the comment topic, as a Kafka source returns them.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Relay request-log fields that are transport, not comment.
TRANSPORT_FIELDS = ("user_agent", "event", "url", "http", "received_at", "host", "log_version",
                    "@timestamp", "@version")

ENTITY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("salience", T.DoubleType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_magnitude", T.DoubleType()),
])
ENTITIES = T.ArrayType(ENTITY)

# Column orders of the two output tables.
COMMENT_BASE_COLUMNS = ("id", "type", "published_at", "author", "text", "like_count", "timestamp")
COMMENT_TABLE_COLUMNS = (
    *COMMENT_BASE_COLUMNS,
    "sentiment_score", "sentiment_magnitude", "sentiment_label", "filtered_tokens",
    "most_relevant_emotion", *EMOTIONS, "video_id", "error",
)
ENTITY_COLUMNS = (
    "entity_name", "entity_type", "entity_salience", "entity_sentiment_label",
    "entity_sentiment_score", "entity_sentiment_magnitude",
)
ENTITY_TABLE_COLUMNS = (
    *COMMENT_BASE_COLUMNS,
    "sentiment_score", "sentiment_magnitude", "sentiment_label", "filtered_tokens",
    *ENTITY_COLUMNS,
    "most_relevant_emotion", *EMOTIONS, "video_id", "error",
)

# Column types of the two output tables; every other column is a string.
_TABLE_TYPES = {
    "published_at": "timestamp", "timestamp": "timestamp", "like_count": "int", "filtered_tokens": "array<string>",
    **dict.fromkeys(("sentiment_score", "sentiment_magnitude", "entity_salience", "entity_sentiment_score",
                     "entity_sentiment_magnitude", *EMOTIONS), "double"),
}


def table_ddl(columns: tuple[str, ...]) -> str:
    """Schema text of comment-table or entity-table columns."""
    return ", ".join(f"`{c}` {_TABLE_TYPES.get(c, 'string')}" for c in columns)
