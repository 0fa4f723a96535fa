"""Report jobs: score the stored topic's comments and aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxpop.operators import reports as ops
from voxpop.operators import phrases, rolling, topic, topics, waves
from voxpop.plans.tables import first_deliveries, scored_comments, scored_entities
from voxpop.session import new_work_dir
from voxpop.sources.tables import read_table


def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_summary(scored_comments(spark, root))


def sentiment_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_totals(scored_comments(spark, root))


def sentiment_over_time(spark: SparkSession, root: str, window: str = "1 hour") -> DataFrame:
    return ops.sentiment_over_time(scored_comments(spark, root), window)


def daily_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_sentiment_trend(scored_comments(spark, root))


def entity_rollup(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.entity_rollup(scored_entities(spark, root), k)


def emotion_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.emotion_profile(scored_comments(spark, root, emotions=True))


def top_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return ops.top_terms(scored_comments(spark, root), k)


def comment_search(spark: SparkSession, root: str, terms: tuple[str, ...] = ("fiodir", "kinebru"),
                   author: str | None = None, start: str | None = None, end: str | None = None,
                   min_likes: int = 0, n: int = 100) -> DataFrame:
    return ops.comment_search(first_deliveries(spark, root), list(terms), author, start, end, min_likes, n)


def most_liked_comments(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.most_liked_comments(scored_comments(spark, root), k)


def author_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.author_leaderboard(scored_comments(spark, root), k)


def emotion_over_time(spark: SparkSession, root: str) -> DataFrame:
    return ops.emotion_over_time(scored_comments(spark, root, emotions=True))


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return ops.entity_cooccurrence(scored_comments(spark, root, entities=True))


def entity_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.entity_trend(scored_entities(spark, root))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_authors(first_deliveries(spark, root))


def approx_like_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_quantiles(first_deliveries(spark, root), "like_count",
                                ("p50_likes", "p90_likes", "p99_likes"), "int")


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lags = topic.ingest_lags(topic.dedup_by_id(read_table(spark, root, "comment_records")))
    return ops.approx_quantiles(lags, "lag", ("p50_lag", "p90_lag", "p99_lag"), "double")


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_top_terms(scored_comments(spark, root))


def entity_sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    return ops.entity_sentiment_shift(scored_entities(spark, root))


def author_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.author_activity_by_hour(scored_comments(spark, root))


def entity_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics.entity_topics(scored_comments(spark, root, entities=True))


def comment_waves(spark: SparkSession, root: str) -> DataFrame:
    return waves.comment_waves(scored_comments(spark, root))


def recurring_phrases(spark: SparkSession, root: str) -> DataFrame:
    return phrases.recurring_phrases(scored_comments(spark, root))


def rolling_audience(spark: SparkSession, root: str) -> DataFrame:
    """Commenters and likes of the last 28 days, per video and day, from newly stored summaries."""
    folder = new_work_dir(spark, "daily-summaries")
    rolling.store_summaries(first_deliveries(spark, root), folder, 0)
    return rolling.rolling_audience(spark, folder)


# Expected-result SQL (DuckDB) over the stored tables, registered as views named
# ``comments`` (comment table) and ``entities`` (entity table); used by the tests.
_LABELS = ("very negative", "negative", "neutral", "positive", "very positive")
_LABEL_COUNTS_SQL = ", ".join(f"count(*) FILTER (WHERE sentiment_label = '{l}') AS {l.replace(' ', '_')}"
                              for l in _LABELS)

SENTIMENT_SUMMARY_SQL = """
SELECT video_id, sentiment_label, count(*) AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY video_id) AS share,
       avg(sentiment_score) AS mean_score, avg(sentiment_magnitude) AS mean_magnitude,
       coalesce(sum(like_count), 0) AS total_likes
FROM comments GROUP BY video_id, sentiment_label
"""

DAILY_SENTIMENT_TREND_SQL = f"""
SELECT video_id, CAST(timezone('UTC', published_at) AS DATE) AS day, count(*) AS comments,
       count(sentiment_score) AS scored, avg(sentiment_score) AS mean_score,
       avg(sentiment_magnitude) AS mean_magnitude, {_LABEL_COUNTS_SQL}
FROM comments WHERE published_at IS NOT NULL GROUP BY ALL
"""

SENTIMENT_OVER_TIME_SQL = f"""
SELECT video_id, time_bucket(INTERVAL 1 HOUR, published_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS comments, count(sentiment_score) AS scored, avg(sentiment_score) AS mean_score,
       {_LABEL_COUNTS_SQL}
FROM comments WHERE published_at IS NOT NULL GROUP BY ALL
"""

ENTITY_ROLLUP_SQL = """
SELECT video_id, CAST(rnk AS INTEGER) AS rank, entity_name, entity_type, comments, mean_salience, mean_sentiment
FROM (SELECT video_id, entity_name, entity_type, count(DISTINCT id) AS comments,
             avg(entity_salience) AS mean_salience, avg(entity_sentiment_score) AS mean_sentiment,
             row_number() OVER (PARTITION BY video_id ORDER BY count(DISTINCT id) DESC,
                                entity_name, entity_type) AS rnk
      FROM entities GROUP BY video_id, entity_name, entity_type)
WHERE rnk <= 10
"""

TOP_TERMS_SQL = """
SELECT video_id, CAST(rnk AS INTEGER) AS rank, term, occurrences
FROM (SELECT video_id, term, count(*) AS occurrences,
             row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, term) AS rnk
      FROM (SELECT video_id, unnest(filtered_tokens) AS term FROM comments) GROUP BY video_id, term)
WHERE rnk <= 20
"""

MOST_LIKED_COMMENTS_SQL = """
SELECT video_id, CAST(rnk AS INTEGER) AS rank, id, author, like_count, sentiment_label
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC, id) AS rnk
      FROM comments WHERE like_count IS NOT NULL)
WHERE rnk <= 10
"""

AUTHOR_LEADERBOARD_SQL = """
SELECT video_id, CAST(rnk AS INTEGER) AS rank, author, comments, total_likes, mean_score
FROM (SELECT video_id, author, count(*) AS comments, coalesce(sum(like_count), 0) AS total_likes,
             avg(sentiment_score) AS mean_score,
             row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC,
                                coalesce(sum(like_count), 0) DESC, author) AS rnk
      FROM comments WHERE author IS NOT NULL GROUP BY video_id, author)
WHERE rnk <= 10
"""

EMOTION_OVER_TIME_SQL = """
SELECT video_id, day, emotion, comments, comments / sum(comments) OVER (PARTITION BY video_id, day) AS share
FROM (SELECT video_id, CAST(timezone('UTC', published_at) AS DATE) AS day, most_relevant_emotion AS emotion,
             count(*) AS comments
      FROM comments WHERE published_at IS NOT NULL AND most_relevant_emotion IS NOT NULL
      GROUP BY video_id, day, emotion)
"""

ENTITY_TREND_SQL = """
SELECT entity_name, entity_type, CAST(timezone('UTC', published_at) AS DATE) AS day,
       count(DISTINCT id) AS comments, avg(entity_sentiment_score) AS mean_sentiment,
       avg(entity_salience) AS mean_salience
FROM entities WHERE published_at IS NOT NULL GROUP BY ALL
"""

ENTITY_COOCCURRENCE_SQL = """
WITH e AS (SELECT DISTINCT id, entity_name, entity_type FROM entities)
SELECT a.entity_name AS name_a, a.entity_type AS type_a, b.entity_name AS name_b, b.entity_type AS type_b,
       count(*) AS comments
FROM e a JOIN e b ON a.id = b.id AND (a.entity_name < b.entity_name
     OR (a.entity_name = b.entity_name AND a.entity_type < b.entity_type))
GROUP BY ALL
"""

# Expected-result SQL (DuckDB) over the comment table as ``comments``, used by the tests.
SENTIMENT_TOTALS_SQL = """
SELECT grouping(video_id, day, sentiment_label), video_id, day, sentiment_label, count(*), count(DISTINCT author),
       avg(sentiment_score), coalesce(sum(like_count), 0)
FROM (SELECT *, CAST(timezone('UTC', published_at) AS DATE) AS day FROM comments) GROUP BY CUBE (video_id, day, sentiment_label)
"""

COMMENT_WAVES_SQL = """
WITH c AS (SELECT *, coalesce(published_at - lag(published_at) OVER w >= INTERVAL 30 MINUTE, true) AS new
           FROM comments WHERE published_at IS NOT NULL WINDOW w AS (PARTITION BY video_id ORDER BY published_at)),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY video_id ORDER BY published_at) AS wave FROM c)
SELECT video_id, min(published_at), max(published_at), count(*), count(DISTINCT author), avg(sentiment_score)
FROM n GROUP BY video_id, wave
"""
