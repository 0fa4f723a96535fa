"""Collector jobs over stored comment-thread pages and the seen set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxpop.operators import collector as ops
from voxpop.operators.poller import missed_by_poller as replay_missed
from voxpop.operators.chains import page_chain_walk as walk_chains
from voxpop.schemas import THREAD_PAGE
from voxpop.sources.tables import read_table, table_path


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Thread pages read with the declared nested schema."""
    return spark.read.schema(THREAD_PAGE).parquet(table_path(root, "thread_pages"))


def _seen(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seen_comments")


def thread_page_scan(spark: SparkSession, root: str) -> DataFrame:
    return ops.thread_page_scan(read_pages(spark, root))


def required_field_split(spark: SparkSession, root: str) -> DataFrame:
    return ops.required_field_split(read_pages(spark, root))


def comment_flatten(spark: SparkSession, root: str) -> DataFrame:
    return ops.comment_flatten(read_pages(spark, root))


def html_unescape(spark: SparkSession, root: str) -> DataFrame:
    return ops.html_unescape_items(read_pages(spark, root))


def strip_tags(spark: SparkSession, root: str) -> DataFrame:
    return ops.strip_tags_items(read_pages(spark, root))


def new_comments_only(spark: SparkSession, root: str) -> DataFrame:
    return ops.new_comments_only(ops.comment_flatten(read_pages(spark, root)), _seen(spark, root))


def latest_comments(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    return ops.latest_comments(read_pages(spark, root), n)


def ingest_running_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.ingest_running_count(read_pages(spark, root), _seen(spark, root))


def seen_set_update(spark: SparkSession, root: str) -> DataFrame:
    return ops.seen_set_update(_seen(spark, root), read_pages(spark, root))


def like_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.like_growth(read_pages(spark, root))


def page_chain_walk(spark: SparkSession, root: str) -> DataFrame:
    return walk_chains(read_pages(spark, root))


def missed_by_poller(spark: SparkSession, root: str) -> DataFrame:
    return replay_missed(read_pages(spark, root))


def comment_collection(spark: SparkSession, root: str) -> DataFrame:
    """New, clean, deduplicated comment records from the stored pages (no side effects)."""
    return ops.collect_new_comments(read_pages(spark, root), _seen(spark, root))


# Expected-result SQL (DuckDB) for the same results, used by the tests.
_ITEMS_SQL = """
    SELECT page_id, video_id, fetched_at, page_token, next_page_token,
           UNNEST(items) AS item, UNNEST(range(len(items))) AS pos
    FROM thread_pages WHERE items IS NOT NULL AND len(items) > 0
"""

THREAD_PAGE_SCAN_SQL = f"""
SELECT page_id, CAST(pos AS INTEGER) AS position, video_id, fetched_at, page_token, next_page_token,
       item.id AS thread_id, item.snippet.videoId AS item_video_id,
       item.snippet.totalReplyCount AS reply_count,
       item.snippet.topLevelComment.snippet.authorDisplayName AS author,
       item.snippet.topLevelComment.snippet.textDisplay AS text_display,
       item.snippet.topLevelComment.snippet.publishedAt AS published_at,
       item.snippet.topLevelComment.snippet.updatedAt AS updated_at,
       item.snippet.topLevelComment.snippet.likeCount AS like_count
FROM ({_ITEMS_SQL})
"""

REQUIRED_FIELD_SPLIT_SQL = f"""
SELECT page_id, position, thread_id AS id,
       thread_id IS NOT NULL AND author IS NOT NULL AND text_display IS NOT NULL
         AND published_at IS NOT NULL AND like_count IS NOT NULL AS accepted,
       NULLIF(concat_ws(',',
         CASE WHEN thread_id IS NULL THEN 'id' END,
         CASE WHEN author IS NULL THEN 'authorDisplayName' END,
         CASE WHEN text_display IS NULL THEN 'textDisplay' END,
         CASE WHEN published_at IS NULL THEN 'publishedAt' END,
         CASE WHEN like_count IS NULL THEN 'likeCount' END), '') AS reason
FROM ({THREAD_PAGE_SCAN_SQL})
"""

COMMENT_FLATTEN_SQL = f"""
SELECT page_id, position, fetched_at, 'comment' AS type, thread_id AS id, published_at, author,
       text_display AS text, like_count, video_id
FROM ({THREAD_PAGE_SCAN_SQL})
WHERE thread_id IS NOT NULL AND author IS NOT NULL AND text_display IS NOT NULL
  AND published_at IS NOT NULL AND like_count IS NOT NULL
"""

NEW_COMMENTS_ONLY_SQL = f"""
SELECT * FROM ({COMMENT_FLATTEN_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM seen_comments s WHERE s.comment_id = f.id)
"""

LIKE_GROWTH_SQL = f"""
SELECT id,
       arg_min(video_id, (fetched_at, page_id, position)) AS video_id,
       count(*) AS fetches,
       arg_min(like_count, (fetched_at, page_id, position)) AS first_likes,
       arg_max(like_count, (fetched_at, page_id, position)) AS last_likes,
       CAST(arg_max(like_count, (fetched_at, page_id, position))
            - arg_min(like_count, (fetched_at, page_id, position)) AS INTEGER) AS gained
FROM ({COMMENT_FLATTEN_SQL}) GROUP BY id
"""

SEEN_SET_UPDATE_SQL = f"""
WITH both_sources AS (
  SELECT comment_id, video_id, seen_at FROM seen_comments
  UNION ALL SELECT id, video_id, fetched_at FROM ({COMMENT_FLATTEN_SQL}))
SELECT comment_id, min(seen_at) AS seen_at,
       arg_min(video_id, seen_at) FILTER (WHERE video_id IS NOT NULL) AS video_id
FROM both_sources GROUP BY comment_id
"""

LATEST_COMMENTS_SQL = f"""
WITH firsts AS (
  SELECT * FROM ({COMMENT_FLATTEN_SQL})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id, position) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id
                               ORDER BY CAST(published_at AS TIMESTAMPTZ) DESC, id) AS rnk,
         count(*) OVER (PARTITION BY video_id) AS n
  FROM firsts)
SELECT video_id, CAST(least(n, 30) - rnk + 1 AS INTEGER) AS position, id, published_at, author, text,
       like_count
FROM ranked WHERE rnk <= 30
"""

INGEST_RUNNING_COUNT_SQL = f"""
WITH firsts AS (
  SELECT video_id, id, arg_min(page_id, (fetched_at, page_id)) AS page_id
  FROM ({COMMENT_FLATTEN_SQL}) f
  WHERE NOT EXISTS (SELECT 1 FROM seen_comments s WHERE s.comment_id = f.id)
  GROUP BY video_id, id),
gained AS (SELECT page_id, count(*) AS new_comments FROM firsts GROUP BY page_id)
SELECT p.video_id, p.page_id, p.fetched_at, coalesce(g.new_comments, 0) AS new_comments,
       sum(coalesce(g.new_comments, 0)) OVER (PARTITION BY p.video_id ORDER BY p.fetched_at, p.page_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM thread_pages p LEFT JOIN gained g USING (page_id)
"""
