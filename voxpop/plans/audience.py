"""Jobs on audiences, polling and the search index over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.functions.labels import sentiment_label
from voxpop.operators import audience, influence, polling, relay, scoring, search, topic
from voxpop.operators.registry import video_registry
from voxpop.plans.collector import read_pages
from voxpop.plans.enrichment import enrichment_backfill, lexicons
from voxpop.plans.tables import first_deliveries, scored_comments, scored_entities
from voxpop.session import new_work_dir
from voxpop.sources import topic as topic_source
from voxpop.sources.tables import read_table


def first_replies_of(spark: SparkSession, root: str) -> DataFrame:
    """Each reply as it was first seen on the stored reply pages."""
    return audience.first_replies(read_table(spark, root, "reply_pages"))


def reply_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every reply's sentiment against that of the comment it answers."""
    lex = lexicons(spark, root, entities=False, emotions=False)
    replies = scoring.doc_sentiment(first_replies_of(spark, root), lex)
    labelled = replies.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))
    return audience.reply_sentiment(labelled, scored_comments(spark, root))


def contested_comments(spark: SparkSession, root: str) -> DataFrame:
    """Which comments start an argument."""
    return audience.contested_comments(reply_sentiment(spark, root))


def sentiment_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each video's audience changed its mind most."""
    return audience.sentiment_turning_points(scored_comments(spark, root))


def shared_audience(spark: SparkSession, root: str) -> DataFrame:
    """The videos whose commenters overlap most with each video's own."""
    return audience.shared_audience(first_deliveries(spark, root))


def commenter_influence(spark: SparkSession, root: str) -> DataFrame:
    """The commenters who shape the discussion, by who answers whom."""
    return influence.commenter_influence(influence.given_answers(first_replies_of(spark, root), first_deliveries(spark, root)))


def video_opinion_report(spark: SparkSession, root: str) -> DataFrame:
    """One row of opinion for every watched video."""
    return audience.video_opinion_report(video_registry(read_table(spark, root, "watch_urls")),
                                         scored_comments(spark, root, emotions=True), scored_entities(spark, root))


def next_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Which comment page to request next for every watched video, and when."""
    return polling.next_page_requests(video_registry(read_table(spark, root, "watch_urls")), read_pages(spark, root))


def lost_comment_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Publish the comments that were marked as seen but never arrived, and list them."""
    folder = new_work_dir(spark, "recovery")
    lost = polling.lost_comments(read_pages(spark, root), read_table(spark, root, "seen_comments"),
                                 topic.parse_records(read_table(spark, root, "comment_records")), read_table(spark, root, "relay_events"))
    lost.write.parquet(f"{folder}/lost")
    stored = spark.read.parquet(f"{folder}/lost")
    topic_source.publish(relay.topic_records(relay.comment_json_encode(stored), topic_source.DEFAULT_TOPIC), record_folder=f"{folder}/records")
    return stored


def search_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the comment and entity tables as search documents and list them."""
    folder = new_work_dir(spark, "search-index")
    search.write_search_index(enrichment_backfill(spark, root), scored_entities(spark, root), folder=folder)
    return spark.read.schema("doc_id string, document string, index string").parquet(folder).select("index", "doc_id", "document")


# Expected-result SQL (DuckDB) over the comment table as ``comments`` and the stored tables, used by the tests.
SHARED_AUDIENCE_SQL = """
WITH a AS (SELECT DISTINCT video_id, author FROM comments WHERE video_id IS NOT NULL AND author IS NOT NULL),
n AS (SELECT video_id, count(*) AS authors FROM a GROUP BY video_id),
s AS (SELECT x.video_id, y.video_id AS other, count(*) AS shared
      FROM a x JOIN a y ON x.author = y.author AND x.video_id <> y.video_id GROUP BY ALL),
o AS (SELECT s.*, shared / (n.authors + m.authors - shared) AS overlap
      FROM s JOIN n ON n.video_id = s.video_id JOIN n m ON m.video_id = s.other)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY overlap DESC, other) AS rank, other, shared, overlap
FROM o QUALIFY rank <= 10
"""

SENTIMENT_TURNING_POINTS_SQL = """
WITH c AS (SELECT video_id, CAST(timezone('UTC', published_at) AS DATE) AS day, sentiment_score AS s FROM comments
           WHERE video_id IS NOT NULL AND published_at IS NOT NULL AND sentiment_score IS NOT NULL),
d AS (SELECT DISTINCT video_id, day FROM c),
p AS (SELECT d.video_id, d.day, count(*) FILTER (WHERE c.day < d.day) AS b, count(*) FILTER (WHERE c.day >= d.day) AS a,
             avg(s) FILTER (WHERE c.day < d.day) AS mb, avg(s) FILTER (WHERE c.day >= d.day) AS ma
      FROM d JOIN c USING (video_id) GROUP BY ALL HAVING b > 0),
q AS (SELECT *, (ma - mb) ** 2 * a * b / (a + b) ** 2 AS strength FROM p),
r AS (SELECT *, max(strength) OVER (PARTITION BY video_id) AS most FROM q)
SELECT video_id, day, b, a, mb, ma, CASE WHEN strength < 1e-12 THEN 0 ELSE strength END
FROM r WHERE strength >= most - 1e-12 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY day) = 1
"""

LOST_COMMENTS_SQL = """
WITH t AS (SELECT i.id AS id FROM (SELECT unnest(items) AS i FROM thread_pages)
           WHERE i.id IS NOT NULL AND i.snippet.topLevelComment.snippet.authorDisplayName IS NOT NULL
             AND i.snippet.topLevelComment.snippet.textDisplay IS NOT NULL
             AND i.snippet.topLevelComment.snippet.publishedAt IS NOT NULL
             AND i.snippet.topLevelComment.snippet.likeCount IS NOT NULL)
SELECT comment_id, min(seen_at), comment_id IN (SELECT id FROM relay_events WHERE http.method = 'POST' AND id IS NOT NULL)
FROM seen_comments WHERE comment_id IN (SELECT id FROM t) AND comment_id NOT IN (SELECT id FROM comments) GROUP BY comment_id
"""
