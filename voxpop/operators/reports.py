"""Reports over the comment and entity tables: how opinion varies by video, entity and time.

All of them aggregate with partial (map-side) aggregation first.  Top-k
reports rank with ``row_number() <= k``, which Spark turns into a partial
per-group limit before the shuffle, so a hot video sends at most k rows per
map task.  Reports that need a share divide by a per-group total computed on
the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxpop.functions.text import tokenize
from voxpop.schemas import EMOTIONS, SENTIMENT_LABELS

LABEL_COLUMNS = tuple(label.replace(" ", "_") for label in SENTIMENT_LABELS)


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment_label") == label).alias(name)
            for label, name in zip(SENTIMENT_LABELS, LABEL_COLUMNS)]


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def sentiment_summary(comments: DataFrame) -> DataFrame:
    g = comments.groupBy("video_id", "sentiment_label").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg("sentiment_score").alias("mean_score"),
        F.avg("sentiment_magnitude").alias("mean_magnitude"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("long").alias("total_likes"))
    per_video = F.sum("comments").over(Window.partitionBy("video_id"))
    return g.select("video_id", "sentiment_label", "comments", (F.col("comments") / per_video).alias("share"),
                    "mean_score", "mean_magnitude", "total_likes")


def sentiment_totals(comments: DataFrame) -> DataFrame:
    """Sentiment by video, day and label, with totals at every level.

    ``level`` adds 4 where all videos are summed up, 2 where all days and 1 where
    all labels are; it tells such a total's NULL from a missing value.  Authors
    are first brought together within each group, so a busy group is counted by
    many tasks.
    """
    kept = ["video_id", "day", "sentiment_label"]
    rows = comments.withColumn("day", utc_day(F.col("published_at")))
    sums = {"comments": F.count(F.lit(1)), "scored": F.count("sentiment_score"), "score_sum": F.sum("sentiment_score"), "total_likes": F.sum(F.col("like_count").cast("bigint"))}
    by_author = rows.groupBy(*kept, "author").agg(*[c.alias(n) for n, c in sums.items()])
    levels = [[c for i, c in enumerate(kept) if not level >> (2 - i) & 1] for level in range(8)]
    spread = by_author.groupingSets([[*level, "author"] for level in levels], *kept, "author").agg(
        F.expr("cast(grouping_id() div 2 as int)").alias("level"), *[F.sum(n).alias(n) for n in sums])
    return spread.groupBy("level", *kept).agg(
        F.sum("comments").alias("comments"), F.count("author").alias("commenters"), F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
        F.coalesce(F.sum("total_likes"), F.lit(0)).alias("total_likes"))


def sentiment_over_time(comments: DataFrame, window: str = "1 hour") -> DataFrame:
    timed = comments.where(F.col("published_at").isNotNull())
    return (timed.groupBy("video_id", F.window("published_at", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("comments"), F.count("sentiment_score").alias("scored"),
                 F.avg("sentiment_score").alias("mean_score"), *_label_counts())
            .select("video_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "comments", "scored", "mean_score", *LABEL_COLUMNS))


def daily_sentiment_trend(comments: DataFrame) -> DataFrame:
    timed = comments.where(F.col("published_at").isNotNull())
    return (timed.groupBy("video_id", utc_day(F.col("published_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("comments"), F.count("sentiment_score").alias("scored"),
                 F.avg("sentiment_score").alias("mean_score"), F.avg("sentiment_magnitude").alias("mean_magnitude"),
                 *_label_counts()))


def entity_rollup(entities: DataFrame, k: int = 10) -> DataFrame:
    # The entity table is keyed by (id, entity_name, entity_type), so a row
    # count per entity is its number of distinct comments.
    g = entities.groupBy("video_id", "entity_name", "entity_type").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("entity_salience").alias("mean_salience"),
        F.avg("entity_sentiment_score").alias("mean_sentiment"))
    ranked = top_k(g, ["video_id"], [F.col("comments").desc(), F.col("entity_name"), F.col("entity_type")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "entity_name", "entity_type", "comments",
                         "mean_salience", "mean_sentiment")


def emotion_profile(comments: DataFrame) -> DataFrame:
    scored = comments.where(F.col("most_relevant_emotion").isNotNull())
    g = scored.groupBy("video_id").agg(
        *[F.avg(e).alias(f"_mean_{i}") for i, e in enumerate(EMOTIONS)],
        *[F.count_if(F.col("most_relevant_emotion") == e).alias(f"_top_{i}") for i, e in enumerate(EMOTIONS)])
    rows = F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(f"_mean_{i}").alias("mean_score"),
                              F.col(f"_top_{i}").alias("top_count")) for i, e in enumerate(EMOTIONS)])
    return g.select("video_id", F.inline(rows))


def top_terms(comments: DataFrame, k: int = 20) -> DataFrame:
    terms = comments.select("video_id", F.explode("filtered_tokens").alias("term"))
    g = terms.groupBy("video_id", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k(g, ["video_id"], [F.col("occurrences").desc(), F.col("term")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "term", "occurrences")


def comment_search(comments: DataFrame, terms: list[str], author: str | None = None,
                   start: str | None = None, end: str | None = None, min_likes: int = 0,
                   n: int = 100) -> DataFrame:
    """Comments naming any term, optionally by one author, in [start, end), with enough likes.

    An unknown like count is enough only where no likes are asked for.
    """
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    cond = F.coalesce(F.arrays_overlap(tokenize(F.col("text")), wanted), F.lit(False))
    if author is not None:
        cond = cond & (F.col("author") == F.lit(author))
    if start is not None:
        cond = cond & (F.col("published_at") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("published_at") < F.to_timestamp(F.lit(end)))
    enough = F.col("like_count") >= F.lit(min_likes)
    cond = cond & F.coalesce(enough, F.lit(min_likes <= 0))
    order = [F.col("published_at").desc_nulls_last(), F.col("id").asc()]
    hits = comments.where(cond).orderBy(*order).limit(n)
    return hits.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "id", "video_id", "published_at", "author", "text", "like_count")


def most_liked_comments(comments: DataFrame, k: int = 10) -> DataFrame:
    liked = comments.where(F.col("like_count").isNotNull())
    ranked = top_k(liked, ["video_id"], [F.col("like_count").desc(), F.col("id")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "id", "author", "like_count", "sentiment_label")


def author_leaderboard(comments: DataFrame, k: int = 10) -> DataFrame:
    g = comments.where(F.col("author").isNotNull()).groupBy("video_id", "author").agg(
        F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("long").alias("total_likes"),
        F.avg("sentiment_score").alias("mean_score"))
    ranked = top_k(g, ["video_id"], [F.col("comments").desc(), F.col("total_likes").desc(), F.col("author")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "author", "comments", "total_likes", "mean_score")


def emotion_over_time(comments: DataFrame) -> DataFrame:
    kept = comments.where(F.col("published_at").isNotNull() & F.col("most_relevant_emotion").isNotNull())
    g = kept.groupBy("video_id", utc_day(F.col("published_at")).alias("day"),
                     F.col("most_relevant_emotion").alias("emotion")).agg(F.count(F.lit(1)).alias("comments"))
    per_day = F.sum("comments").over(Window.partitionBy("video_id", "day"))
    return g.select("video_id", "day", "emotion", "comments", (F.col("comments") / per_day).alias("share"))


def entity_cooccurrence(enriched: DataFrame) -> DataFrame:
    """Comment counts for every pair of distinct entities named in one comment.

    Each entity of a comment is paired with those after it, one entity at a
    time, so no row ever holds all of a comment's pairs.
    """
    ents = F.array_sort(F.array_distinct(F.transform(
        "entities", lambda e: F.struct(e["name"].alias("name"), e["type"].alias("type")))))
    with_ents = enriched.select(ents.alias("ents")).where(F.size("ents") >= 2)
    firsts = with_ents.select("ents", F.posexplode("ents").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("ents", F.col("at") + 2, F.size("ents"))).alias("b"))
    return (pairs.groupBy(F.col("a.name").alias("name_a"), F.col("a.type").alias("type_a"),
                          F.col("b.name").alias("name_b"), F.col("b.type").alias("type_b"))
            .agg(F.count(F.lit(1)).alias("comments")))


def entity_trend(entities: DataFrame) -> DataFrame:
    timed = entities.where(F.col("published_at").isNotNull())
    return (timed.groupBy("entity_name", "entity_type", utc_day(F.col("published_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("comments"), F.avg("entity_sentiment_score").alias("mean_sentiment"),
                 F.avg("entity_salience").alias("mean_salience")))


def approx_distinct_authors(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    return comments.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.approx_count_distinct("author", rsd).cast("long").alias("authors_estimate"))


def approx_quantiles(values: DataFrame, value: str, names: tuple[str, str, str], cast: str,
                     accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (values.where(F.col(value).isNotNull()).groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
            .select("video_id", "comments", *[F.col("_q")[i].cast(cast).alias(n) for i, n in enumerate(names)]))


def approx_top_terms(comments: DataFrame, support: float = 0.0045) -> DataFrame:
    """Terms whose share of all token occurrences reaches ``support``, with their counts.

    Counts are summed with map-side combining; the total is one scalar.
    """
    terms = comments.select(F.explode("filtered_tokens").alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = counts.agg(F.sum("estimated_count")).first()[0] or 0
    return counts.where(F.col("estimated_count") >= F.lit(support * total))


def utc_week_start(ts: Column) -> Column:
    """Monday of the UTC calendar week holding an instant."""
    day = utc_day(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dayofweek + 5) % 7.
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def entity_sentiment_shift(entities: DataFrame) -> DataFrame:
    """Per entity and UTC week: comments, mean entity sentiment, and the change since its previous week.

    The per-week aggregation is partial before the shuffle; the week-over-week
    change runs on the aggregated rows (a few per entity), not on comments.
    """
    timed = entities.where(F.col("published_at").isNotNull())
    weekly = (timed.groupBy("entity_name", "entity_type", utc_week_start(F.col("published_at")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("comments"), F.avg("entity_sentiment_score").alias("mean_sentiment")))
    previous = F.lag("mean_sentiment").over(Window.partitionBy("entity_name", "entity_type").orderBy("week_start"))
    return weekly.withColumn("change", F.col("mean_sentiment") - previous)


def author_activity_by_hour(comments: DataFrame) -> DataFrame:
    """Per video and UTC hour of day of publication: comments, distinct authors and mean sentiment."""
    timed = comments.where(F.col("published_at").isNotNull())
    hour = (F.floor(F.unix_seconds("published_at") / F.lit(3600)) % 24).cast("int")
    return (timed.groupBy("video_id", hour.alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("comments"), F.count_distinct("author").alias("authors"),
                 F.avg("sentiment_score").alias("mean_score")))
