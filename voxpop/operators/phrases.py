"""Recurring phrases: words that belong together, such as names of several words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxpop.functions.text import default_stop_words, tokenize
from voxpop.session import new_work_dir

MAX_WORDS, MIN_COMMENTS = 5, 5
#: The log-likelihood ratio that one chance in a thousand exceeds where two words are independent.
MIN_RATIO = 10.83


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How far the neighbours' counts are from those of independent words (2 x sum of o x ln(o / e) over the four cells)."""
    cells = [(both, first, second), (first - both, first, total - second), (second - both, total - first, second),
             (total - first - second + both, total - first, total - second)]
    parts = [F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0) for seen, row, column in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def pair_counts(documents: DataFrame) -> DataFrame:
    """(a, b, both, comments) of neighbouring words; ``documents`` has one row of ``tokens`` for each comment.

    What a comment adds is told apart within it, so each task sends one sum for
    a pair, however many comments hold it.
    """
    pairs = F.transform(F.slice("tokens", F.lit(1), F.size("tokens") - 1), lambda word, i: F.concat_ws(" ", word, F.get("tokens", i + 1)))
    held = documents.select(pairs.alias("pairs")).select(F.explode(F.concat(
        F.transform("pairs", lambda p: F.struct(p.alias("pair"), F.lit(1).alias("uses"), F.lit(0).alias("comments"))),
        F.transform(F.array_distinct("pairs"), lambda p: F.struct(p.alias("pair"), F.lit(0).alias("uses"), F.lit(1).alias("comments"))))).alias("h"))
    counts = held.select("h.*").groupBy("pair").agg(F.sum("uses").cast("double").alias("both"), F.sum("comments").alias("comments"))
    return counts.select(F.split_part("pair", F.lit(" "), F.lit(1)).alias("a"), F.split_part("pair", F.lit(" "), F.lit(2)).alias("b"), "both", "comments")


def linked_words(documents: DataFrame, min_comments: int, min_ratio: float) -> DataFrame:
    """(a, b) of neighbouring words that follow each other more often than chance would have it."""
    path = new_work_dir(documents.sparkSession, "word-pairs")
    pair_counts(documents).write.parquet(path)
    counts = documents.sparkSession.read.parquet(path)
    total = F.lit(counts.agg(F.sum("both")).first()[0] or 0.0)
    stop = list(default_stop_words())
    frequent = counts.where((F.col("comments") >= min_comments) & ~F.col("a").isin(stop) & ~F.col("b").isin(stop))
    sums = [counts.groupBy(word).agg(F.sum("both").alias(name)) for word, name in (("a", "first"), ("b", "second"))]
    ratio = log_likelihood(F.col("both"), F.col("first"), F.col("second"), total)
    return frequent.join(sums[0], "a").join(sums[1], "b").where(
        (F.col("both") * total > F.col("first") * F.col("second")) & (ratio >= min_ratio)).select("a", "b")


def recurring_phrases(comments: DataFrame, *, max_words: int = MAX_WORDS, min_comments: int = MIN_COMMENTS, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Phrases of two to ``max_words`` words, with how often comments use them and in what mood.

    A phrase's neighbours are all linked, and ``min_comments`` comments or more
    hold it.  Each comment is read from its start: the longest phrase that begins
    at a word is taken, and reading goes on behind it.
    """
    spark, path = comments.sparkSession, new_work_dir(comments.sparkSession, "phrase-tokens")
    comments.select("id", "sentiment_score", tokenize(F.col("text")).alias("tokens")).where(F.size("tokens") > 1).write.parquet(path)
    documents = spark.read.parquet(path)
    neighbours = F.transform(F.slice("tokens", F.lit(1), F.size("tokens") - 1), lambda word, i: F.struct(word.alias("a"), F.get("tokens", i + 1).alias("b")))
    pairs = documents.select("id", F.posexplode(neighbours).alias("at", "pair")).select("id", "at", "pair.*")
    links = pairs.join(linked_words(documents, min_comments, min_ratio), ["a", "b"]).groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("links"))

    def starting(at: Column, i: Column) -> Column:
        """Numbers of links that follow each other from this one on."""
        lengths = F.filter(F.sequence(F.lit(1), F.lit(max_words - 1)), lambda n: F.coalesce(F.get("links", i + n - 1) == at + n - 1, F.lit(False)))
        return F.transform(lengths, lambda n: F.struct(at.alias("start"), (-n - 1).alias("shorter"), F.concat_ws(" ", F.slice("tokens", at + 1, n + 1)).alias("phrase")))

    found = documents.join(links, "id").select("id", "sentiment_score", F.explode(F.flatten(F.transform("links", starting))).alias("use"))
    held = found.groupBy(F.col("use.phrase").alias("phrase")).agg(F.count_distinct("id").alias("comments")).where(F.col("comments") >= min_comments)
    uses = found.withColumn("phrase", F.col("use.phrase")).join(held.select("phrase"), "phrase", "left_semi")
    by_comment = uses.groupBy("id", "sentiment_score").agg(F.sort_array(F.collect_list("use")).alias("uses"))  # the longest first at each start
    begin = F.struct(F.lit(0).alias("free"), F.array().cast("array<string>").alias("taken"))
    read = F.aggregate("uses", begin, lambda state, use: F.when(use["start"] >= state["free"], F.struct(
        (use["start"] - use["shorter"]).alias("free"), F.concat(state["taken"], F.array(use["phrase"])).alias("taken"))).otherwise(state), lambda state: state["taken"])
    taken = by_comment.select("id", "sentiment_score", F.explode(read).alias("phrase")).groupBy("phrase", "id", "sentiment_score").agg(F.count(F.lit(1)).alias("n"))
    return taken.groupBy("phrase").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("comments"), F.avg("sentiment_score").alias("mean_score"))
