"""Find benchmark passages in training documents by Wu-Manber search over words.

Every window of ten words of a benchmark item is a pattern.  A shift table,
keyed by the last three words under the search position, says how far the
search may jump without missing a pattern; where it says zero, the same three
words select a bucket of patterns, and comparing the words confirms or rejects
each.  Patterns of one length share tables, so an item of fewer than ten words
does not shorten the jumps of the others.

The benchmark is collected in blocks of bounded size, each broadcast and
searched in one pass over the documents; nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.llm.rows import annotate

WINDOW_WORDS = 10
#: Words that index the shift table.
BLOCK_WORDS = 3
#: Benchmark text searched in one pass over the documents.
PASS_BYTES = 4_000_000

#: Letters, digits and every non-ASCII character, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased."""
    return WORD.findall(text.encode().lower()) if text else []


class WordPatterns:
    """Wu-Manber tables for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block:end]
                self.shifts[key] = min(self.shifts.get(key, self.jump), length - end)
            self.buckets[pattern[-self.block:]].append((list(pattern), items))

    def search(self, text: list[bytes]) -> list[tuple[int, set]]:
        """Start and items of every occurrence."""
        found, at, block, jump, shifts = [], self.length, self.block, self.jump, self.shifts
        while at <= len(text):
            key = tuple(text[at - block:at])
            shift = shifts.get(key, jump)
            if shift:
                at += shift
                continue
            start = at - self.length
            window = text[start:at]
            found += [(start, items) for pattern, items in self.buckets[key] if pattern == window]
            at += 1
        return found


def pattern_tables(items: Iterable[tuple[str | None, str | None]]) -> list[WordPatterns]:
    """Search tables for the windows of (item id, text) rows."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        sequence = tuple(words(text))
        length = min(WINDOW_WORDS, len(sequence))
        for start in range(len(sequence) - length + 1 if length else 0):
            by_length[length][sequence[start:start + length]].add(item)
    return [WordPatterns(length, patterns) for length, patterns in by_length.items()]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text",
                            keep: list[str] | None = None) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    Returns a struct ``row`` with the document's columns (or those in ``keep``),
    ``n_words``, ``hit_spans`` (word ranges, end exclusive, joined where they
    overlap) and ``item_ids`` (as strings, distinct, sorted).  A null or empty
    text has no words; an item without words matches nothing; an item without
    an id marks words but is not named.  Repeated items count once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    spans = "hit_spans array<struct<first:int,after:int>>, item_ids array<string>"
    found = None
    for number in range(passes):
        block = spark.sparkContext.broadcast(
            [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()])

        def start(block=block):
            tables = pattern_tables(block.value)

            def search(texts):
                counts, spans, names = [], [], []
                for text in texts:
                    sequence = words(text.as_py())
                    hits = [(first, first + t.length, found) for t in tables for first, found in t.search(sequence)]
                    counts.append(len(sequence))
                    spans.append([{"first": a, "after": b} for a, b in merged((h[0], h[1]) for h in hits)])
                    names.append(sorted({i for h in hits for i in h[2] if i is not None}))
                return counts, spans, names

            return search

        if found is None:
            columns = keep if keep is not None and passes == 1 else None
            found = annotate(docs, text_col, f"n_words bigint, {spans}", start, columns)
        else:  # a further block of the benchmark: search the same rows again and join what was found
            again = annotate(found.withColumn("text", F.col(f"row.`{text_col}`")), "text", f"n_words bigint, {spans}", start)
            found = again.select(
                "row.row", "n_words",
                F.concat("row.hit_spans", "hit_spans").alias("hit_spans"),
                F.array_sort(F.array_union("row.item_ids", "item_ids")).alias("item_ids"))
    if passes > 1:
        found = found.withColumn("hit_spans", joined_spans("hit_spans"))
        if keep is not None:
            found = found.withColumn("row", F.struct(*(F.col(f"row.`{c}`").alias(c) for c in keep)))
    return found


def joined_spans(column: str) -> F.Column:
    """Word ranges in order, with overlapping and touching ones joined."""
    return F.expr(f"""
        aggregate(array_sort({column}), cast(array() as array<struct<first:int,after:int>>), (done, s) ->
          if(size(done) > 0 and s.first <= element_at(done, -1).after,
             concat(slice(done, 1, size(done) - 1),
                    array(named_struct('first', element_at(done, -1).first, 'after', greatest(s.after, element_at(done, -1).after)))),
             concat(done, array(s))))""")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document come from benchmark items, and a digest of those items' ids."""
    found = find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"),
                                    spark.read.parquet(f"{root}/benchmark.parquet"), keep=["doc_id"])
    n_hit = F.expr("aggregate(hit_spans, 0L, (total, s) -> total + s.after - s.first)")
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))
