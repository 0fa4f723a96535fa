"""Remove word passages that occur more than once, found from fixed-block anchors.

A passage of 35 words that occurs twice holds a whole block of 18 words that
starts at a multiple of 18 in one of its documents.  Every document's blocks
are indexed, and every rolling window of 18 words probes the index.  Hits are
extended to each 35-word window around them; a window whose words also start
elsewhere is repeated, and overlapping repeated windows join to maximal exact
repeats, which are removed from every place where they occur.

Probes are filtered by 32-bit keys within buckets of the hash space; the
extension compares whole 64-bit hashes of the 35 words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voxpop.llm import exchange, tokens

WINDOW_WORDS = 35

WORD_BYTES = rb"[^\x20\x09-\x0D]"


class GroupWords:
    """The words of a group of documents, end to end."""

    def __init__(self, table):
        import numpy as np
        import pyarrow as pa

        self.table = exchange.in_order(table)
        texts = self.table.column("text").combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        self.data, self.offsets = tokens.text_bytes(texts)
        self.starts, self.ends, self.before = tokens.word_bounds(self.data, self.offsets, tokens.byte_table(WORD_BYTES))
        self.hashes = tokens.word_hashes(self.data, self.starts, self.ends)
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.before))

    def windows(self, width: int):
        """First word and hash of every window that lies in one document."""
        import numpy as np

        hashes = tokens.window_hashes(self.hashes, width)
        whole = np.flatnonzero(self.document[:len(hashes)] == self.document[width - 1:])
        return whole, hashes[whole]


def covered(places, width: int, size: int):
    """Which of ``size`` items lie in a run of ``width`` that starts at one of the places."""
    import numpy as np

    begin = np.bincount(places, minlength=size + 1)
    return np.cumsum(begin - np.bincount(np.minimum(places + width, size), minlength=size + 1))[:size] > 0


def repeated_places(places, hashes, replies):
    """Places whose hash the group holds twice, or shares with the place of a reply."""
    import numpy as np

    first, counts, number = exchange.distinct_keys(hashes)
    repeated = counts > 1
    repeated[number[np.searchsorted(places, replies)]] = True
    return places[repeated[number]]


def remove_repeated_passages(docs: DataFrame, *, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word inside a window whose word sequence also starts anywhere else.

    Returns a struct ``row`` with the document's columns, its ``text`` replaced
    by what is kept, beside ``n_words`` and ``n_removed``.  Every occurrence goes,
    the first included, and one document may repeat itself.  What is left keeps
    its white space.  A null text counts as empty and comes back empty; repeated
    rows repeat each other.
    """
    import numpy as np

    block = (window_words + 1) // 2
    grouped, groups = exchange.grouped_documents(docs, id_col, text_col)

    def probes(table):
        words = GroupWords(table)
        places, hashes = words.windows(block)
        first, _, number = exchange.distinct_keys(hashes)
        anchored = np.zeros(len(first), bool)  # whether the key is a reference block here
        anchored[number[(places - words.before[words.document[places]]) % block == 0]] = True
        sending = np.argsort(first)
        first, anchored = first[sending], anchored[sending]
        keys = (hashes[first] & np.uint64(0x7FFFFFFF)).astype("<u4") << np.uint32(1) | anchored
        to = exchange.bucket_of(hashes[first], groups)
        return exchange.packets(table.column("bucket")[0].as_py(), groups, places[first], to, keys.astype("<u4"))

    def hits(table):
        keys, origins, places = exchange.opened(table, "<u4")
        first, counts, number = exchange.distinct_keys(keys >> 1)
        wanted = np.zeros(len(first), bool)
        wanted[number[keys & 1 == 1]] = True
        wanted &= counts > 1
        return exchange.answers(origins[wanted[number]], places[wanted[number]])

    def extended(table, replies):
        if not table.num_rows:
            return empty_packets()
        words = GroupWords(table)
        places, hashes = words.windows(block)
        anchors = repeated_places(places, hashes, exchange.answered(replies))
        near = covered(np.maximum(anchors - (window_words - block), 0), window_words - block + 1, len(words.starts))
        places, hashes = words.windows(window_words)
        chosen = near[places]
        places, hashes = places[chosen], hashes[chosen]
        first = np.sort(exchange.distinct_keys(hashes)[0])
        to = exchange.bucket_of(hashes[first], groups)
        return exchange.packets(table.column("bucket")[0].as_py(), groups, places[first], to, hashes[first])

    def confirmed(table):
        keys, origins, places = exchange.opened(table, "<u8")
        _, counts, number = exchange.distinct_keys(keys)
        twice = (counts > 1)[number]
        return exchange.answers(origins[twice], places[twice])

    def empty_packets():
        return exchange.packets(0, groups, np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))

    def cleaned(table, replies):
        import pyarrow as pa

        if not table.num_rows:
            return pa.table([pa.array([], t) for t in (table.schema.field("row").type, pa.string(), pa.int64(), pa.int64())],
                            ["row", "text", "n_words", "n_removed"])
        words = GroupWords(table)
        repeats = repeated_places(*words.windows(window_words), exchange.answered(replies))
        gone = covered(repeats, window_words, len(words.starts))
        removed = np.bincount(words.document[gone], minlength=len(words.before) - 1)
        texts = words.table.column("text").to_pylist()
        for doc in np.flatnonzero(removed):
            first, after = words.before[doc], words.before[doc + 1]
            kept, steps = gone[first:after], []
            turns = np.flatnonzero(np.diff(kept, prepend=True))  # kept and removed runs in turn, a kept one first
            begins = np.append(words.starts[first:after], words.offsets[doc + 1])
            edges = np.append(turns, after - first)
            for a, b in zip(edges[::2], edges[1::2]):
                steps.append(words.data[begins[a]:begins[b]].tobytes())
            texts[doc] = b"".join(steps).decode()
        return pa.table({"row": words.table.column("row"), "text": pa.array(texts, pa.string()),
                         "n_words": np.diff(words.before), "n_removed": removed.astype(np.int64)})

    by_group = grouped.groupBy("bucket")
    found = by_group.applyInArrow(probes, exchange.PACKET).groupBy("bucket").applyInArrow(hits, exchange.ANSWER)
    found = by_group.cogroup(found.groupBy("bucket")).applyInArrow(extended, exchange.PACKET)
    found = found.groupBy("bucket").applyInArrow(confirmed, exchange.ANSWER)
    schema = StructType([StructField("row", grouped.schema["row"].dataType), *StructType.fromDDL("text string, n_words bigint, n_removed bigint")])
    done = by_group.cogroup(found.groupBy("bucket")).applyInArrow(cleaned, schema)
    columns = [F.col("text") if c == text_col else F.col(f"row.c{i}") for i, c in enumerate(docs.columns)]
    return done.select(F.struct(*(v.alias(c) for v, c in zip(columns, docs.columns))).alias("row"), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words found and removed in every document, and a digest of the words kept, joined by one space."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("row.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
