"""Choose documents whose words are distributed like those of a target text.

Every run of one to ``max_words`` words is a feature, and its CRC-32 decides its
bucket.  A bucket's gain is the logarithm of how much likelier it is in the
target than in the documents, a document's weight the sum of its features'
gains.  Adding Gumbel noise to the weights and keeping the highest scores draws
documents in proportion to their importance, without replacement.

Features are never hashed one by one.  A text is brought into a form in which
one space stands between words, and scanned once for the running checksum before
each byte.  CRC-32 is linear over GF(2), so the checksum of any run of words
follows from two running ones: what came before it is shifted by the run's
length and cancelled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.llm import tokens
from voxpop.llm.ranking import ranked
from voxpop.llm.rows import annotate, slices
from voxpop.session import new_work_dir

#: The CRC-32 polynomial, lowest power last.
POLYNOMIAL = 0xEDB88320
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]"
#: A text is cut into lanes of this many bytes (a power of two), which are scanned side by side.
LANE_BYTES = 512
#: Bytes whose running checksums are held at once.
SCAN_BYTES = 4_000_000
BUCKETS = 10_000


class Crc32:
    """Running checksums of a long text, and those of its parts."""

    def __init__(self):
        import numpy as np

        values = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            values = np.where(values & 1, values >> 1 ^ np.uint32(POLYNOMIAL), values >> 1)
        self.step = values
        self.doubled = [self._tables(lambda bits: self.step[bits & 255] ^ bits >> 8)]

    @staticmethod
    def _tables(shift):
        """A linear map of checksums as one table for each of their four bytes."""
        import numpy as np

        return [shift(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)]

    @staticmethod
    def _apply(tables, values):
        return tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24]

    def shifted(self, values, lengths):
        """The checksums after as many further zero bytes."""
        import numpy as np

        values, power = values.copy(), 0
        while len(lengths) and lengths.max() >> power:
            if power == len(self.doubled):
                last = self.doubled[-1]
                self.doubled.append(self._tables(lambda bits: self._apply(last, self._apply(last, bits))))
            moved = np.flatnonzero(lengths >> power & 1)
            values[moved] = self._apply(self.doubled[power], values[moved])
            power += 1
        return values

    def running(self, data, places):
        """The running checksum before each of the ascending places."""
        import zlib

        import numpy as np

        found, before, done = np.empty(len(places), np.uint32), 0, 0
        for first in range(0, len(data) + 1, SCAN_BYTES):
            part = data[first:first + SCAN_BYTES]
            lanes = -(-len(part) // LANE_BYTES) or 1
            columns = np.zeros((lanes, LANE_BYTES), np.uint8)
            columns.ravel()[:len(part)] = part
            starts = np.empty(lanes, np.uint32)
            for lane in range(lanes):
                starts[lane] = before ^ 0xFFFFFFFF
                before = zlib.crc32(part[lane * LANE_BYTES:(lane + 1) * LANE_BYTES], before)
            states = np.empty((LANE_BYTES, lanes + 1), np.uint32)
            states[0, lanes] = before ^ 0xFFFFFFFF  # at the end of the part, if its last lane is full
            for at, column in enumerate(np.ascontiguousarray(columns.T)):
                states[at, :lanes] = starts
                starts = self.step[(starts ^ column) & 255] ^ starts >> 8
            after = int(np.searchsorted(places, first + SCAN_BYTES))
            inside = places[done:after] - first
            found[done:after] = states.ravel().take((inside & LANE_BYTES - 1) * (lanes + 1) + (inside >> LANE_BYTES.bit_length() - 1))
            done = after
        return found

    def between(self, before, after, lengths):
        """Checksums of the parts between two running checksums, ``lengths`` bytes apart."""
        import numpy as np

        ones = np.uint32(0xFFFFFFFF)
        return after ^ self.shifted(before ^ ones, lengths) ^ ones


def normalised(texts, word):
    """Texts with A-Z in lower case and one space for each run of separators behind a word, and where each begins."""
    import numpy as np

    data, offsets = tokens.text_bytes(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    inside = word[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    before = np.concatenate([[0], np.cumsum(kept)])
    return np.where(inside, data, np.uint8(32))[kept], before[offsets]


class Features:
    """Buckets of the features of many texts."""

    def __init__(self, max_words: int, buckets: int):
        self.max_words, self.buckets = max_words, buckets
        self.word, self.crc = tokens.byte_table(WORD), Crc32()

    def of(self, texts):
        """Per text the number of its first word, and for each feature length the buckets by first word."""
        import numpy as np

        data, offsets = normalised(texts, self.word)
        starts, ends, firsts = tokens.word_bounds(data, offsets, self.word)
        places = np.empty(2 * len(starts), np.int64)
        places[::2], places[1::2] = starts, ends
        running = self.crc.running(data, places)
        before, after = running[::2], running[1::2]
        found = []
        for words in range(1, self.max_words + 1):
            count = max(0, len(starts) - words + 1)
            lengths = ends[words - 1:] - starts[:count]
            found.append(self.crc.between(before[:count], after[words - 1:], lengths) % np.uint32(self.buckets))
        return firsts, found

    def inside(self, firsts, words: int):
        """For each text, the range of first words whose features of that many words end in it."""
        import numpy as np

        return firsts[:-1], np.maximum(firsts[:-1], firsts[1:] - words + 1)


def bucket_counts(texts: DataFrame, text_col: str = "text", *, max_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, features): how many features of all texts fall into each bucket that has any."""
    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        features, total = Features(max_words, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for first, after in slices(batch.column(0)):
                firsts, found = features.of(batch.column(0).slice(first, after - first))
                for words, numbers in enumerate(found, 1):
                    a, b = features.inside(firsts, words)
                    steps = np.bincount(a, minlength=len(numbers) + 1) - np.bincount(b, minlength=len(numbers) + 1)
                    total += np.bincount(numbers[np.cumsum(steps)[:len(numbers)] > 0], minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(total[full], pa.int64())], ["bucket", "features"])

    parts = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket int, features bigint")
    return parts.groupBy("bucket").agg(F.sum("features").alias("features"))


def bucket_gains(docs: DataFrame, target: DataFrame, *, max_words: int = 1, buckets: int = BUCKETS) -> list[int]:
    """Each bucket's gain in thousandths, from the counts over all documents and all target texts."""
    counts = [bucket_counts(t, max_words=max_words, buckets=buckets) for t in (docs, target)]
    both = counts[0].withColumnRenamed("features", "s").join(counts[1].withColumnRenamed("features", "t"), "bucket", "full")
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(both, "bucket", "left").fillna(0)
    sums = [r.asDict() for r in every.select("bucket", "s", "t").collect()]  # one row for each bucket, whatever the input
    import math
    in_docs, in_target = (float(sum(r[c] for r in sums) + buckets) for c in ("s", "t"))
    ratios = {r["bucket"]: (r["t"] + 1.0) * in_docs / ((r["s"] + 1.0) * in_target) for r in sums}
    return [math.floor(1000 * math.log(ratios[b])) for b in range(buckets)]


def importance_weights(docs: DataFrame, gains: list[int], *, max_words: int = 1, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document as ``row``, with ``n_words``, ``n_features`` and its ``weight`` in thousandths.

    A null or wordless text has no features and weighs 0.
    """
    def start():
        import numpy as np

        features = Features(max_words, len(gains))
        gain = np.array(gains, np.int64)

        def weigh(texts):
            firsts, found = features.of(texts)
            n_features, weight = (np.zeros(len(texts), np.int64) for _ in range(2))
            for words, numbers in enumerate(found, 1):
                a, b = features.inside(firsts, words)
                sums = np.concatenate([[0], np.cumsum(gain[numbers])])
                last = len(numbers)
                n_features += b - a
                weight += sums[np.minimum(b, last)] - sums[np.minimum(a, last)]
            return np.diff(firsts), n_features, weight
        return weigh

    return annotate(docs, text_col, "n_words bigint, n_features bigint, weight bigint", start, keep)


def gumbel_score(weight, id_col, seed: int):
    """Weight plus noise in thousandths that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weight + F.floor(-1000.0 * F.log(-F.log(uniform)))


def draw(weighted: DataFrame, *, percent: int = 10, min_words: int = 20, seed: int = 2024, id_col: str = "doc_id") -> DataFrame:
    """Add ``score``, and ``rank`` (from 1) to the drawn share of the documents with ``min_words`` words or more.

    The highest scores are drawn, of equals the smaller id first and a null id
    before any.  Rows that share an id share their noise.
    """
    path = new_work_dir(weighted.sparkSession, "weighted")  # dealing rows into ranges reads them twice
    weighted.withColumn("score", gumbel_score(F.col("weight"), F.col(f"row.`{id_col}`"), seed)).write.parquet(path)
    scored = weighted.sparkSession.read.parquet(path)
    order = [F.col("score").desc(), F.col(f"row.`{id_col}`")]
    places = ranked(scored.withColumn("able", F.when(F.col("n_words") >= min_words, "yes").otherwise("no")), ["able"], order)
    drawn = (F.col("able") == "yes") & (F.col("rank") < F.floor(F.col("size") * percent / 100))
    return places.select(*scored.columns, F.when(drawn, F.col("rank") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance for the benchmark's distribution of words, with the tenth that is drawn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    gains = bucket_gains(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    drawn = draw(importance_weights(docs, gains, keep=["doc_id"]))
    return drawn.select("row.doc_id", "n_features", "weight", "score", "rank")
