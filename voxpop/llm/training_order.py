"""Write token sequences in a shuffled training order, as shards of fixed-size records.

Documents are encoded, joined end to end with a separator token and cut into
sequences of one length.  A keyed Feistel network permutes the sequence numbers
below a bound: it is a bijection on the next power of four, and a number that
lands beyond the bound walks on through the network until it lands inside.  So
each sequence finds its slot in the training order by itself, in the one pass
that encodes it.  The bound comes from the texts' sizes, as no text has more
tokens than bytes; slots that no sequence takes are simply left out.

Slots are dealt into shards by range.  A record is the slot, the id of the
document that its first token belongs to (8 bytes each), the token ids (2 bytes
each) and a line feed, so record ``i`` of a shard starts at ``i`` times
``record_bytes()``: a reader can go through shards in order, stop anywhere and
resume by slot.  ``sequence_index`` tells which record of which shard is the n-th
sequence of the whole order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.operators.running import running_sum
from voxpop.session import new_work_dir

SEQUENCE_TOKENS = 1024
#: Slots in a shard; at two to three bytes a token, about 4,000 are taken: 8 MB.
SHARD_SLOTS = 10_000
#: Distinct text pieces whose tokens a task remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
#: Tokens handed on at once.
BATCH_TOKENS = 2_000_000

#: How the vocabulary's texts are split into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pieces in the standard library's terms, for texts without the characters that these treat otherwise.
USUAL_PIECES = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
UNUSUAL = re.compile("[^\x00-\x1b\x20-\u024f]|[\xb2\xb3\xb9\xbc-\xbe]")


def record_bytes(sequence_tokens: int = SEQUENCE_TOKENS) -> int:
    """Size of a record in a shard."""
    return 16 + 2 * sequence_tokens + 1


def permuted(numbers, size: int, key: int):
    """Places of ``numbers`` in a keyed permutation of 0..size-1."""
    import numpy as np

    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64((key * 0x9E3779B97F4A7C15 + (r + 1) * 0xC2B2AE3D27D4EB4F) % (1 << 64)) for r in range(6)]

    def through(values):
        left, right = values >> half, values & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(31)) & mask
        return (left << half) | right

    places = through(np.asarray(numbers, np.uint64))
    while (outside := np.flatnonzero(places >= size)).size:
        places[outside] = through(places[outside])
    return places.astype(np.int64)


class PieceEncoder(dict):
    """Byte-level encoder that remembers the tokens of frequent pieces: its items map a piece to its ids."""

    def __init__(self, ranks_file: bytes):
        import tiktoken

        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.separator = len(ranks)
        self.encoding = tiktoken.Encoding("stored", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        return b"".join([t.to_bytes(2, "little") for t in self.encoding.encode_ordinary(text)])

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        found = self[piece] = self.ids(piece)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text and the separator, two little-endian bytes each."""
        found = self.ids(text) if UNUSUAL.search(text) else b"".join(map(self.__getitem__, USUAL_PIECES.findall(text)))
        return found + self.separator.to_bytes(2, "little")


def write_training_order(docs: DataFrame, ranks_file: str, folder: str, *, key: int = 1, id_col: str = "doc_id",
                         text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                         shard_slots: int = SHARD_SLOTS) -> None:
    """Write all documents' tokens under ``folder``.

    Each ``shard=<n>`` folder gets one file with the sequences of slots
    ``n * shard_slots`` on, in order.  A null or empty text is a lone separator;
    the last sequence of each input partition is filled up with separators; a
    null id is written as -1.  Like ``RDD.zipWithIndex``, this reads the documents
    twice, first for their sizes, and needs them in the same partitions: pass a
    table that is read from storage or has been checkpointed.
    """
    with open(ranks_file, "rb") as source:
        ranks = source.read()
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    sizes = texts.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("text") + 1).alias("tokens")).collect()
    ranges, size = {}, 0  # the sequence numbers that each partition may use
    for part, tokens in sorted(tuple(r) for r in sizes):
        ranges[part] = size, size - (-tokens // sequence_tokens)
        size = ranges[part][1]

    def sequences(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, (number, bound) = None, ranges.get(TaskContext.get().partitionId(), (0, 0))
        width = 2 * sequence_tokens
        held, owners, held_bytes = [], [], 0  # encoded texts not yet written, with their documents

        def cut(last: bool):
            nonlocal held, owners, held_bytes, number
            data = b"".join(held)
            if last and len(data) % width:
                data += encoder.separator.to_bytes(2, "little") * ((width - len(data) % width) // 2)
            full = len(data) // width
            ends = np.cumsum([len(h) for h in held])
            owner = np.searchsorted(ends, np.arange(full) * width, side="right")
            if number + full > bound:
                raise ValueError("the documents came in other partitions than before; checkpoint them first")
            slots = permuted(np.arange(number, number + full), size, key)
            ids = np.array(owners, np.int64)
            heads = np.stack([slots, ids[owner]], 1).astype("<i8").tobytes()
            records = [heads[16 * i:16 * i + 16] + data[i * width:(i + 1) * width] for i in range(full)]
            number += full
            rest = data[full * width:]
            if rest:
                following = int(np.searchsorted(ends, full * width, side="right"))
                held = [rest[:int(ends[following]) - full * width], *held[following + 1:]]
                owners = owners[following:]
            else:
                held, owners = [], []
            held_bytes = len(rest)
            return pa.RecordBatch.from_pydict({"slot": pa.array(slots, pa.int64()), "record": pa.array(records, pa.binary())})

        for batch in batches:
            encoder = encoder or PieceEncoder(ranks)
            for owner, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                held.append(encoder.encode(text.as_py()))
                owners.append(owner)
                held_bytes += len(held[-1])
                if held_bytes >= 2 * BATCH_TOKENS:
                    yield cut(False)
        if held:
            yield cut(True)

    placed = texts.mapInArrow(sequences, "slot bigint, record binary")
    shard = F.floor(F.col("slot") / shard_slots).alias("shard")
    # the text writer puts out a string's bytes as they are, followed by its line feed
    (placed.select(shard, "slot", F.col("record").cast("string").alias("record"))
     .repartition("shard").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").text(folder))


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    """The written files with their shard; none for an empty table."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(folder)
    return files.withColumn("shard", F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("bigint"))


def sequence_index(spark: SparkSession, folder: str, *, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(shard, path, first, records) of every written shard, from the files' sizes.

    Counted from 0, sequence ``n`` of the training order is record ``n - first``
    of the shard that has ``first <= n < first + records``.
    """
    sized = _shards(spark, folder).select("shard", "path", F.expr(f"length div {record_bytes(sequence_tokens)}").alias("records"))
    counted = running_sum(sized, [], ["shard"], "records", "through", F.expr("shard div 1000"))
    return counted.select("shard", "path", (F.col("through") - F.col("records")).alias("first"), "records")


def read_training_order(spark: SparkSession, folder: str, *, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The written sequences: (slot, shard, doc_id, tokens), tokens as little-endian 16-bit ids."""
    files = _shards(spark, folder).select("content", "shard")

    def records(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        layout = np.dtype([("slot", "<i8"), ("doc_id", "<i8"), ("tokens", f"V{2 * sequence_tokens}"), ("end", "u1")])
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                rows = np.frombuffer(content.as_buffer(), layout)
                yield pa.RecordBatch.from_pydict({
                    "slot": pa.array(rows["slot"], pa.int64()), "shard": pa.array(np.full(len(rows), shard), pa.int64()),
                    "doc_id": pa.array(rows["doc_id"], pa.int64()), "tokens": pa.array([t.tobytes() for t in rows["tokens"]], pa.binary())})

    return files.mapInArrow(records, "slot bigint, shard bigint, doc_id bigint, tokens binary")


def documents_in_training_order(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every stored document's tokens in training order and list the sequences as read back."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = new_work_dir(spark, "training-order")
    write_training_order(spark.read.parquet(f"{root}/documents.parquet"), ranks_file, folder)
    return read_training_order(spark, folder).select("slot", "shard", "doc_id", F.sha2("tokens", 256).alias("tokens_sha256"))
