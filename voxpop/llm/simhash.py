"""Near-duplicate documents by SimHash, with an inverted index on byte positions.

Two 64-bit fingerprints that differ in at most ``b`` bits agree in at least
``8 - b`` of their eight bytes.  The index therefore lists every distinct
fingerprint under each choice of that many positions with the bytes found
there: fingerprints that meet in a list already share the guaranteed minimum.
Their shared positional bytes are tallied, pairs that reach the minimum are
kept, and their differing bits are counted.

A list is read as a sorted run.  A long one, as a large group of near copies
makes, is not compared pair by pair: members already linked leave the search,
so a dense run costs little more than one pass, and it gives one link per
member.  Runs beyond a bound are indexed again on the half bytes of the
remaining positions, after which no list can hold more than 65,536 distinct
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.llm.components import connected_components
from voxpop.llm.rows import annotate
from voxpop.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Distinct fingerprints of one list that a task compares; longer lists are indexed again.
RUN_LIMIT = 20_000
#: Up to this length, a list's pairs are compared at once.
SHORT_RUN = 12


def fingerprints(docs: DataFrame, shingle_words: int, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (a signed 64-bit integer) to each row's struct ``row``.

    A bit is set if more than half of the shingles' hashes have it.  A text of
    fewer words than a shingle is one shingle; a null or wordless text gives 0.
    """
    def start():
        from itertools import accumulate

        import numpy as np
        from xxhash import xxh64_digest

        def fingerprint(text: str | None) -> bytes:
            words = (text or "").encode().lower().split()
            if not words:
                return bytes(8)
            joined = b" ".join(words)
            ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
            starts = [0, *(e + 1 for e in ends)]
            width = min(shingle_words, len(words))
            hashes = b"".join([xxh64_digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1:])])
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
            return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes()

        def run(texts):
            found = b"".join([fingerprint(t.as_py()) for t in texts])
            return [np.frombuffer(found, ">u8").astype("<u8").view(np.int64)]

        return run

    return annotate(docs, text_col, "fingerprint bigint", start, keep)


def position_masks(unit_bits: int, within: int, choose: int) -> list[int]:
    """Masks that keep ``choose`` of the fingerprint's units lying inside the mask ``within``."""
    unit = (1 << unit_bits) - 1
    units = [unit << at for at in range(0, 64, unit_bits) if (unit << at) & within]
    return [sum(picked) for picked in combinations(units, choose)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked(prints, nodes, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of ``nodes`` whose fingerprints are connected at ``max_bits``, one for each member."""
    import numpy as np

    links = []
    while len(nodes) > 1:
        queue, prints, nodes = [(prints[0], nodes[0])], prints[1:], nodes[1:]
        while queue and len(nodes):
            value, node = queue.pop()
            differing = prints ^ value
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            if near.any():
                found = list(zip(prints[near], nodes[near]))
                links += [(int(node), int(other)) for _, other in found]
                queue += found
                prints, nodes = prints[~near], nodes[~near]
    return links


def links_in_lists(lists: DataFrame, max_bits: int, run_limit: int | None) -> DataFrame:
    """Links (a, b) inside each list of (list, bytes, print, node) rows.

    Members of lists longer than ``run_limit`` come out with their list's
    number and no second end, to be indexed again.
    """
    ordered = lists.repartition("list", "bytes").sortWithinPartitions("list", "bytes", "print")

    def search(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def answer(a, b, numbers):
            return pa.RecordBatch.from_pydict({
                "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "list": pa.array(numbers, pa.int32())})

        def pairs(prints, nodes, starts, length):
            """Links of all runs of one short length."""
            rows = starts[:, None] + np.arange(length)
            for i, j in combinations(range(length), 2):
                differing = prints[rows[:, i]] ^ prints[rows[:, j]]
                same = differing.view(np.uint8).reshape(-1, 8) == 0
                near = (same.sum(1) >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
                yield nodes[rows[near, i]], nodes[rows[near, j]]

        def finish(prints, nodes, edges):
            a, b = [], []
            starts, lengths = edges[:-1], np.diff(edges)
            for length in range(2, SHORT_RUN + 1):
                if (of := starts[lengths == length]).size:
                    for x, y in pairs(prints, nodes, of, length):
                        a.append(x)
                        b.append(y)
            for first, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
                found = linked(prints[first:first + length], nodes[first:first + length], max_bits)
                if found:
                    x, y = np.array(found, np.int64).T
                    a.append(x)
                    b.append(y)
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                once = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
                return answer(once[:, 0], once[:, 1], np.full(len(once), -1))
            return None

        held: list = []
        passing = None  # the list whose members are passed on because it is too long
        for batch in batches:
            parts = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            parts[2] = parts[2].view(np.uint64)
            columns = [np.concatenate([h, p]) for h, p in zip(held, parts)] if held else parts
            numbers, keys, prints, nodes = columns
            if not len(numbers):
                continue
            new = np.flatnonzero((numbers[1:] != numbers[:-1]) | (keys[1:] != keys[:-1])) + 1
            if passing == (numbers[0], keys[0]):
                first = int(new[0]) if len(new) else len(numbers)
                yield answer(nodes[:first], [None] * first, numbers[:first])
                held = columns = [c[first:] for c in columns]
                numbers, keys, prints, nodes = columns
                new = new[1:] - first
                if not len(numbers):
                    held = []
                    continue
            passing = None
            last = int(new[-1]) if len(new) else 0
            found = finish(prints, nodes, np.array([0, *new]))
            if found is not None:
                yield found
            held = [c[last:] for c in columns]
            if run_limit and len(held[0]) > run_limit:
                passing = (held[0][0], held[1][0])
                yield answer(held[3], [None] * len(held[3]), held[0])
                held = []
        if held:
            found = finish(*held[2:], np.array([0, len(held[0])]))
            if found is not None:
                yield found

    return ordered.mapInArrow(search, "a bigint, b bigint, list int")


def near_links(distinct: DataFrame, max_bits: int, run_limit: int = RUN_LIMIT) -> DataFrame:
    """Links (a, b) that connect all (node, print) rows within ``max_bits`` of each other."""
    masks = position_masks(8, (1 << 64) - 1, 8 - max_bits)

    def listed(rows: DataFrame, keep: list[int]) -> DataFrame:
        keys = F.explode(F.array(*(F.struct(F.lit(i).alias("list"), F.col("print").bitwiseAND(F.lit(signed(m))).alias("bytes"))
                                   for i, m in enumerate(keep)))).alias("key")
        return rows.select("print", "node", keys).select("key.list", "key.bytes", "print", "node")

    first = links_in_lists(listed(distinct, masks), max_bits, run_limit).checkpoint()
    links = first.where("b is not null").select("a", "b")
    crowded = first.where("b is null").select(F.col("a").alias("node"), "list").distinct()
    if crowded.isEmpty():
        return links
    for number in [r[0] for r in crowded.select("list").distinct().collect()]:  # at most one for each choice of positions
        free = ((1 << 64) - 1) ^ masks[number]
        halves = position_masks(4, free, max_bits)
        members = crowded.where(F.col("list") == number).join(distinct, "node").select("node", "print")
        finer = links_in_lists(listed(members, [masks[number] | h for h in halves]), max_bits, None)
        links = links.unionByName(finer.select("a", "b"))
    return links


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text", run_limit: int = RUN_LIMIT) -> DataFrame:
    """The fingerprint and group of every document.

    Returns (id_col, fingerprint, component_id): documents whose fingerprints
    differ in ``max_bits`` bits or fewer are linked, and a group is named by the
    smallest id that can be reached.  Null, empty and wordless texts share the
    fingerprint 0.  Copies are reduced to one fingerprint before any search, so
    a large group of exact copies costs one list entry.  A row without an id
    belongs to the group of its fingerprint.
    """
    checkpoint_root(docs.sparkSession)
    every = (fingerprints(docs, shingle_words, text_col=text_col, keep=[id_col])
             .select(F.col(f"row.`{id_col}`").cast("bigint").alias("id"), F.col("fingerprint").alias("print")).checkpoint())
    distinct = every.groupBy("print").agg(F.min("id").alias("node")).where("node is not null").checkpoint()
    groups = connected_components(near_links(distinct, max_bits, run_limit))
    named = distinct.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return every.join(named, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
