"""Compare the contents of documents through packets of hashed keys.

Finding passages that occur twice means asking, for nearly every position of
every text, whether its hash occurs elsewhere.  A row for each position would
cost many times the text.  So documents are dealt into groups of some
megabytes; a group sends each bucket of the hash space one packet with the
keys that fall into it and their places in the group, and gets back the places
whose keys matter.

Rows of a group are put in order by content, so a place means the same when a
lost task is run again.  A group sends each distinct key once however often it
holds it, so the most frequent passage costs a bucket one entry from each
group.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text of one group of documents, in bytes.
GROUP_BYTES = 8_000_000
#: With groups by id, the number of the first group of documents that lack one.
WITHOUT_ID = 1 << 30

PACKET = "bucket int, origin int, places binary, keys binary"
ANSWER = "bucket int, places binary"


def grouped_documents(docs: DataFrame, id_col: str, text_col: str, *, group_bytes: int | None = None,
                      by_id: bool = False) -> tuple[DataFrame, int]:
    """Documents dealt into groups: (bucket, id, text, row), and the number of groups planned.

    ``row`` is a struct of all the document's columns but the text; a null text
    is empty.  ``by_id`` gives each group a range of ids, in the groups' order;
    the documents that lack one are dealt by their text into groups of their
    own, numbered from ``WITHOUT_ID``.
    """
    length = F.octet_length(text_col)
    sizes = docs.agg(F.sum(length), F.sum(F.when(F.col(id_col).isNull(), length))).first()
    groups, without_id = (max(1, math.ceil((size or 0) / (group_bytes or GROUP_BYTES))) for size in sizes)
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    dealt = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.struct(*others).alias("row"))
    if by_id:
        dealt = dealt.withColumn("order", F.col("id").cast("double"))
        shares = [i / groups for i in range(1, groups)] or [0.5]
        bounds = dealt.agg(F.percentile_approx("order", shares, max(10_000, 20 * groups))).first()[0] or [0.0]
        splits = [-math.inf, *sorted(set(bounds)), math.inf]
        dealt = Bucketizer(splits=splits, inputCol="order", outputCol="range", handleInvalid="keep").transform(dealt)
        last = F.lit(WITHOUT_ID) + F.pmod(F.xxhash64("text"), F.lit(without_id))
        bucket = F.when(F.col("id").isNull(), last).otherwise(F.col("range")).cast("int")
        return dealt.select(bucket.alias("bucket"), "id", "text", "row"), groups
    bucket = F.pmod(F.xxhash64("id", "text"), F.lit(groups)).cast("int")
    return dealt.select(bucket.alias("bucket"), "id", "text", "row"), groups


def in_order(table):
    """A group's rows in an order that depends on their content alone."""
    import pyarrow as pa
    import pyarrow.compute as pc

    texts = table.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    order = pc.sort_indices(pa.table({"id": table.column("id"), "text": texts}), [("id", "ascending"), ("text", "ascending")])
    return table.take(order)


def planes(values) -> bytes:
    """The numbers' first bytes, then their second bytes and so on: equal bytes meet and compress well."""
    import numpy as np

    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: str):
    """The numbers that ``planes`` wrote."""
    import numpy as np

    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_places(places) -> bytes:
    """Ascending places as the steps between them."""
    import numpy as np

    return planes(np.diff(places, prepend=0).astype("<u4"))


def unpacked_places(data: bytes):
    """The places that ``packed_places`` wrote."""
    import numpy as np

    return np.cumsum(from_planes(data, "<u4"), dtype=np.int64)


def bucket_of(hashes, buckets: int):
    """The bucket of the hash space that each hash falls into, chosen by its upper half."""
    import numpy as np

    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def packets(origin: int, buckets: int, places, to, keys):
    """One packet for each of the buckets ``to``, with the keys' places in ascending order."""
    import numpy as np
    import pyarrow as pa

    to = to.astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(to, kind="stable")
    edges = np.searchsorted(to[order], np.arange(buckets + 1))
    places, keys = places[order], keys[order]
    full = np.flatnonzero(np.diff(edges))
    return pa.table({
        "bucket": pa.array(full, pa.int32()), "origin": pa.array(np.full(len(full), origin), pa.int32()),
        "places": pa.array([packed_places(places[edges[b]:edges[b + 1]]) for b in full], pa.binary()),
        "keys": pa.array([planes(keys[edges[b]:edges[b + 1]]) for b in full], pa.binary())})


def opened(table, kind: str):
    """Keys, origins and places of all packets that reached a bucket."""
    import numpy as np

    keys = [from_planes(k, kind) for k in table.column("keys").to_pylist()]
    places = [unpacked_places(p) for p in table.column("places").to_pylist()]
    origins = np.repeat(table.column("origin").to_numpy(), [len(k) for k in keys])
    return np.concatenate(keys), origins, np.concatenate(places)


def answers(origins, places):
    """One row for each origin with its places in ascending order."""
    import numpy as np
    import pyarrow as pa

    order = np.lexsort((places, origins))
    origins, places = origins[order], places[order]
    to, first = np.unique(origins, return_index=True)
    parts = np.split(places, first[1:]) if len(to) else []
    return pa.table({"bucket": pa.array(to, pa.int32()), "places": pa.array([packed_places(p) for p in parts], pa.binary())})


def answered(table):
    """All places that a group got back."""
    import numpy as np

    return np.concatenate([np.zeros(0, np.int64), *(unpacked_places(p) for p in table.column("places").to_pylist())])


def distinct_keys(keys):
    """Of the entries with each distinct key: the first one's place, and how many there are; and each entry's key number."""
    import numpy as np

    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.append(starts, len(keys))), number
