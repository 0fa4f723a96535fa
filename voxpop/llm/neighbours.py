"""Nearest vectors by cosine, found through cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns a unit vector, and its nearest signed axis names the bucket
that it falls into; each table has a rotation of its own.  A query looks into
the buckets of its nearest axes in every table, and what it finds there is
ranked by the exact cosine of the original vectors.

Equal vectors are indexed once, with as many of their ids as an answer can need.
A bucket with many vectors or queries is cut into blocks, and every block of
queries meets every block of vectors, so nothing is left out and no task holds
more than two blocks.  A query whose buckets hold too few vectors is compared
with all of them in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxpop.session import new_work_dir

#: Rotations, and axes that a query tries in each: more of either find more neighbours and compare more pairs.
TABLES, PROBES = 8, 16
#: Vectors or queries of a bucket that are compared at once.
BLOCK = 2048

FOUND = "query bigint, near bigint, score double"


def takes_part(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def hadamard(values):
    """The fast Hadamard transform of each row; the rows' length is a power of two."""
    import numpy as np

    rows, width = values.shape
    half = 1
    while half < width:
        pairs = values.reshape(rows, -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return values / np.sqrt(width)


def signed_axes(vectors, table: int, probes: int):
    """Numbers of each vector's nearest signed axes after a table's rotation, nearest first."""
    import numpy as np

    width = 1 << (vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    for flips in signs:
        turned = hadamard(turned * flips)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """(id, vector, dimension, table, bucket): vectors beside the buckets of their nearest axes."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            sizes = batch.column("dimension").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                values = matrix(rows.column("vector"))
                buckets = np.stack([signed_axes(values, table, probes) for table in range(tables)], axis=1)
                flat = pa.array(buckets.ravel(), pa.int32())
                steps = pa.array(np.arange(len(rows) + 1) * tables * buckets.shape[2], pa.int32())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(steps, flat)], ["id", "vector", "dimension", "buckets"])

    schema = "id bigint, vector array<double>, dimension int, buckets array<int>"
    placed = vectors.select("id", "vector", "dimension").mapInArrow(run, schema)
    each = placed.select("id", "vector", "dimension", F.size("buckets").alias("n"), F.posexplode("buckets").alias("at", "bucket"))
    return each.select("id", "vector", "dimension", F.expr(f"cast(at div (n div {tables}) as int)").alias("table"), "bucket")


def matrix(column):
    """An Arrow array of equally long lists as rows of numbers."""
    import numpy as np

    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(count: int) -> Callable:
    """Compare a block of queries with a block of vectors: the nearest of the block for each query."""
    def compare(queries, vectors):
        import numpy as np
        import pyarrow as pa

        if not queries.num_rows or not vectors.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = vectors.column("id").to_numpy()
        order = np.argsort(ids)
        ids, own = ids[order], queries.column("id").to_numpy()
        values, asked = (matrix(t.column("vector").combine_chunks()) for t in (vectors.take(pa.array(order)), queries))
        lengths, asked_lengths = (np.sqrt((m * m).sum(axis=1)) for m in (values, asked))
        close = asked / asked_lengths[:, None] @ (values / lengths[:, None]).T
        kept = min(count, len(ids))
        # rounding may part equal cosines, so what comes close to the last one stays in
        edge = np.partition(close, len(ids) - kept, axis=1)[:, len(ids) - kept]
        row, at = np.nonzero(close >= edge[:, None] - 1e-12)
        scores = (asked[row] * values[at]).sum(axis=1) / (asked_lengths[row] * lengths[at])
        best = np.lexsort((at, -scores, row))
        place = np.arange(len(best)) - np.searchsorted(row[best], row[best])
        best = best[place < kept]
        return pa.table({"query": own[row[best]], "near": ids[at[best]], "score": scores[best]})

    return compare


def met_in_buckets(queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest vectors of each query within each block of its buckets."""
    keys = ["dimension", "table", "bucket"]
    # one row for each bucket: at most two for each axis and table
    blocks = [side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name)) for side, name in ((queries, "query_blocks"), (vectors, "vector_blocks"))]
    cut = blocks[0].join(blocks[1], keys)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return (side.join(cut, keys).withColumn(own, block)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("id", "vector", *keys, "query_blocks", "vector_blocks"))

    groups = [*keys, "query_blocks", "vector_blocks"]
    left = dealt(queries, "query_blocks", "vector_blocks").groupBy(*groups)
    return left.cogroup(dealt(vectors, "vector_blocks", "query_blocks").groupBy(*groups)).applyInArrow(nearest(count), FOUND)


def nearest_vectors(rows: DataFrame, asked: Column, *, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``count`` nearest other rows of every row for which ``asked`` holds: (query_id, rank, id, score).

    Ids are whole numbers; a row that repeats another's id and vector is the same
    row, and a row without an id takes no part.  Nor does a vector without a
    direction (null, empty, zero, or with a null or non-finite component).
    Vectors are compared with those of the same length.  Equal cosines are
    ranked by id.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "neighbours")
    vector = F.col(vector_col).cast("array<double>")
    valid = rows.where(takes_part(vector) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.transform(vector, lambda x: x + 0.0).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked")).distinct()
    # of equal vectors, the smallest ids; the limit acts before the shuffle, so a common vector sends few rows
    first = valid.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= count + 1)
    first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        F.col("ids")[0].alias("id"), "vector", F.size("vector").alias("dimension"), "ids").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    valid.where("asked").select(F.col("id").alias("query_id"), "vector").join(vectors.select("id", "vector"), "vector").select(
        "query_id", "id").write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    searched = vectors.join(queries.select("id").distinct(), "id", "left_semi")

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("query", "near").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "near")
        return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1).drop("place")

    best(met_in_buckets(hashed(searched, tables, probes), hashed(vectors, tables, 1), count + 1)).write.parquet(f"{folder}/found/by=bucket")
    found = spark.read.parquet(f"{folder}/found/by=bucket")
    sizes = vectors.select(F.col("id").alias("near"), F.size("ids").alias("rows"))
    enough = found.join(sizes, "near").groupBy(F.col("query").alias("id")).agg(F.sum("rows").alias("rows")).where(F.col("rows") > count)
    everywhere = [F.lit(-1).alias("table"), F.lit(-1).alias("bucket")]
    left = searched.join(enough, "id", "left_anti").select("id", "vector", "dimension", *everywhere)
    if not left.isEmpty():
        every = spark.read.parquet(f"{folder}/vectors").select("id", "vector", "dimension", *everywhere)
        best(met_in_buckets(left, every, count + 1)).write.parquet(f"{folder}/found/by=all")
        whole = spark.read.parquet(f"{folder}/found/by=all")
        found = found.join(whole.select("query").distinct(), "query", "left_anti").unionByName(whole)
    named = found.join(vectors.select(F.col("id").alias("near"), F.explode("ids").alias("found_id")), "near")
    pairs = queries.join(named, F.col("id") == F.col("query")).where("found_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "found_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("id"), "score")


def neighbours_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    found = nearest_vectors(rows, F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
