"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

Every row is a leaf.  The leaves of a tree (one for each language, say) are
hashed together in runs of ``FANOUT``, level by level, and the trees' roots in
the same way.  What is stored is a content-addressed graph: records that lead
from a node's digest to the digests of its children.  The records of some
levels lie together in a page, found by the digest at its top.

A proof is read off from the top.  Requests for leaves start at the root; the
digits of a leaf's rank choose a child at each level, and the children that
were not chosen are collected.  The path read backwards folds the leaf up to
the root.  A step of a path is the text that is hashed at that level, with ``_``
in the place of the digest from below.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from voxpop.llm.ranking import ranked
from voxpop.session import new_work_dir

FANOUT = 2
#: Levels of a page: with a fanout of 2 it holds the records above 256 nodes.
PAGE_LEVELS = 8
PAGE_NODES = FANOUT ** PAGE_LEVELS

RECORDS = ArrayType(StructType([StructField("digest", StringType()), StructField("children", ArrayType(StringType()))]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each with its length before it; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.replace(step, F.lit("_"), below), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of the digests beside a leaf's way to the root, from the leaf up."""
    return F.sha2(F.replace(F.concat_ws("", path), F.lit("_"), F.lit("")), 256)


@F.udf(RECORDS, useArrow=True)
def page_records(digests: list[str], whole: bool):
    """Records above the nodes of a page, the topmost last: over all its levels, or up to the tree's root."""
    from hashlib import sha256

    records, level = [], 0
    while level < PAGE_LEVELS if whole else len(digests) > 1:
        runs = [digests[i:i + FANOUT] for i in range(0, len(digests), FANOUT)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records += [{"digest": d, "children": run} for d, run in zip(digests, runs)]
        level += 1
    return records


def write_pages(nodes: DataFrame, folder: str) -> DataFrame:
    """Store the records above each tree's leaves (tree, rank, size, digest); returns (tree, size, height, digest) of the roots.

    ``height`` counts the pages between a tree's root and a leaf.
    """
    spark, height = nodes.sparkSession, 0
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while not height or largest > 1:
        node = F.struct("rank", "digest")
        pages = nodes.groupBy("tree", "size", F.expr(f"rank div {PAGE_NODES}").alias("page")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        records = page_records(F.col("nodes.digest"), F.col("size") > PAGE_NODES)
        stored = pages.select("tree", "size", "page", "nodes", records.alias("records")).select(
            "tree", "size", "page", "records", F.coalesce(F.try_element_at("records", F.lit(-1))["digest"], F.col("nodes")[0]["digest"]).alias("digest"))
        stored.write.parquet(f"{folder}/height={height}")
        done = spark.read.parquet(f"{folder}/height={height}")
        nodes = done.where(F.col("size") > PAGE_NODES).select(
            "tree", F.col("page").alias("rank"), F.ceil(F.col("size") / PAGE_NODES).alias("size"), "digest")
        height, largest = height + 1, -(-largest // PAGE_NODES)
    return spark.read.parquet(folder).where(F.col("size") <= PAGE_NODES).select("tree", "size", (F.col("height") + 1).alias("height"), "digest")


def write_manifest(docs: DataFrame, folder: str, *, fields: Sequence[str], id_col: str = "doc_id", tree_col: str = "lang",
                   keep: Sequence[str] = ()) -> str | None:
    """Store the manifest of a table in a new folder and return its root; a table without rows has none.

    A row's digest covers ``fields``.  Leaves are in the order of ``id_col``, and
    rows that share an id in that of their digests; nulls come first, as they do
    among the trees.  The columns in ``keep`` are stored beside the leaves.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("-"))
    kept = F.struct(*[F.col(c).alias(c) for c in (id_col, *keep)])
    docs.select(tree.alias("tree"), kept.alias("row"), row_digest(*[F.col(c) for c in fields]).alias("digest")).write.parquet(f"{folder}/digests")
    leaves = ranked(spark.read.parquet(f"{folder}/digests"), ["tree"], [F.col(f"row.`{id_col}`"), F.col("digest")])
    leaves.write.parquet(f"{folder}/leaves")
    trees = write_pages(spark.read.parquet(f"{folder}/leaves").select("tree", "rank", "size", "digest"), f"{folder}/pages")
    named = trees.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("height").alias("name_height"), "digest")
    ranked(named, ["tree"], [F.col("name")]).write.parquet(f"{folder}/trees")
    top = write_pages(spark.read.parquet(f"{folder}/trees").select("tree", "rank", "size", "digest"), f"{folder}/top")
    root = top.first()
    return root.digest if root else None


def walked(batches: Iterator) -> Iterator:
    """For each page, the way from its top to each of the nodes asked for, and their digests."""
    import pyarrow as pa

    for batch in batches:
        for at in range(batch.num_rows):
            page = batch.slice(at, 1)
            records = {r["digest"]: r["children"] for r in page.column("records")[0].as_py() or []}
            top, levels = page.column("digest")[0].as_py(), 0
            below = top
            while below in records:
                below, levels = records[below][0], levels + 1
            ways, ends = [], []
            for digit in page.column("digits")[0].as_py():
                node, way = top, []
                for level in reversed(range(levels)):
                    chosen, children = digit // FANOUT ** level % FANOUT, records[node]
                    way.append("".join([*children[:chosen], "_", *children[chosen + 1:]]))
                    node = children[chosen]
                ways.append(way)
                ends.append(node)
            yield pa.RecordBatch.from_arrays(
                [page.column("asked"), page.column("path"), pa.array([ways], pa.list_(pa.list_(pa.string()))), pa.array([ends], pa.list_(pa.string()))],
                ["asked", "path", "ways", "ends"])


def descend(front: DataFrame, pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Lead requests (tree, rank, row) from the top of their tree down to its leaves.

    ``front`` has a tree's ``height``, the digest of its root and the path that
    led there.  Returns the requests with the leaf's digest and its whole path,
    from the top.  Requests on the same way go together until it forks.
    """
    highest = front.agg(F.max("height")).first()[0] or 0
    nodes = None
    for height in reversed(range(highest)):
        entering = front.where(F.col("height") == height + 1).select("tree", F.lit(0).cast("bigint").alias("page"), "digest", "path")
        nodes = entering if nodes is None else nodes.select("tree", F.col("rank").alias("page"), "digest", "path").unionByName(entering)
        wanted = requests if not height else requests.select(
            "tree", F.expr(f"rank div {PAGE_NODES ** height}").alias("rank"), F.lit(None).cast(requests.schema["row"].dataType).alias("row")).distinct()
        asked = wanted.groupBy("tree", F.expr(f"rank div {PAGE_NODES}").alias("page")).agg(F.collect_list(F.struct("tree", "rank", "row")).alias("asked"))
        records = pages.where(F.col("height") == height).select("digest", "records").dropDuplicates(["digest"])
        met = nodes.join(asked, ["tree", "page"]).join(records, "digest").select(
            "digest", "path", "asked", F.transform("asked", lambda a: (a["rank"] % PAGE_NODES).cast("int")).alias("digits"), "records")
        schema = StructType([met.schema["asked"], met.schema["path"], *StructType.fromDDL("ways array<array<string>>, ends array<string>")])
        led = met.mapInArrow(walked, schema)
        nodes = led.select("path", F.explode(F.arrays_zip("asked", "ways", "ends")).alias("leaf")).select(
            "leaf.asked.*", F.col("leaf.ends").alias("digest"), F.concat("path", "leaf.ways").alias("path"))
    return nodes


def proofs(spark: SparkSession, folder: str, requests: DataFrame | None = None) -> DataFrame:
    """A proof for every leaf of a stored manifest, or for those in ``requests`` (rows of its ``leaves`` table).

    Returns the kept columns as ``row``, with ``leaf``, ``subroot``, ``root`` and
    ``path``, the steps from the leaf up to the root.
    """
    wanted = (spark.read.parquet(f"{folder}/leaves") if requests is None else requests).select("tree", "rank", "row")
    top = spark.read.parquet(f"{folder}/top")
    root = top.where(F.col("size") <= PAGE_NODES).select("tree", (F.col("height") + 1).alias("height"), "digest", F.array().cast("array<string>").alias("path"))
    trees = spark.read.parquet(f"{folder}/trees").select("tree", "rank", F.struct("name", "name_height").alias("row"))
    first = root.first()
    if first is None:
        empty = wanted.select("row", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root")], F.array().cast("array<string>").alias("path"))
        return empty.where(F.lit(False))
    subroots = new_work_dir(spark, "subroots")
    descend(root, top, trees).select(F.col("row.name").alias("tree"), F.col("row.name_height").alias("height"), "digest", "path").write.parquet(subroots)
    fronts = spark.read.parquet(subroots)
    found = descend(fronts, spark.read.parquet(f"{folder}/pages"), wanted)
    named = fronts.select("tree", F.col("digest").alias("subroot"))
    return found.join(named, "tree").select("row", F.col("digest").alias("leaf"), "subroot", F.lit(first.digest).alias("root"), F.reverse("path").alias("path"))


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """Build the manifest of the stored documents, then check every document against it after some were altered.

    One document in seven, by the checksum of its id, has its character count
    raised by one; ``verified`` tells whether a document still leads to the root.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    after = row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields])
    folder = new_work_dir(spark, "manifest")
    write_manifest(docs.withColumn("after", F.when(altered, after)), folder, fields=fields, keep=["after"])
    proven = proofs(spark, folder).withColumn("folded_root", folded(F.coalesce("row.after", "leaf"), F.col("path")))
    return proven.select("row.doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
