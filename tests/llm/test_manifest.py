from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from voxpop.llm.manifest import folded, proofs, proven_documents, siblings_digest, write_manifest
from voxpop.session import new_work_dir

FIELDS = ["doc_id", "lang", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def steps(nodes: list[str]):
    """The root above some nodes, and for each of them the digests beside its way up, as (before, after) pairs."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for k, place in enumerate(at):
            run = runs[place // 2]
            ways[k].append(("".join(run[:place % 2]), "".join(run[place % 2 + 1:])))
            at[k] = place // 2
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], ways


def expected(rows, leaf):
    """(leaf, subroot, root, way) of every row, sorted; ``rows`` are dicts."""
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    roots, found = [], []
    for name in names:
        ordered = sorted(trees[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        root, ways = steps([leaf(r) for r in ordered])
        roots.append(root)
        found.append(list(zip(ordered, ways)))
    root, tops = steps(roots)
    return [(row, leaf(row), subroot, root, way + top) for group, subroot, top in zip(found, roots, tops) for row, way in group]


def test_manifest_of_odd_rows(spark, table):
    """Repeated rows and ids, nulls everywhere, a tree of one row and one that fills more than a page."""
    rows = [(i, "en", f"text {i}") for i in range(300)] + [(7, "en", "another text"), (7, "en", "text 7"), (None, "en", None)]
    rows += [(1, None, "é"), (2, None, ""), (3, "zz", "alone")]
    docs = table(rows, "doc_id bigint, lang string, text string").selectExpr("*", "'x' as digest", "1 as rank", "'y' as tree", "text as row")
    folder = new_work_dir(spark, "manifest")
    root = write_manifest(docs, folder, fields=FIELDS, keep=["lang", "text"])
    got = proofs(spark, folder).withColumn("folded", folded(F.col("leaf"), F.col("path"))).select("row.*", "leaf", "subroot", "root", siblings_digest(F.col("path")), "folded").collect()
    want = expected([dict(zip(FIELDS, r)) for r in rows], lambda r: leaf_of(*[r[f] for f in FIELDS]))
    assert {r[5] for r in got} == {root} and {r[7] for r in got} == {root}
    assert sorted(map(str, (tuple(r[:7]) for r in got))) == sorted(
        str((*[r[f] for f in FIELDS], leaf, sub, top, digest("".join(a + b for a, b in way)))) for r, leaf, sub, top, way in want)


def test_proofs_of_chosen_rows_only(spark, table):
    folder = new_work_dir(spark, "manifest")
    root = write_manifest(table([(i, "en", str(i)) for i in range(600)], "doc_id bigint, lang string, text string"), folder, fields=FIELDS)
    chosen = spark.read.parquet(f"{folder}/leaves").where("row.doc_id in (3, 555)")
    got = proofs(spark, folder, chosen).select("row.doc_id", folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted(map(tuple, got)) == [(3, root), (555, root)]


def test_empty_table_has_no_root(spark):
    folder = new_work_dir(spark, "manifest")
    assert write_manifest(spark.createDataFrame([], "doc_id bigint, lang string, text string"), folder, fields=FIELDS) is None
    assert proofs(spark, folder).collect() == []


def test_altered_documents_fail(spark, small):
    names = ("doc_id", "source", "lang", "n_chars", "text")
    docs = [r.asDict() for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = {}
    for row, leaf, subroot, root, way in expected(docs, lambda r: leaf_of(*[r[n] for n in names])):
        altered = crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None
        up = leaf_of(*[row[n] + 1 if n == "n_chars" and altered else row[n] for n in names])
        for before, after in way:
            up = digest(before + up + after)
        want[row["doc_id"]] = (leaf, subroot, root, digest("".join(a + b for a, b in way)), up, not altered)
    assert {r[0]: tuple(r[1:]) for r in proven_documents(spark, small).collect()} == want
