"""Map functions over document texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Text handed to a function at once, in bytes; a longer single text comes alone.
CHUNK_BYTES = 4_000_000


def slices(texts, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of an Arrow string array that hold about ``limit`` bytes each."""
    import numpy as np
    import pyarrow.compute as pc

    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield first, after
        first = after


def annotate(docs: DataFrame, text_col: str, results: str, start: Callable[[], Callable], keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns computed from each text.

    ``start`` runs once per task and returns a function from an Arrow string
    array to one list or array per column of ``results`` (a DDL string).  The
    answer has a struct column ``row`` with the input's columns (or those in
    ``keep``) beside the new ones, so that no names can clash.
    """
    kept = list(keep) if keep is not None else docs.columns
    inner = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]
    packed = docs.select(F.struct(*inner).alias("row"), F.col(text_col).cast("string").alias("text"))
    added = StructType.fromDDL(results)
    schema = StructType([packed.schema["row"], *(StructField(f.name, f.dataType) for f in added)])

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        function, types = start(), to_arrow_schema(added).types
        for batch in batches:
            rows, texts = batch.column(0), batch.column(1)
            for first, after in slices(texts):
                answers = function(texts.slice(first, after - first))
                arrays = [a if isinstance(a, pa.Array) and a.type == t else pa.array(a, t) for a, t in zip(answers, types)]
                yield pa.RecordBatch.from_arrays([rows.slice(first, after - first), *arrays], ["row", *added.names])

    mapped = packed.mapInArrow(run, schema)
    renamed = F.struct(*(F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(kept)))
    return mapped.select(renamed.alias("row"), *added.names)
