"""Remove text that an earlier document already has, by sorting suffixes.

Every 50-byte string that also starts in a document with a smaller id goes.
Sorting the suffixes at all byte positions by their first 50 bytes would show
them, but would move each text fifty times.  Two steps come before:

* Suffixes are sampled where the text itself says so: from every 50-byte string,
  the 24-byte piece with the smallest hash is an anchor, so equal strings have
  the same anchor.  An anchor that no other document has clears its surroundings.
* If an earlier document has the same anchor with the same bytes as far as any
  50-byte string around it reaches, all those strings are repeats at once.

The suffixes that stay open, at the edges of repeated passages, are keyed by
their leading tokens (the first four bytes, then a hash of all fifty).
Splitters sampled from the texts deal them into ranges, each range is sorted by
multikey sort, and neighbours with the same tokens are compared.  The splitters
are whole keys, so equal suffixes never lie on two sides of a boundary, and a
frequent leading token is spread over several ranges.

Groups hold ranges of document ids in ascending order, so which document comes
first is known from the suffix's place alone.  Documents without an id fill
several last groups, which count as one: none of them is earlier than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voxpop.llm import exchange, tokens

WINDOW_BYTES = 50
#: Length of an anchor: a multiple of 8.
ANCHOR_BYTES = 24
#: Text of one group of documents, in bytes.
GROUP_BYTES = 4_000_000
#: Bytes of text whose anchors are chosen at once.
SLICE_BYTES = 1_000_000
#: Suffixes that the splitters are sampled from.
SAMPLED_SUFFIXES = 20_000
#: What an answer says about a place: compare the suffixes around its anchor, drop them, or drop this suffix.
COMPARE, COPY, REPEAT = 0, 1, 2
#: What a group sends of an anchor: 24 bits of its hash in two parts, and the whole hash of its surroundings.
ANCHOR_KEY = "<u2,u1,<u8"


def multikey_order(columns):
    """Stable order by the first key, then, among ties only, by the next one."""
    import numpy as np

    order = np.argsort(columns[0], kind="stable")
    run = np.cumsum(np.diff(columns[0][order], prepend=columns[0][order][:1]) != 0)
    for column in columns[1:]:
        tied = np.flatnonzero(np.bincount(run)[run] > 1) if len(run) else run
        rows = order[tied]
        order[tied] = rows[np.lexsort((column[rows], run[tied]))]
        ordered = column[order]
        run = np.cumsum((np.diff(run, prepend=0) != 0) | (np.diff(ordered, prepend=ordered[:1]) != 0))
    return order, run


def smallest(values, width: int):
    """The minimum of each run of ``width`` neighbours."""
    import numpy as np

    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


class GroupSuffixes:
    """The bytes of a group of documents, end to end, and the suffixes that matter."""

    def __init__(self, table, window: int):
        import numpy as np
        import pyarrow as pa

        self.table, self.window, self.reach = exchange.in_order(table), window, window - ANCHOR_BYTES
        texts = self.table.column("text").combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        self.data, self.offsets = tokens.text_bytes(texts)
        self.ids = self.table.column("id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        self.lanes = tokens.lanes(self.data)

    def document(self, places):
        """Row number of the document that holds each place."""
        import numpy as np

        return np.searchsorted(self.offsets, places, side="right") - 1

    def hashed(self, places, steps):
        """A hash of the eight-byte lanes at these steps from each place."""
        found = self.lanes[places + steps[0]]
        for step in steps[1:]:
            found = tokens.mixed(found, self.lanes[places + step])
        return found

    def anchors(self):
        """Places of all anchors, with a hash of the anchor and one of everything around it."""
        import numpy as np

        found, first = [np.zeros(0, np.int64)], 0
        while first < len(self.offsets) - 1:
            after = max(first + 1, int(np.searchsorted(self.offsets, self.offsets[first] + SLICE_BYTES, side="right")) - 1)
            found.append(self._anchors(first, after))
            first = after
        places = np.concatenate(found)
        anchor = self.hashed(places, range(0, ANCHOR_BYTES, 8))
        doc = self.document(places)
        left = np.minimum(places - self.offsets[doc], self.reach)
        right = np.minimum(self.offsets[doc + 1] - places, self.window)
        around = np.empty(len(places), np.uint64)
        inside = (left == self.reach) & (right == self.window)
        around[inside] = self.hashed(places[inside], [*range(-self.reach, self.window - 8, 8), self.window - 8])
        from xxhash import xxh64_intdigest
        for i in np.flatnonzero(~inside).tolist():
            a, b = int(left[i]), int(right[i])
            around[i] = xxh64_intdigest(self.data[places[i] - a:places[i] + b].tobytes(), a << 32 | b)
        return places, anchor, around

    def _anchors(self, first: int, after: int):
        import numpy as np

        begin, end = int(self.offsets[first]), int(self.offsets[after])
        if end - begin < self.window:
            return np.zeros(0, np.int64)
        values = np.array(self.lanes[begin:end - ANCHOR_BYTES + 1])
        for step in range(8, ANCHOR_BYTES, 8):
            values = tokens.mixed(values, self.lanes[begin + step:end - ANCHOR_BYTES + 1 + step])
        values = (values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        width = self.reach + 1
        least = smallest(values, width)
        borders = self.offsets[first + 1:after] - begin  # no string crosses documents
        crossing = np.zeros(len(least) + 1, np.int64)
        np.add.at(crossing, np.clip(borders - self.window + 1, 0, len(least)), 1)
        np.add.at(crossing, np.clip(borders, 0, len(least)), -1)
        least[np.cumsum(crossing[:-1]) > 0] = 0
        # a piece is an anchor if it is the least of some string's pieces
        padded = np.concatenate([np.zeros(self.reach, np.uint32), least, np.zeros(self.reach, np.uint32)])
        return np.flatnonzero(values == ~smallest(~padded, width)) + begin

    def starts_between(self, first, last):
        """Whether a string that starts at each place lies in one of the ranges, whose ends are included."""
        import numpy as np

        size, some = len(self.data) + 1, first <= last
        return np.cumsum(np.bincount(first[some], minlength=size) - np.bincount(last[some] + 1, minlength=size)[:size]) > 0

    def starts_around(self, places):
        """First and last start of the whole strings that hold each of the anchors."""
        import numpy as np

        doc = self.document(places)
        return np.maximum(places - self.reach, self.offsets[doc]), np.minimum(places, self.offsets[doc + 1] - self.window)

    def own_starts(self, places, anchor):
        """First and last start of the strings whose smallest piece each anchor is, the first one of equals.

        ``places`` are those of all anchors.  Equal strings have the same smallest
        piece, so no others need a closer look on an anchor's account.
        """
        import numpy as np

        first, last = self.starts_around(places)
        value = (anchor >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        for step in range(1, self.reach + 1):
            left = np.flatnonzero(places[step:] - places[:-step] <= self.reach)
            if not len(left):
                break
            smaller = value[left] <= value[left + step]
            loser, winner = left[smaller] + step, left[smaller]
            first[loser] = np.maximum(first[loser], places[winner] + 1)
            loser, winner = left[~smaller], left[~smaller] + step
            last[loser] = np.minimum(last[loser], places[winner] - self.reach - 1)
        return first, last

    def leading_tokens(self, places):
        """First four bytes as a number, and a hash of all bytes, of each string."""
        return two_tokens(self.lanes, places, self.window)

    def judged(self, replies):
        """Strings known to be repeats, and strings that stay open, given what came back on the anchors."""
        import numpy as np

        places, anchor, around = self.anchors()
        order, number = multikey_order([around])
        first = order[np.flatnonzero(np.diff(number, prepend=-1))]
        ids = self.ids[self.document(places)]
        leader = np.empty(len(places), np.int64)
        leader[order] = first[number] if len(number) else 0
        copied, compared = np.zeros(len(places), bool), np.zeros(len(places), bool)
        kind = replies & 3
        copied[np.searchsorted(places, replies[kind == COPY] >> 2)] = True
        compared[np.searchsorted(places, replies[kind == COMPARE] >> 2)] = True
        copied = copied[leader] | (ids > ids[leader])
        first, last = self.own_starts(places, anchor)
        repeats = self.starts_between(*self.starts_around(places[copied]))
        compared = compared[leader] & ~copied
        return np.flatnonzero(repeats), np.flatnonzero(self.starts_between(first[compared], last[compared]) & ~repeats)


def two_tokens(lanes, places, window: int):
    """Leading token and hash of the strings at these places."""
    import numpy as np

    whole = lanes[places]
    leading = (whole & np.uint64(0xFFFFFFFF)).astype("<u4").byteswap()
    for step in [*range(8, window - 8, 8), window - 8]:
        whole = tokens.mixed(whole, lanes[places + step])
    return leading, whole


def joined_tokens(leading, rest):
    """Both tokens as twelve bytes that sort like them."""
    import numpy as np

    keys = np.empty(len(leading), ">u4,>u8")
    keys["f0"], keys["f1"] = leading, rest
    return keys


def anchor_keys(anchor, around):
    """Keys of the kind ``ANCHOR_KEY``.

    Equal surroundings are removed without another look, so their hash is whole.
    Anchors that merely look equal are compared once more.
    """
    import numpy as np

    keys = np.empty(len(anchor), ANCHOR_KEY)
    keys["f0"], keys["f1"], keys["f2"] = anchor & np.uint64(0xFFFF), anchor >> np.uint64(16) & np.uint64(0xFF), around
    return keys


def in_later_group(origins, number):
    """Whether each entry, in key order, comes from a later group than the first entry with the same key number."""
    import numpy as np

    rank = np.minimum(origins, exchange.WITHOUT_ID)
    return rank > rank[np.flatnonzero(np.diff(number, prepend=-1))][number]


def range_of(splitters, leading, rest):
    """The range between splitters that each two-token key falls into."""
    import numpy as np

    return np.searchsorted(splitters, joined_tokens(leading, rest).view("S12"), side="right")


def sampled_splitters(docs: DataFrame, text_col: str, ranges: int, window: int):
    """Keys that cut the texts' suffixes into ranges of about equal size, from one suffix of some documents.

    Documents are chosen by their hash, about ``SAMPLED_SUFFIXES`` of them however many there are.
    """
    import numpy as np

    data = F.col(text_col).cast("binary")
    chance = F.xxhash64(data)
    at = F.pmod(chance, F.octet_length(data) - window + 1).cast("int") + 1
    one_in = max(1, docs.count() // SAMPLED_SUFFIXES)
    rows = (docs.where((F.octet_length(data) >= window) & (F.pmod(F.xxhash64(data, F.lit("sample")), F.lit(one_in)) == 0))
            .select(F.substring(data, at, F.lit(window)).alias("string")).collect())
    joined = np.frombuffer(b"".join(bytes(r.string) for r in rows), np.uint8)
    places = np.arange(0, len(joined), window)
    if not len(places):
        return np.zeros(0, "S12")
    keys = np.unique(joined_tokens(*two_tokens(tokens.lanes(joined), places, window)).view("S12"))
    return keys[np.unique(np.linspace(0, len(keys), ranges + 1).astype(int)[1:-1].clip(0, len(keys) - 1))]


def remove_earlier_text(docs: DataFrame, *, window_bytes: int = WINDOW_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte inside a string of ``window_bytes`` that also starts in a document with a smaller id.

    Returns a struct ``row`` with the document's columns, ``kept`` (the bytes
    that stay, which may cut a character in two), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs).  Strings are judged on the input.  A null text is
    empty; rows that share an id do not take from each other; rows without an
    id count as later than all others.
    """
    import numpy as np

    grouped, groups = exchange.grouped_documents(docs, id_col, text_col, group_bytes=GROUP_BYTES, by_id=True)
    splitters = sampled_splitters(docs, text_col, groups, window_bytes)

    def anchored(table):
        group = GroupSuffixes(table, window_bytes)
        places, anchor, around = group.anchors()
        first = np.sort(exchange.distinct_keys(around)[0])
        to = exchange.bucket_of(anchor[first], groups)
        return exchange.packets(table.column("bucket")[0].as_py(), groups, places[first], to, anchor_keys(anchor[first], around[first]))

    def anchors_compared(table):
        keys, origins, places = exchange.opened(table.sort_by("origin"), ANCHOR_KEY)
        anchor = keys["f1"].astype(np.uint32) << np.uint32(16) | keys["f0"]
        order, number = multikey_order([anchor, keys["f2"]])
        leads = np.diff(number, prepend=-1) != 0
        _, run = np.unique(anchor[order], return_inverse=True)
        contested = np.bincount(run, leads)[run] > 1 if len(run) else leads
        later = in_later_group(origins[order], number)
        told = later | contested
        kind = np.where(later, COPY, COMPARE)[told]
        return exchange.answers(origins[order[told]], places[order[told]] << 2 | kind)

    def opened(table, replies):
        if not table.num_rows:
            return exchange.packets(0, groups, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, ">u4,>u8"))
        group = GroupSuffixes(table, window_bytes)
        _, places = group.judged(exchange.answered(replies))
        leading, rest = group.leading_tokens(places)
        order, number = multikey_order([leading, rest])
        first = np.sort(order[np.flatnonzero(np.diff(number, prepend=-1))])
        to = range_of(splitters, leading[first], rest[first])
        return exchange.packets(table.column("bucket")[0].as_py(), groups, places[first], to, joined_tokens(leading[first], rest[first]))

    def suffixes_compared(table):
        keys, origins, places = exchange.opened(table.sort_by("origin"), ">u4,>u8")
        order, number = multikey_order([keys["f0"], keys["f1"]])
        later = order[in_later_group(origins[order], number)]  # the first of equal neighbours is in the earliest document
        return exchange.answers(origins[later], places[later] << 2 | REPEAT)

    def cleaned(table, replies):
        import pyarrow as pa

        if not table.num_rows:
            return pa.table([pa.array([], t) for t in (table.schema.field("row").type, pa.binary(), *[pa.int64()] * 3)],
                            ["row", "kept", "n_bytes", "n_removed", "n_spans"])
        group = GroupSuffixes(table, window_bytes)
        replies = exchange.answered(replies)
        repeats, places = group.judged(replies[replies & 3 != REPEAT])
        if len(places):
            order, number = multikey_order(group.leading_tokens(places))
            leader = np.empty(len(places), np.int64)
            leader[order] = order[np.flatnonzero(np.diff(number, prepend=-1))][number]
            told = np.zeros(len(places), bool)
            told[np.searchsorted(places, replies[replies & 3 == REPEAT] >> 2)] = True
            ids = group.ids[group.document(places)]
            repeats = np.concatenate([repeats, places[told[leader] | (ids > ids[leader])]])
        size = len(group.data) + 1
        steps = np.bincount(repeats, minlength=size) - np.bincount(repeats + window_bytes, minlength=size)
        gone = np.cumsum(steps)[:-1] > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        edges = group.offsets[:-1][group.offsets[:-1] < len(gone)]
        starts[edges] = gone[edges]
        spans = np.concatenate([[0], np.cumsum(starts)])
        a, b = group.offsets[:-1], group.offsets[1:]
        rest = group.data[~gone].tobytes()
        kept = [rest[i:j] for i, j in zip((a - before[a]).tolist(), (b - before[b]).tolist())]
        return pa.table({"row": group.table.column("row"), "kept": pa.array(kept, pa.binary()), "n_bytes": b - a,
                         "n_removed": before[b] - before[a], "n_spans": spans[b] - spans[a]})

    by_group = grouped.groupBy("bucket")
    told = by_group.applyInArrow(anchored, exchange.PACKET).groupBy("bucket").applyInArrow(anchors_compared, exchange.ANSWER)
    repeated = (by_group.cogroup(told.groupBy("bucket")).applyInArrow(opened, exchange.PACKET)
                .groupBy("bucket").applyInArrow(suffixes_compared, exchange.ANSWER))
    schema = StructType([StructField("row", grouped.schema["row"].dataType),
                         *StructType.fromDDL("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")])
    done = by_group.cogroup(told.unionByName(repeated).groupBy("bucket")).applyInArrow(cleaned, schema)
    columns = [F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns) if c != text_col]
    return done.select(F.struct(*columns).alias("row"), "kept", "n_bytes", "n_removed", "n_spans")


def documents_without_earlier_text(spark: SparkSession, root: str) -> DataFrame:
    """Bytes found and removed in every document, and a digest of the bytes kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_earlier_text(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
