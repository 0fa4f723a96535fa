"""Byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of a text piece is the only token sequence in which every two
neighbours are compatible: merging their joined characters by rank gives the
same two tokens back.  So each prefix has exactly one possible last token.  An
automaton over the vocabulary lists the tokens that end at each position; the
one compatible with the last token of the remaining prefix is stored, and
following these back-pointers from the end emits the ids.

The vocabulary file (``tokenizer.json`` layout: merge list, end-of-word suffix,
lower-casing normaliser, split pattern, byte-level alphabet) is read on the
driver and travels with the task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct pieces whose tokens a task remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
#: Characters of text encoded before a batch of results is handed back.
BATCH_CHARS = 4_000_000

#: The byte-level alphabet shows these bytes as themselves and the others from U+0100 on.
SHOWN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in the vocabulary."""
    shown = set(SHOWN_BYTES)
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes text pieces with one vocabulary."""

    #: Added to the code of a piece's last character, which has tokens of its own.
    FINAL = 0x1000

    def __init__(self, definition: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.beyond_latin = regex.compile("[^\u0000-\u024f]|\u0130")
        self.reference = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}"))
        self.byte_chars = byte_alphabet()
        self.suffix = suffix
        self.ids: dict[str, int] = {}
        self.shown: dict[str, str] = {}
        for token, number in model["vocab"].items():
            key = self._final(token[: -len(suffix)]) if suffix and token.endswith(suffix) and token != suffix else token
            self.ids[key], self.shown[key] = number, token
        self.ranks: dict[tuple[str, str], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            right = self._final(right[: -len(suffix)]) if suffix and right.endswith(suffix) else right
            self.ranks.setdefault((left, right), rank)
        self.automaton = ahocorasick.Automaton()
        for key in self.ids:
            self.automaton.add_word(key, key)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def _final(self, piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + self.FINAL)

    def merge(self, text: str) -> list[str]:
        """Tokens of a short string by repeated merging of its lowest-ranked pair."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens can stand side by side; with "" on the left, whether the right one can stand alone."""
        pair = (left, right)
        found = self.compatible.get(pair)
        if found is None:
            if len(self.compatible) >= REMEMBERED_PIECES:
                self.compatible.clear()
            found = self.compatible[pair] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def encode_piece(self, text: str) -> list[str]:
        """Tokens of one piece, written in the byte alphabet with its last character marked."""
        last: list[str | None] = [None] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                start = end - len(token)
                before = last[start] if start else ""
                if before is not None and self.fits(before, token):
                    last[end] = token
        tokens, at = [], len(text)
        while at:
            token = last[at]
            if token is None:
                raise ValueError("the vocabulary lacks a character of this piece")
            tokens.append(token)
            at -= len(token)
        return tokens[::-1]

    def piece(self, text: str, mapped: bool = False) -> tuple[bytes, str]:
        """Ids (little-endian, four bytes each) and decoded form of one piece of normalised text."""
        key = text if not mapped else "\0" + text
        found = self.known.get(key)
        if found is None:
            written = text if mapped else "".join([self.byte_chars[b] for b in text.encode()])
            tokens = self.encode_piece(self._final(written) if self.suffix else written)
            found = (b"".join([self.ids[t].to_bytes(4, "little") for t in tokens]), " ".join([self.shown[t] for t in tokens]))
            if len(self.known) >= REMEMBERED_PIECES:
                self.known.clear()
            self.known[key] = found
        return found

    def encode_plain(self, text: str) -> list[tuple[bytes, str]]:
        """Encoded pieces of a text without special tokens."""
        if not self.beyond_latin.search(text):  # the normaliser only lower-cases such a text
            known, piece = self.known, self.piece
            return [known.get(p) or piece(p) for p in self.pieces.findall(text.lower())]
        normal = self.reference.normalizer.normalize_str(text)
        return [self.piece(p, mapped=True) for p, _ in self.reference.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids (four little-endian bytes each) of a whole text, and the text they decode to."""
        parts: list[tuple[bytes, str]] = []
        at = 0
        if self.special and "<|" in text:
            for match in self.special_pattern.finditer(text):
                parts += self.encode_plain(text[at:match.start()]) if match.start() > at else []
                parts.append((self.special[match[0]].to_bytes(4, "little"), match[0]))
                at = match.end()
        if at < len(text):
            parts += self.encode_plain(text[at:])
        return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts])


def encode_texts(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns (id_col, token_ids, decoded): ids as little-endian unsigned 32-bit
    integers in one binary value, and the decoded text.  A null or empty text
    has no tokens.  Rows are treated one by one, so repeated rows stay repeated,
    and other columns are ignored.  A narrow map: nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    kept = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = BytePairEncoder(definition)

        def packed(rows: list) -> pa.RecordBatch:
            ids, tokens, decoded = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(tokens, pa.binary()), pa.array(decoded, pa.string())], ["id", "token_ids", "decoded"])

        for batch in batches:
            id_type, rows, size = batch.schema.field("id").type, [], 0
            for number, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                text = text.as_py()
                rows.append((number, *encoder.encode(text)))
                size += len(text)
                if size > BATCH_CHARS:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    id_type = kept.schema["id"].dataType.simpleString()
    encoded = kept.mapInArrow(encode, f"id {id_type}, token_ids binary, decoded string")
    return encoded.withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
