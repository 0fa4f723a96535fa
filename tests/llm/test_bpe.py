"""Encoded and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from voxpop.llm.bpe import encode_texts


def test_ids_and_decoded_texts_match_the_library(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(8)
    letters = [*"abcdefghijklmnopqrstuvwxyzéñßÉABC '!?.0129 \n\t中Σİ½", "<|endoftext|>", "'ll", "\x1c", "\x85", "😀"]
    texts = [None, "", " \n", "x" * 5000, "Don't<|endoftext|>stop <|startoftext|>", "ΟΔΟΣ İstanbul ﬁ Ⅷ",
             *("".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(600))]
    texts += texts[5:9]
    rows = [(i, t, b"other", "n") for i, t in enumerate(texts)]
    got = encode_texts(table(rows, "doc_id long, text string, token_ids binary, id string"), path).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(table([], "doc_id long, text string"), path).collect() == []
