"""Packing: token ids as the tokenizer gives them, gapless sequences, few of them."""

from __future__ import annotations

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskatlas.llm import packing


def test_pieces_and_places(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc, text, _ in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], dtype="<u4")
            want.append((str(doc), piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = packing.pack_documents(odd_docs).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    check_places(rows, 2048)
    assert packing.pack_documents(odd_docs.limit(0)).count() == 0


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_few_sequences(spark):
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(3, 1, 4000).astype(int) + 1, 100)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    used = check_places(packing.pack(pieces, 100).collect(), 100)
    assert used <= -(-int(lengths.sum()) // 100) * 1.01 + 1


@pytest.mark.parametrize("extra", [[], ["a\x1fb", "\x1f"]])
def test_words_encoded_together_same_as_alone(extra):
    """Made-up odd words, some with the separator itself; ids are those of each word encoded by itself."""
    words = ["the", "it's,", " ", "́a", "<|endoftext|>", "Ünï|cödé", "12.5%", "中文", "\U0001f600‍", "\x00\x1e", *extra]
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    alone = [np.array(tokenizer.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert tokenizer.ids(words) == alone
    calls = []
    counted = lambda texts, **options: calls.append(len(texts)) or tokenizer.tokenizer.encode_batch_fast(texts, **options)
    assert packing.WordTokenizer.encode(SimpleNamespace(mark=tokenizer.mark, tokenizer=SimpleNamespace(encode_batch_fast=counted)), words) == alone
    assert calls == [len(words) if extra else 1]
