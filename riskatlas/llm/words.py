"""Split Arrow text batches into words, column-wise, for functions that run in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 16_000_000


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The first two columns of the batches, in blocks of bounded text size; a longer single text is a block.

    Memory that a block no longer needs is given back, as workers live on between tasks beside the JVM.
    """
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string())
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + BLOCK_BYTES, "right")))
            yield batch.column(0).slice(start, end - start), texts.slice(start, end - start)
            start = end
            pa.default_memory_pool().release_unused()


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word as an index into the distinct words, the number of words per text, and the distinct words.

    Words are separated by ASCII white space only. Texts must not be NULL.
    """
    split = pc.ascii_split_whitespace(texts)
    words, counts = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        owner = np.repeat(np.arange(len(counts)), counts)
        counts = np.bincount(owner[filled], minlength=len(counts))
        words = words.filter(pa.array(filled))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), counts, coded.dictionary
