"""The words of many texts at once, with each distinct word held only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END = b""  # no word is empty
PORTION_BYTES = 4_000_000  # of text; keeps the words of a portion in fast memory


def portions(batch: pa.RecordBatch, text: str | int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch in order, each with at least one row and else with texts of limited size."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PORTION_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the number among them of every word, and how many each text has.

    Words lie between ASCII white space. ``END`` follows the words of each
    text; a NULL or empty text has only that.
    """
    texts = pc.ascii_ltrim_whitespace(pc.fill_null(texts, ""))
    # White space at the end of a text leaves an empty string after its last word.
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    return (words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(),
            pc.list_value_length(lists).to_numpy())
