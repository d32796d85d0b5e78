"""Word shingles of texts as 64-bit hashes, and MinHash signatures over them.

Words are lower-cased (A-Z only) and split at ASCII white space. A text's set
holds its distinct five-word shingles; a text with fewer words has its whole
word sequence as the only one, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
SLOTS = 40
REMEMBERED_WORDS = 200_000
# Odd multipliers of a fixed random sequence: one hash function per slot.
_RANDOM = np.random.default_rng(20_011)
MULTIPLIERS = _RANDOM.integers(0, 2 ** 63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio in 64 bits

_known: dict[bytes, int] = {}


def forget_words() -> None:
    """Free the remembered word hashes; called at the end of a task, as the worker lives on."""
    _known.clear()


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_set(tokens: list[bytes]) -> np.ndarray:
    """The sorted distinct shingle hashes of a word list."""
    if not tokens:
        return np.empty(0, np.uint64)
    if len(_known) > REMEMBERED_WORDS:
        _known.clear()
    hashes = list(map(_known.get, tokens))
    if None in hashes:
        for at, token in enumerate(tokens):
            if hashes[at] is None:
                hashes[at] = _known[token] = xxhash.xxh3_64_intdigest(token)
    values = np.array(hashes, dtype=np.uint64)
    size = min(SHINGLE_WORDS, len(values))
    total = np.full(len(values) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        total = total * BASE + values[at:len(values) - size + 1 + at]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For every slot the low 16 bits of the smallest hash; a set without shingles has no signature."""
    if not len(shingles):
        return np.empty(0, np.uint16)
    smallest = np.array([(shingles * multiplier).min() for multiplier in MULTIPLIERS])
    return (_mixed(smallest) & np.uint64(0xFFFF)).astype(np.uint16)
