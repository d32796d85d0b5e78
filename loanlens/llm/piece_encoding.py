"""Exact SentencePiece BPE encoding by backtracking, and decoding.

The merge procedure of a BPE model has one result for each text. Instead of
replaying all merges, the encoder takes the longest piece at each position
(all pieces are found in one Aho-Corasick pass) and keeps it while it is
compatible with the piece before: merging just those two pieces' characters
again must give back the same two pieces. Where no piece is compatible the
encoder steps back and takes a shorter one; a bit field of positions that
failed before keeps this linear. A text whose neighbouring pieces are all
compatible is the merge procedure's own result.

A text is cut before white space that follows other characters, since no
piece of a usual model crosses such a place, and results for frequent parts
are remembered by each worker.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORDS_AND_MARKS = re.compile(rf"{SPACE}*[^\w{SPACE}]*\w+|{SPACE}*[^\w{SPACE}]+|{SPACE}+")
NONE = -1
NO_PIECE = float("-inf")
REMEMBERED_PARTS = 400_000
REMEMBERED_PAIRS = 1_000_000


class PieceModel:
    """A SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        byte_values = {i: int(names[i][3:5], 16) for i in range(size) if self.library.is_byte(i)}
        self.byte_ids = {value: i for i, value in byte_values.items()}
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)}
        self.ids = {name: i for i, name in enumerate(names) if i not in byte_values and i not in special}
        self.scores = {name: self.library.get_score(i) for name, i in self.ids.items()}
        self.names = names
        # Bytes above 127 stand as surrogates until a text's bytes are together.
        self.texts = [bytes([byte_values[i]]).decode("ascii", "surrogateescape") if i in byte_values
                      else "" if i in special else name.replace(SPACE, " ") for i, name in enumerate(names)]
        self.pieces = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.pieces.add_word(name, (len(name), i))
        self.pieces.make_automaton()
        self.crosses_space = any(SPACE in name.lstrip(SPACE) for name in self.ids)
        self.joined_to_marks = {a for name in self.ids for a, b in zip(name, name[1:])
                                if re.match(r"\w\W", a + b)}
        self.lengths = [len(name) for name in names]
        # The longest piece that starts a piece without being all of it.
        self.shorter = [NONE] * size
        for name, i in self.ids.items():
            starts = (self.ids.get(name[:length], NONE) for length in range(len(name) - 1, 0, -1))
            self.shorter[i] = next((start for start in starts if start != NONE), NONE)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def split(self, text: str) -> list[str]:
        """Cut a normalised text at places that no piece crosses.

        These are the places before white space and between a word character
        and a mark, unless the text has a word character that some piece
        joins to a mark.
        """
        if self.crosses_space:
            return [text]
        return (WORDS if any(map(text.__contains__, self.joined_to_marks)) else WORDS_AND_MARKS).findall(text)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces again gives these two pieces.

        Merges take the best score first, the leftmost among equals. The
        pieces are lost as soon as one merge joins characters of both.
        """
        score, border = self.scores.get, self.lengths[left] - 1
        symbols = list(self.names[left] + self.names[right])
        options = [score(a + b, NO_PIECE) for a, b in zip(symbols, symbols[1:])]
        while (best := max(options)) > NO_PIECE:
            at = options.index(best)
            if at == border:
                return False
            border -= at < border
            symbols[at] += symbols.pop(at + 1)
            del options[at]
            if at < len(options):
                options[at] = score(symbols[at] + symbols[at + 1], NO_PIECE)
            if at:
                options[at - 1] = score(symbols[at - 1] + symbols[at], NO_PIECE)
        return True

    def encode_part(self, text: str) -> list[int]:
        """Ids of a part; characters without a piece become their UTF-8 bytes."""
        longest = [NONE] * (len(text) + 1)
        for end, (length, piece) in self.pieces.iter(text):
            longest[end + 1 - length] = piece  # later ends are longer
        if NONE not in longest[:-1]:
            return self._backtrack(longest, 0, len(text))
        ids: list[int] = []
        start = 0
        for at, character in enumerate(text):
            if character not in self.ids:
                ids += self._backtrack(longest, start, at)
                ids += [self.byte_ids[value] for value in character.encode()]
                start = at + 1
        return ids + self._backtrack(longest, start, len(text))

    def _backtrack(self, longest: list[int], at: int, stop: int) -> list[int]:
        lengths, shorter, pairs = self.lengths, self.shorter, self.pairs
        ids: list[int] = []
        failed, last, piece = 0, NONE, longest[at]
        while at < stop:
            while piece != NONE:
                if not failed >> (at + lengths[piece]) & 1:
                    if last == NONE:
                        break
                    fits = pairs.get(last << 32 | piece)
                    if fits is None:
                        if len(pairs) >= REMEMBERED_PAIRS:
                            pairs.clear()
                        fits = pairs[last << 32 | piece] = self.compatible(last, piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece != NONE:
                ids.append(piece)
                at += lengths[piece]
                last, piece = piece, longest[at]
            else:  # no piece fits from here on: take back the last one
                failed |= 1 << at
                piece = ids.pop()
                at -= lengths[piece]
                piece, last = shorter[piece], ids[-1] if ids else NONE
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as native 32-bit integers."""
        if not text:
            return b""
        known, found = self.known, []
        for part in self.split(self.library.normalize(text)):
            ids = known.get(part)
            if ids is None:
                ids = self.older.get(part)
                if ids is None:
                    ids = array("i", self.encode_part(part)).tobytes()
                if len(known) >= REMEMBERED_PARTS:
                    self.older = known
                    known = self.known = {}
                known[part] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the leading space that encoding puts before a text goes."""
        text = "".join(map(self.texts.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def load_model(model_file: str) -> PieceModel:
    """The model, loaded once by each Python worker."""
    return PieceModel(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """The ids of each text as an array; empty for a NULL or empty text.

    ``model_file`` must be readable at the same path on every executor.
    """
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        model = load_model(model_file)
        ids = [model.encode(value.as_py()) for value in texts]
        offsets = np.cumsum([0, *(len(value) // 4 for value in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that the ids stand for; empty for a NULL or empty array."""
    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        model = load_model(model_file)
        values = [value.values for value in lists]
        return pa.array(["" if value is None else model.decode(value.to_numpy(zero_copy_only=False).tolist())
                         for value in values], pa.string())

    return decode(ids)
