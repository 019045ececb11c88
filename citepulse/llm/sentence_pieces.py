"""Token ids of texts by a SentencePiece model of merged pieces, and texts from ids.

Every prefix of a text has one last piece: the one that ends there and stays
apart from the last piece of what comes before it.  An automaton names the
pieces that end at each character, so one pass fills the table of last pieces,
in time that grows with the length of the text alone, and the ids are read from
its end backwards.  Two pieces stay apart if undoing their merges, the latest
first, never shows a pair across the border that would have merged earlier.

No merge crosses two characters that no piece holds side by side.  Texts are cut
there, many at once, and each different part gets its ids once.

Null and empty texts have no ids.  Characters that no piece holds become the
ids of their bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citepulse.llm.words import slices

SPACE = "▁"  # stands for a space in pieces
CACHED_PARTS, CACHED_LENGTH, CACHED_PAIRS = 600_000, 40, 1 << 18
SLICE_BYTES = 1 << 22  # of texts encoded together


class PieceEncoder(dict):
    """Maps parts of texts to their ids, as little-endian 32-bit numbers; short parts are remembered.

    Reads the pieces and scores of a model file of type BPE with byte pieces
    and without user-defined pieces.  A higher score merges earlier, and of
    equal ones the leftmost.
    """

    def __init__(self, model_file: str):
        super().__init__()
        self.model = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.pieces = {model.id_to_piece(k): k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
        self.bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        characters = {piece for piece in self.pieces if len(piece) == 1}
        if not all(map(model.is_byte, self.bytes)) or not characters.issuperset("".join(self.pieces)):
            raise ValueError(f"{model_file} lacks byte pieces or a piece for each character")
        self.learn_merges()
        self.apart = lru_cache(CACHED_PAIRS)(self.apart)
        self.ending = ahocorasick.Automaton()
        for piece, k in self.pieces.items():
            if k in self.rank:
                self.ending.add_word(piece, (k, len(piece)))
        self.ending.make_automaton()
        self.learn_neighbours()

    def learn_neighbours(self) -> None:
        """Number the characters of longer pieces, and note which of them stand side by side in a piece."""
        longer = [piece for piece in self.pieces if len(piece) > 1]
        characters = [*map(ord, sorted(set("".join(longer))))]
        self.numbers = np.zeros(0x110000, np.int32)
        self.numbers[characters] = np.arange(1, len(characters) + 1)
        self.beside = np.zeros((len(characters) + 1, len(characters) + 1), bool)
        for piece in longer:
            numbers = self.numbers[[*map(ord, piece)]]
            self.beside[numbers[:-1], numbers[1:]] = True

    def learn_merges(self) -> None:
        """Find which two pieces each piece is merged from; one that merging never reaches gets no rank."""
        score = self.model.get_score
        ranks = {s: k for k, s in enumerate(sorted({score(k) for k in self.pieces.values()}, reverse=True), 1)}
        self.rank = {k: 0 for piece, k in self.pieces.items() if len(piece) == 1}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for piece, k in sorted(self.pieces.items(), key=lambda item: (ranks[score(item[1])], len(item[0]))):
            for cut in range(1, len(piece)):
                pair = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if pair[0] in self.rank and pair[1] in self.rank and self.apart(*pair):
                    self.rank[k], self.halves[k], self.merged[pair] = ranks[score(k)], pair, k
                    break

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are."""
        rank, before = self.rank, float("inf")
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and rank[joined] < before:
                return False
            if rank[left] > rank[right]:
                before, left = rank[left], self.halves[left][1]
            elif rank[right]:  # of equal ranks the right one merged later, and after any pair left of it
                before, right = rank[right] + 1, self.halves[right][0]
            else:
                return True

    def __missing__(self, part: str) -> bytes:
        last, starts, apart, done = [-1] * (len(part) + 1), [0] * (len(part) + 1), self.apart, 0
        for end, (piece, length) in self.ending.iter(part):
            if end >= done:
                start = end + 1 - length
                if not start or apart(last[start], piece):
                    done = end + 1
                    last[done], starts[done] = piece, start
        ids, end = [], len(part)
        if last[end] < 0:  # a character that no piece holds
            ids, end = [self.bytes[byte] for byte in reversed(part.encode())], 0
        while end:
            ids.append(last[end])
            end = starts[end]
        found = struct.pack(f"<{len(ids)}i", *reversed(ids))
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        return self.encode_all([text]).values.to_numpy().tobytes()

    def encode_all(self, texts: Iterable[str]) -> pa.ListArray:
        """The ids of each text."""
        texts = [*map(self.model.normalize, texts)]
        ends = np.cumsum([0, *map(len, texts)])
        text = "".join(texts)
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        numbers = self.numbers[characters]
        cut = np.ones(len(characters) + 1, bool)
        cut[1:-1] = ~self.beside[numbers[:-1], numbers[1:]]
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        parts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(4 * cuts), pa.py_buffer(characters)]).dictionary_encode().indices
        new = np.flatnonzero(np.diff(np.maximum.accumulate(parts.to_numpy()), prepend=-1))  # where each part comes first
        found = [self[text[start:end]] for start, end in zip(cuts[new].tolist(), cuts[new + 1].tolist())]
        ids = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4"))).take(parts)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.searchsorted(cuts, ends))), ids.values)


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def piece_ids(text: Column, model_file: str) -> Column:
    """The ids of each text, without begin or end ids, as an array of integers."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = piece_encoder(model_file).encode_all
        found = [encode(value.as_py() or "" for value in part["text"]) for part in slices(pa.record_batch([texts], ["text"]), size=SLICE_BYTES)]
        return pa.chunked_array(found, pa.list_(pa.int32())).combine_chunks()

    return encoded(text)


def piece_text(ids: Column, model_file: str) -> Column:
    """The text that each array of ids stands for; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        decode = piece_encoder(model_file).model.decode
        return pa.array([decode(row.values.to_numpy(zero_copy_only=False).tolist()) if row.is_valid and len(row.values) else "" for row in rows], pa.string())

    return decoded(ids)
