"""Pack documents into token sequences of a fixed length, in their order.

The documents of a partition form one stream of token ids, each document
closed by an end id.  Dynamic programming picks the cuts: a window costs its
padding, and a cut costs more inside a document than at its end, and more
inside a sentence than after one.  The best earlier cut within reach is the
minimum of a sliding window, which a monotone queue keeps.  No rows are
shuffled, and memory is bounded by a stretch of the stream.

Null and empty texts hold only the end id.  Repeated rows are packed each.
"""

from __future__ import annotations

import json
import re
import struct
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

LENGTH = 1024
END_ID = 0
SENTENCE_COST = 12  # in tokens of padding
BREAK_COST = 48
STRETCH = 1 << 19
CACHED_WORDS = 400_000

# How byte-level BPE tokenizers cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r"\s(?: |\Z)")

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def byte_of_character() -> dict[str, int]:
    """Vocabularies of byte-level tokenizers write printable bytes as themselves, others from character 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class WordIds(dict):
    """The ids, as little-endian 32-bit numbers, of words that follow a space; found once, then remembered."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = as_bytes(self.encoding.encode_ordinary(" " + word))
        return found


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Token ids of texts, by the vocabulary of a byte-level BPE tokenizer file.

    Its merges rank as their ids do, so the vocabulary alone gives the same
    ids as the file's own tokenizer, and several times faster.  Before a single
    space that follows a word the tokenizer always splits, so words are encoded
    once and then remembered.  Special tokens count as such only in
    ``encode_marked``.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            found = json.load(file)
        self.special = special = {token["content"]: as_bytes([token["id"]]) for token in found.get("added_tokens", ())}
        self.marks = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        of = byte_of_character()
        ranks = {bytes(map(of.__getitem__, word)): k for word, k in found["model"]["vocab"].items() if word not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = WordIds(self.encoding)
        self.closes = np.zeros(max([*found["model"]["vocab"].values(), *(token["id"] for token in found.get("added_tokens", ()))]) + 1, bool)
        for word, k in ranks.items():
            self.closes[k] = word.rstrip(b"\"')*")[-1:] in (b".", b"!", b"?", b"\n")

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if _SPACES.search(text):
            return as_bytes(self.encoding.encode_ordinary(text))
        first, *words = text.split(" ")
        return as_bytes(self.encoding.encode_ordinary(first)) + b"".join(map(self.words.__getitem__, words))

    def encode_marked(self, text: str) -> bytes:
        """The ids of a text in which the names of special tokens stand for these."""
        out, done = [], 0
        for mark in self.marks.finditer(text):
            out += [self.encode(text[done : mark.start()]), self.special[mark[0]]]
            done = mark.end()
        return b"".join(out) + self.encode(text[done:])


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """Choose among the sorted ``places`` the cuts of the cheapest windows.

    Windows hold at most ``length`` tokens; the first and last place are always
    cuts, and neighbouring places are at most ``length`` apart.
    """
    spots, extra = places.tolist(), costs.tolist()
    before = [0] * len(spots)
    queue = deque([(spots[0], 0, spots[0])])  # (cost so far + place, index, place), rising
    for k in range(1, len(spots)):
        here = spots[k]
        while queue[0][2] < here - length:
            queue.popleft()
        value, before[k], _ = queue[0]
        value += length + extra[k]  # cost so far + place, as padding is length - (here - place)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, k, here))
    cuts = [len(spots) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return places[cuts[::-1]]


def cut_places(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of ids may be cut and what each cut costs.

    Of the sentence ends in a cell of 16 ids only the last counts.  A cut
    anywhere is possible at every cell's edge, at the highest cost.
    """
    costs = np.full(len(ids) // 16 + 1, BREAK_COST)
    places = np.arange(len(costs)) * 16
    sentence = np.flatnonzero(closes[ids]) + 1
    costs[sentence[sentence < len(ids)] // 16] = SENTENCE_COST
    places[sentence // 16] = sentence
    rare = costs == BREAK_COST
    rare &= places % (length // 4) != 0
    places, costs = places[~rare], costs[~rare]
    every = np.concatenate([places, ends, [0, len(ids)]])
    price = np.concatenate([costs, np.zeros(len(ends) + 2, np.int64)])
    order = np.lexsort((price, every))
    every, price = every[order], price[order]
    first = np.ones(len(every), bool)
    first[1:] = every[1:] != every[:-1]
    return every[first], price[first]


class Packer:
    """Packs one partition's stream, a stretch at a time."""

    def __init__(self, length: int, closes: np.ndarray, first_sequence: int):
        self.length, self.closes, self.sequence = length, closes, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.docs: list[tuple[int | None, int, int]] = []  # id, tokens, those packed before

    def pack(self, ids: np.ndarray, last: bool) -> pa.RecordBatch | None:
        """Pack what has gathered; unless it is the last, keep the final windows open for what follows."""
        ids = np.concatenate([self.ids, ids])
        if not len(ids):
            return None
        left = np.array([n - done for _, n, done in self.docs])
        ends = np.cumsum(left)
        places, costs = cut_places(ids, ends, self.closes, self.length)
        cuts = best_cuts(places, costs, self.length)
        if not last:
            cuts = cuts[: max(1, len(cuts) - 8)]
        stop = int(cuts[-1])
        bounds = np.union1d(cuts, ends[ends < stop])
        starts, sizes = bounds[:-1], np.diff(bounds)
        of = np.searchsorted(ends, starts, "right")
        window = np.searchsorted(cuts, starts, "right") - 1
        done = np.array([d for _, _, d in self.docs])
        out = None
        if len(starts):
            data = ids[:stop].astype("<u4").tobytes()
            out = pa.RecordBatch.from_arrays([
                pa.array([self.docs[k][0] for k in of], pa.int64()),
                pa.array(starts - (ends - left)[of] + done[of], pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(data)]),
                pa.array(np.array([n for _, n, _ in self.docs])[of], pa.int64()),
                pa.array(self.sequence + window, pa.int64()),
                pa.array(starts - cuts[window], pa.int64()),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts) - 1
        kept = int(np.searchsorted(ends, stop, "right"))
        self.docs = self.docs[kept:]
        if self.docs:
            doc_id, n, before = self.docs[0]
            self.docs[0] = (doc_id, n, before + max(0, stop - int(ends[kept] - left[kept])))
        self.ids = ids[stop:]
        return out


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """A row per piece of a document: its ids and where they lie in which sequence.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A document is
    its text's ids and the end id.  Sequences hold at most ``length`` ids; a
    reader pads the rest.
    """

    def packed(batches):
        encode = encoder(tokenizer_file)
        packer = Packer(length, encode.closes, TaskContext.get().partitionId() << 33)
        end = np.array([END_ID], "<u4").tobytes()
        waiting, size = [], 0
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                names, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
                for doc_id, ids in zip(names, (encode.encode_marked(text or "") for text in texts)):
                    packer.docs.append((doc_id, len(ids) // 4 + 1, 0))
                    waiting += [ids, end]
                    size += len(ids) // 4 + 1
                if size >= STRETCH:
                    if (out := packer.pack(np.frombuffer(b"".join(waiting), "<u4"), last=False)) is not None:
                        yield out
                    waiting, size = [], 0
        if (out := packer.pack(np.frombuffer(b"".join(waiting), "<u4"), last=True)) is not None:
            yield out

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(packed, PIECES)
