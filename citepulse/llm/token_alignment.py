"""Line up the tokens that two tokenizers cut the same texts into.

The byte offsets where tokens of both end cut the text into the smallest groups
that cover the same bytes, and the last tokens of a group end together: they are
linked.  The tokenizers' own libraries find the ids, and many texts are then lined
up at once, as one row of bytes.  How often a pair of ids is linked in the whole
corpus tells how well one stands for the other.

Both read a text as if a space stood before it, and special tokens in a text as
plain text.  Null and empty texts, and those that a tokenizer doesn't give back
byte by byte, have no tokens.  Repeated rows count each.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citepulse.llm.packing import encoder
from citepulse.llm.sentence_pieces import SPACE
from citepulse.llm.words import slices

ROWS = 256  # lined up or counted together


class TokenPair:
    """Two tokenizers, and how many bytes each of their ids stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        self.encoding = encoding = encoder(byte_file).encoding
        self.model = model = SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = np.zeros(encoding.n_vocab, np.int64)
        for token in encoding.token_byte_values():
            self.a_bytes[encoding.encode_single_token(token)] = len(token)
        self.b_bytes = np.array([1 if model.is_byte(k) else len(model.id_to_piece(k).replace(SPACE, " ").encode()) for k in range(model.get_piece_size())])
        # Each id with a comma before it and zeros after it.
        self.written = np.char.add(b",", np.arange(max(len(self.a_bytes), len(self.b_bytes))).astype("S7")).astype("S8").view(np.int64)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts by both, each followed by how many there are up to the end of each text."""
        a, b, a_ends, b_ends = [], [], [0], [0]
        for value in texts:
            text = value.as_py()
            if text and self.model.normalize(text).replace(SPACE, " ") == " " + text:
                a += self.encoding.encode_ordinary(" " + text)
                b += self.model.encode(text)
            a_ends.append(len(a))
            b_ends.append(len(b))
        return np.array(a, np.int64), np.array(a_ends), np.array(b, np.int64), np.array(b_ends)

    def line_up(self, texts: pa.Array) -> list[pa.Array]:
        """For each text, the number of ids of both, the groups as text, and the links."""
        a, a_ends, b, b_ends = self.ids(texts)
        a_bytes, b_bytes = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        ending = np.zeros((2, a_bytes[-1] + 1 if len(a) else 0), bool)
        ending[0, a_bytes] = ending[1, b_bytes] = True
        last_a, last_b = np.flatnonzero(ending[1, a_bytes]), np.flatnonzero(ending[0, b_bytes])

        # The ids of a group follow each other, those of the first tokenizer before those of the second.
        sizes = np.stack([np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)], axis=1).ravel()
        starts = np.cumsum(sizes) - sizes
        of_b = np.repeat(np.tile([False, True], len(last_a)), sizes)
        written = np.zeros(len(of_b), np.int64)
        written[~of_b], written[of_b] = self.written[a], self.written[b]
        rows, ends = written.view(np.uint8).reshape(-1, 8), a_ends + b_ends
        rows[starts[::2], 0], rows[starts[1::2], 0] = ord(";"), ord("|")
        rows[ends[:-1][np.diff(ends) > 0], 0] = 0
        sizes = [np.count_nonzero(rows[first:end]) for first, end in pairwise(ends)]
        return [
            pa.array(np.diff(a_ends)), pa.array(np.diff(b_ends)),
            pa.StringArray.from_buffers(len(texts), pa.py_buffer(np.cumsum([0, *sizes], dtype=np.int32)), pa.py_buffer(rows.tobytes().translate(None, b"\0"))),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(last_a, a_ends), pa.int32()), pa.array(a[last_a] << 32 | b[last_b])),
        ]


@lru_cache(maxsize=1)
def token_pair(byte_file: str, piece_file: str) -> TokenPair:
    return TokenPair(byte_file, piece_file)


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of each document's text line up.

    ``n_a`` counts the ids of a byte-level tokenizer, ``n_b`` those of a piece
    model.  ``groups`` has the smallest groups of ids that cover the same
    bytes, as text such as ``a1,a2|b1;a3|b2,b3``.  ``links`` has a number for
    each group: the id of the first that ends it, times 2**32, and that of the second.
    """

    def aligned(batches):
        line_up = token_pair(byte_file, piece_file).line_up
        for batch in batches:
            for part in slices(batch):
                for first in range(0, len(part), ROWS):
                    names, texts = (column.slice(first, ROWS) for column in part.columns)
                    yield pa.RecordBatch.from_arrays([names, *line_up(texts)], names=["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def link_counts(groups: DataFrame) -> DataFrame:
    """How often each number occurs in the column ``links``."""

    def counted(batches):
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                links, n = np.unique(batch.column(0).slice(first, ROWS).flatten().to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(n, pa.int64())], names=["link", "n"])

    return groups.select("links").mapInArrow(counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def link_strength(groups: DataFrame) -> Column:
    """How usual the ``links`` of each row are among those of all rows.

    ``best`` tells how many are the most frequent link of their id of ``b``,
    and ``total`` adds up how often each occurs.  Of two tokens that end
    together, one is spelled as the other ends, so the vocabularies alone bound
    the pairs, to some hundred thousand for 50,000 and 32,000 ids; their counts
    are handed to every task.
    """
    pairs = link_counts(groups).orderBy("link").toArrow()
    known, n = (pairs.column(name).to_numpy() for name in ("link", "n"))
    of = known & 0xFFFFFFFF
    highest = np.zeros(int(of.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, of, n)
    shared = groups.sparkSession.sparkContext.broadcast((known, n, (n == highest[of]).astype(np.int64)))

    @F.arrow_udf("struct<best:bigint,total:bigint>")
    def strength(links: pa.Array) -> pa.Array:
        known, counts, best = shared.value
        sums: tuple[list, list] = [], []
        for first in range(0, len(links), ROWS):
            rows = links.slice(first, ROWS)
            at = np.searchsorted(known, rows.flatten().to_numpy())
            ends = np.cumsum([0, *rows.value_lengths().to_numpy()])
            for side, values in zip(sums, (best, counts)):
                side.extend(np.diff(np.cumsum(np.append(0, values[at]))[ends]))
        return pa.StructArray.from_arrays([pa.array(side, pa.int64()) for side in sums], names=["best", "total"])

    return strength("links")
