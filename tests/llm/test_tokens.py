"""Token ids and their alignment, against the tokenizers' own libraries and plain loops."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citepulse.llm import queries, sentence_pieces, token_alignment

ODD = [None, "", " ", "\n", "  two  spaces ", "▁ marks▁", "<s> <0x0A> <|endoftext|>", "漢字かな 🦙🦙‍ x́", "\x00", "a" * 3000,
       "=" * 99 + " " * 99, "1234567890, 3.14", "word " * 3000, "word " * 3000, "zß².", "it's l'autre\x1cb ,\x1cc", "a\n  b \t c\xa0 d\n\n", "f(x);\r\n  g();\r\n", "wordя x́y ²3 €!a_b"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with odd texts, repeated ids, a null id and a column named as an output is."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aehinst  .,\nÄ0'\t²я") for _ in range(rng.randint(1, 80))) for _ in range(80)]
    rows = [(None if k == 20 else k // 2, text, "x") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{folder}/documents.parquet")
    return folder, [(doc_id, text or "") for doc_id, text, _ in rows]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_piece_and_mixes_of_pieces_encode_as_the_library_does(model):
    own = sentence_pieces.PieceEncoder(queries.tokenizer_file(queries.PIECE_MODEL))
    pieces = [piece.replace("▁", " ") for piece in own.pieces]
    rng = random.Random(2)
    mixes = ["".join(rng.choices(pieces, k=rng.randint(2, 9))) for _ in range(20000)]
    runs = [c * n for c in " -=_*#\t\n0a/" for n in range(1, 70)]
    for text in pieces + mixes + runs + [text or "" for text in ODD]:
        assert np.frombuffer(own.encode(text), "<i4").tolist() == model.encode(text), text


def test_repeated_words_get_their_ids_once(model, monkeypatch):
    own = sentence_pieces.PieceEncoder(queries.tokenizer_file(queries.PIECE_MODEL))
    looked_up, find = Counter(), sentence_pieces.PieceEncoder.__missing__
    monkeypatch.setattr(sentence_pieces.PieceEncoder, "__missing__", lambda self, part: looked_up.update([part]) or find(self, part))
    text = " ".join(["incomprehensibilities" * 3, "2027", "word"] * 50)  # the first is too long to be remembered
    assert np.frombuffer(own.encode(text), "<i4").tolist() == model.encode(text)
    assert set(looked_up.values()) == {1}


def test_encoded_documents(spark, tables, model):
    folder, rows = tables
    found = queries.piece_encoded_documents(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    expected = []
    for doc_id, text in rows:
        ids = model.encode(text)
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids) if ids else "")))
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_aligned_documents(spark, tables, model):
    folder, rows = tables
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}

    def ends(tokens):
        return [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))] if len(tokens) < 500 else np.cumsum(list(map(len, tokens))).tolist()

    documents = []
    for doc_id, text in rows:
        a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        spelled_a = [bytes(map(byte.__getitem__, tokenizer.id_to_token(k))) for k in a]
        spelled_b = [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or {b"".join(spelled_a), b"".join(spelled_b)} != {b" " + text.encode()}:
            documents.append((doc_id, [], [], []))
            continue
        groups, start_a, start_b, ends_b = [], 0, 0, {end: k for k, end in enumerate(ends(spelled_b), 1)}
        for k, end in enumerate(ends(spelled_a), 1):
            if end in ends_b:
                groups.append((a[start_a:k], b[start_b : ends_b[end]]))
                start_a, start_b = k, ends_b[end]
        documents.append((doc_id, a, b, groups))
    counts = Counter((x[-1], y[-1]) for *_, groups in documents for x, y in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    listed = lambda ids: ",".join(map(str, ids))
    expected = []
    for doc_id, a, b, groups in documents:
        links = [(counts[x[-1], y[-1]], highest[y[-1]]) for x, y in groups]
        written = digest(";".join(f"{listed(x)}|{listed(y)}" for x, y in groups)) if groups else ""
        expected.append((doc_id, len(a), len(b), len(groups), len(groups), sum(n == top for n, top in links), sum(n for n, _ in links), written))
    found = queries.aligned_documents(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_lining_up_new_words_holds_no_memory():
    pair = token_alignment.token_pair(queries.tokenizer_file(), queries.tokenizer_file(queries.PIECE_MODEL))
    rng = random.Random(3)
    tracemalloc.start()
    try:
        for _ in range(20):  # texts of 60,000 made-up words, none of which comes again
            pair.line_up(pa.array([" ".join(f"{rng.getrandbits(60):x}" for _ in range(3000))]))
        assert tracemalloc.get_traced_memory()[0] < 4 << 20
    finally:
        tracemalloc.stop()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.piece_encoded_documents(spark, str(tmp_path)).count() == queries.aligned_documents(spark, str(tmp_path)).count() == 0
