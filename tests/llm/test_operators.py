"""Each operator against a plain computation of its result, and on odd rows."""

import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from citepulse.llm import html_text, licences, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra="x"):
    rows = [(k, text, "en", "abc"[k % 3] if k % 7 else None, 0, extra) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS + ", size string")


def random_texts(seed, n=80, size=40):
    rng = random.Random(seed)
    vocabulary = [f"word{k}" for k in range(300)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.randint(1, size))] for _ in range(n // 4)]
    out = [None, "", " \n\t", "One", "one", "ünï " * 3000]
    while len(out) < n:
        own = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_the_components_of_similar_pairs(spark, size):
    texts = random_texts(3)
    sets = []
    for text in texts:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(size, len(own))
        sets.append({tuple(own[i : i + k]) for i in range(len(own) - k + 1)} if own else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(documents(spark, texts), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), least[k], least[k] == k) for k in range(len(texts))}


def test_rules_count_as_a_plain_loop_does(spark):
    texts = random_texts(4, 40) + ["a b c " * 30 + "\nx\nx\n\n", "#a $b\n#a $b\n" * 5]
    found = {r.doc_id: r for r in quality_rules.judge_documents(documents(spark, texts)).collect()}
    for k, text in enumerate(text or "" for text in texts):
        own = WORD.findall(text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(own) < 500 else set(range(len(own)))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(inside), len(lines) - len(set(lines)))
        assert row.base_failed == (len(own) < 50 or 100 * len(inside) > 50 * len(own)) and not (row.base_failed and row.kept)


def test_rules_keep_clean_texts_of_any_language(spark, sf001):
    russian = """Река поднялась ночью и жители города ушли на холмы Утром вода стояла на улицах и мост на юге был закрыт
    Учитель открыл школу для всех кто остался без дома и люди принесли туда хлеб одеяла и свечи К вечеру дождь кончился
    и старики сидели у окна вспоминая другую весну когда лёд сломал мельницу и никто не мог перейти на другой берег целую неделю"""
    italian = """Il fiume salì durante la notte e gli abitanti della città andarono sulle colline Al mattino l'acqua era nelle strade e il ponte a sud
    era chiuso Il maestro aprì la scuola a chi era rimasto senza casa e molti portarono pane coperte e candele Verso sera la pioggia finì
    e i vecchi sedevano alla finestra ricordando un'altra primavera quando il ghiaccio ruppe il mulino e nessuno poté passare sull'altra riva
    per una settimana intera Poi venne il sole e tutti tornarono a casa contenti di trovare ancora i muri gli alberi del giardino e qualche gallina
    Nessuno parlò più di quella notte finché un bambino non chiese perché la porta della chiesa avesse un segno scuro così in alto vicino al tetto"""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    more = [(-1, russian, "ru"), (-2, russian, "en"), (-3, russian, None), (-4, italian, "it"), (-5, italian, None), (-6, "= " * 10 + "QX7 ZZ ### " * 70, "en"),
            (-7, " ".join(f"QX{k}## ZZ{k}" for k in range(70)), "en")]
    judged = quality_rules.judge_documents(docs.union(spark.createDataFrame(more, "doc_id long, text string, lang string")))
    assert {r.doc_id: r.kept for r in judged.filter("doc_id < 0").collect()} == {k: k > -6 for k in range(-7, 0)}


def test_mix_takes_what_the_targets_say(spark):
    docs = documents(spark, [f"w{k} " * (k % 50) for k in range(900)])
    size = lambda row: len((row.text or "").split())
    held, taken, most = {}, {}, {}
    for row in docs.collect():
        held[row.source] = held.get(row.source, 0) + size(row)
    mix = mixing.mix_documents(docs, (5.0, 2.0, 1.0), block_words=500, shard_blocks=4)
    rows = mix.collect()
    for row in rows:
        taken[row.source] = taken.get(row.source, 0) + size(row)
        most[row.doc_id] = most.get(row.doc_id, 0) + 1
    assert mix.columns == docs.columns and max(most.values()) <= 3
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    target, open_ = {}, set(held)
    while open_:
        rest = sum(held.values()) - sum(target.values())
        full = {s for s in open_ if rest * weights[s] / sum(weights[o] for o in open_) > 3 * held[s]}
        target |= {s: 3 * held[s] if s in full else rest * weights[s] / sum(weights[o] for o in open_) for s in full or open_}
        open_ -= full or open_
    assert all(abs(taken[s] - target[s]) <= 60 for s in held), (taken, target)
    again = mixing.mix_documents(docs, (5.0, 2.0, 1.0), block_words=500, shard_blocks=4)
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in rows)


def test_packed_pieces_hold_every_token_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = random_texts(5, 40) + ["a  b\n\n c <|endoftext|> 漢字 it's " * 40]
    pieces = packing.pack_documents(documents(spark, texts), file, 256).orderBy("doc_id", "start").collect()
    ids, sequences = {}, {}
    for piece in pieces:
        own = ids.setdefault(piece.doc_id, [])
        assert piece.start == len(own) and len(piece.ids) == 4 * piece.length
        own += np.frombuffer(piece.ids, "<u4").tolist()
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert ids == {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for k, text in enumerate(texts)}
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256


def test_vector_search_finds_the_nearest(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, (2000, 1))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [math.nan] * 16), (5003, [None] + [1.0] * 15)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in vector_search.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), wanted=10).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = row.vec_id
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert set(found) == set(range(0, 2000, 20))
    assert sum(len(set(found[20 * k].values()) & set(best[k])) for k in range(100)) >= 900


def test_one_very_long_vector_leaves_the_others_found():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[17] *= 5000
    shard = vector_search.Shard(np.arange(6000), vectors, 5000.0)
    asked = np.arange(100, 200)
    query, found, _ = shard.best(vectors[asked], asked, 20)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(100), asked] = -np.inf
    best = {(q, v) for q, row in zip(asked, np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(best & set(zip(query, found))) >= 0.9 * len(best)


def test_pages_keep_the_article_alone():
    page = """<html><head><title>T</title><script>x = "<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <article><h1>Head &amp; line</h1><p>First  <b>par</b>agraph\nhere.</p><div class="comments">Nice post</div></article>
    <footer>© us</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\nFirst paragraph here."
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_pages_without_an_article_keep_short_paragraphs_and_any_language():
    menu = '<div><a href="/a">Home</a> <a href="/b">All the news of the day</a></div>'
    short = ["The river rose in the night and the people of the town left for the hills.",
             "By the morning it was in the streets, and the bridge to the south was closed."]
    finnish = "Joki nousi yöllä, ja kaupungin asukkaat lähtivät kukkuloille. " * 4
    japanese = "川は夜のうちに増水し、町の人々は丘へ避難した。" * 4
    for paragraphs in (short, [finnish.strip()], [japanese], [finnish.strip(), "Silta suljettiin aamulla.", finnish.strip()]):
        page = f"<body>{menu}{''.join(f'<p>{p}</p>' for p in paragraphs)}<div>© 2020 Us</div></body>"
        assert html_text.main_text(page) == "\n".join(paragraphs)


def test_names_hide_only_what_they_name():
    article = '<article><h2 id="related-work">Related work</h2><section id="social-history"><p>Text</p></section></article>'
    for name in ("has-sidebar", "no-sidebar", "sidebar"):
        assert html_text.main_text(f'<div class="{name}">{article}</div>') == "Related work\nText"
    comments = '<div class="comments-area"><article class="comment-body"><p>Nice</p></article><article><p>Post</p></article></div>'
    for around in ("{}", "<main>{}</main>"):
        page = around.format(f'{article}{comments}<div class="site-footer widget">Us</div>')
        assert html_text.main_text(page) == "Related work\nText"


def test_personal_data_by_kind(spark):
    # Made-up contact data.
    texts = ["ü mail a.b@example.org now", "host 10.0.0.255 and 300.1.1.1", "card 4111 1111 1111 1111.", "call +49 (30) 1234-5678", None, "", "x" * 50000]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    assert found == {0: [("email", 7, 22)], 1: [("ip", 5, 15)], 2: [("card", 5, 24)], 3: [("phone", 5, 23)], 4: [], 5: [], 6: []}


def test_card_rule_takes_whole_groups_of_14_digits_or_more(spark):
    rng = random.Random(6)
    # Made-up numbers.
    texts = [None, ""] + ["".join(rng.choices(["0", "12", "3456", "78901234", " ", "-", "  ", "x"], k=20)) for _ in range(200)]
    long_groups = lambda text: [m.span() for m in re.finditer(r"[0-9]+(?:[ -][0-9]+)*", text) if len(re.sub("[^0-9]", "", m[0])) >= 14]
    docs = documents(spark, texts)
    rows = docs.select("text", personal_data.matches(docs.text, personal_data.RULES["card"]).alias("found")).collect()
    assert [[(m.start, m.end) for m in r.found or []] for r in rows] == [long_groups(r.text or "") for r in rows]
    assert any(r.found for r in rows)


def test_phone_numbers_after_a_cue_and_spelled_addresses_are_found(spark):
    # Made-up contact data.
    kinds = [lambda k: ("call ", f"(555) 123-{4000 + k}"), lambda k: ("write to ", f"name{k} [at] example.org"), lambda k: ("mail ", f"a{k}@example.org"), lambda k: ("part ", f"{k}-3-16-148410-0")]
    parts = [(n, *kind(k)) for k in range(100, 200) for n, kind in enumerate(kinds)]
    rows = personal_data.personal_spans(documents(spark, [f"{before}{value} now" for _, before, value in parts])).collect()
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in rows}
    assert found == {k: [(len(before), len(before + value))] if n < 3 else [] for k, (n, before, value) in enumerate(parts)}


def test_licences_in_any_spelling(spark):
    texts = [licences.TEXTS["MIT"].upper() + "\nCopyright (c) 2020 A. Person", "text\nlicensed under the MIT Licence\nmore", "licensed under nothing", None, ""]
    known = licences.known_licences(spark)
    found = {r.doc_id: (r.licences, r.licence_text) for r in licences.find_licences(documents(spark, texts), known).collect()}
    assert found == {0: (["MIT"], "MIT"), 1: (["MIT"], None), 2: ([], None), 3: ([], None), 4: ([], None)}


def test_full_licence_texts_alone_and_inside_longer_documents(spark):
    known = licences.known_licences(spark)
    full = {}
    for row in known.collect():
        full[row.licence] = max(full.get(row.licence, ""), row.text, key=len)
    names = sorted(full)
    assert names == sorted(licences.NOTICES)
    texts = [full[name] for name in names]
    for name in names:
        terms = min(licences.versions(name, full[name]), key=len)
        wrapped = re.sub(r"(.{60,}?) ", r"\1\n * ", " ".join(terms.split()))
        texts.append(f"/* Copyright 2020 A. Person\n * {wrapped}\n */\nint main() {{ return 0; }}\n")
    texts.append(full["MIT"].replace("without restriction", "with restriction"))
    found = {r.doc_id: (r.licences, r.licence_text) for r in licences.find_licences(documents(spark, texts), known).collect()}
    assert found == {k: ([name], name) for k, name in enumerate(names)} | {
        k: ([name], None) for k, name in enumerate(names, len(names))} | {2 * len(names): ([], None)}


def test_quality_scores_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = pq.read_table(f"{sf001}/labels.parquet").to_pandas().set_index("doc_id")["quality"].dropna()
    rows = [(int(k), int(v)) for k, v in labels.items() if k % 3]
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, spark.createDataFrame(rows, "doc_id long, label int")).collect()}
    held = [(scores[k], v) for k, v in labels.items() if k % 3 == 0]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(s >= 0.5) == v for s, v in held]) > 0.85


def test_empty_tables(spark):
    none = documents(spark, ["a"]).limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality_rules.judge_documents(none).count() == 0
    assert mixing.mix_documents(none, (1.0,)).count() == 0
    assert personal_data.personal_spans(none).count() == 0
    assert licences.find_licences(none, licences.known_licences(spark)).count() == 0
