"""Corpus operators against brute force, round trips and hand-made odd rows (all texts are made up for the tests)."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from salescast.llm.components import connected_components
from salescast.llm.embedding_links import embedding_components, joined_groups, linked_pairs, reliable_beam
from salescast.llm.exact_search import top_k
from salescast.llm.languages import document_records, identify_languages, in_known_languages
from salescast.llm.licences import notice_templates, scan_licences, text_licences
from salescast.llm.likelihood import score_documents
from salescast.llm.mixing import mixed_documents, mixing_plan
from salescast.llm.near_duplicates import near_duplicate_components
from salescast.llm.personal_data import BASE_KINDS, masked_text, personal_data_spans
from salescast.llm.pieces import PieceTransducer, encode_pieces, model_path
from salescast.llm.repeated_spans import _cut, _digest, without_repeated_passages
from salescast.llm.small_world import SmallWorldGraph
from salescast.llm.text import folded_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, label string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    names = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(names, k=rng.randrange(20, 120))) for _ in range(40)]
    near = []
    for text in base[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    passage = " ".join(rng.choices(names, k=60))
    shared = [f"{t} {passage}\n{t[:40]}" for t in base[12:20]]
    odd = [None, "", " \t\n", "one", "One", "é ü x", "the the the the " * 30, "long" * 5000]
    return base + near + base[:5] + shared + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0, "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(30)]
    expected = smallest_reachable({x for e in links for x in e}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links + [(7, None)], "a long, b long")).collect()}
    assert got == {n: c for n, c in expected.items() if any(n in e and e[0] != e[1] for e in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words_each", [2, 5])
def test_near_duplicates_match_brute_force(docs, words_each):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall((text or "").lower())
        grams = zip(*[words[j:] for j in range(words_each)])
        sets[i] = set(grams) if len(words) >= words_each else {tuple(words)} - {()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    got = by_id(near_duplicate_components(docs, words_each))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def test_spans_that_differ_from_their_source_stay():
    spans = [[{"start": 1, "length": 2, "words": _digest([b"b", b"c"])}, {"start": 3, "length": 2, "words": _digest([b"d", b"x"])}]]
    kind = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "words": pa.binary()}))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a b  c d e"]), pa.array(spans, kind)], ["doc_id", "text", "spans"])
    assert next(_cut([batch])).column("kept_text").to_pylist() == ["a d e"]


@pytest.mark.parametrize("frequent", [1, 40, 1000])
def test_repeated_passages_match_brute_force(docs, frequent):
    words = {i: WORD.findall(t or "") for i, t in enumerate(made_up_texts())}
    first = {}
    for i, w in words.items():
        for p in range(len(w) - 12):
            first.setdefault(tuple(w[p:p + 13]), i)
    got = by_id(without_repeated_passages(docs, frequent=frequent))
    assert len(got) == len(words)
    for i, w in words.items():
        covered = {q for p in range(len(w) - 12) if first[tuple(w[p:p + 13])] < i for q in range(p, p + 13)}
        kept = " ".join(x for q, x in enumerate(w) if q not in covered)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(covered), kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_mix_meets_targets_and_repeats(docs):
    plan = by_id(mixing_plan(docs, block_words=300))
    again = by_id(mixing_plan(docs.repartition(1), block_words=300))
    assert plan == again and len(plan) == len(made_up_texts())
    taken = Counter()
    for i, row in plan.items():
        assert row.size == len(WORD.findall(made_up_texts()[i] or "")) and 0 <= row.taken <= 3 * row.size
        assert len(row.shards) == (math.ceil(row.taken / row.size) if row.size else 0)
        taken[row.source_size, row.target] += row.taken
    assert all(abs(total - target) <= 1 for (_, target), total in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(sum(r.size for r in plan.values()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in mixing_plan(docs).collect())


def test_personal_data_matches_patterns():
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab1234.@+- ()9250\n", k=rng.randrange(60))) for _ in range(20000)]
    texts += ["", "call +1 (202) 555-0143 or a.b@c.example.org, card 4539 1488 0343 6467, host 10.0.0.7"]
    for text in texts:
        email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
        phone = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                 if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        found = personal_data_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == email
        assert [s[1:] for s in found if s[0] == "ip"] == ip
        assert [s[1:] for s in found if s[0] == "phone"] == phone
    assert {s[0] for s in found} == set(BASE_KINDS)
    assert masked_text(texts[-1]) == "call <phone> or <email>, card <card>, host <ip>"
    assert masked_text("password=ab12cd34ef56ab78 x") == "password=<secret> x"
    assert masked_text(None) is None and personal_data_spans(None) == []


def test_pieces_equal_the_library_and_restore_texts(docs):
    model, ours = sentencepiece.SentencePieceProcessor(model_file=model_path()), PieceTransducer(model_path())
    rng = random.Random(4)
    texts = ["".join(rng.choices("aab \n\tté世ﬁ　́😀.theing  ", k=rng.randrange(40))) for _ in range(3000)] + ["ab" * 3000, " " * 99]
    for text, ids in zip(texts, model.encode(texts)):
        assert ours.encode(text).tolist() == ids and ours.decode(ids) == text
    got = by_id(encode_pieces(docs))
    assert len(got) == len(made_up_texts()) and all(r.restored for r in got.values())


def test_words_of_text_columns_match_plain_splitting():
    rng = random.Random(4)
    texts = made_up_texts() + ["", None] + ["".join(rng.choices("aBÉ \t\n\x0b\x0c\r\x1f\x85\xa0", k=rng.randrange(9))) for _ in range(500)]
    for column in (pa.array(texts), pa.array(texts).slice(7, 300), pa.chunked_array([texts[:9], texts[9:]]), pa.array([], pa.string())):
        words, starts = folded_words(column)
        words = words.to_pylist()
        split = [[w.decode() for w in (t or "").encode().lower().split()] for t in column.to_pylist()]
        assert [words[a:b] for a, b in itertools.pairwise(starts)] == split


def test_baseline_likelihood_and_proper_word_scores(docs):
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in enumerate(made_up_texts())}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(x for i, t in tokens.items() if not held[i] for x in t)
    total, kinds = sum(counts.values()), len(counts)
    got = by_id(score_documents(docs))
    for i, t in tokens.items():
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (kinds + 1))) for x in t)
        row = got[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[i], len(t), total)
        assert row.n_known == sum(counts[x] > 0 for x in t)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0


def test_embedding_links_and_search_match_brute_force(spark):
    rng = np.random.default_rng(6)
    unit = rng.normal(size=(300, 16))
    unit[100:160] = unit[0] + 0.05 * rng.normal(size=(60, 16))
    unit[200:220] = unit[1]
    rows = [(i, v.tolist()) for i, v in enumerate(unit)]
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    scaled = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    near = scaled @ scaled.T >= 0.95
    np.fill_diagonal(near, False)
    expected = smallest_reachable(range(300), np.argwhere(near).tolist())
    got = by_id(embedding_components(table), "vec_id")
    assert {i: (got[i].n_links, got[i].component_id) for i in range(300)} == {i: (near[i].sum(), expected[i]) for i in range(300)}
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)

    whole = np.floor(1024 * unit)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(table.where("vec_id % 50 = 0"), table).collect()}
    assert len(found) == 60
    for q in range(0, 300, 50):
        order = sorted((-int(whole[q] @ whole[j]), j) for j in range(300) if j != q)[:10]
        assert [found[q, r + 1] for r in range(10)] == [(j, -s) for s, j in order]


def test_isolated_pairs_are_found_where_the_graph_does_not_lead():
    class Severed:
        """A graph without a way to some of its vectors."""

        def __init__(self, graph, lost):
            self.graph, self.lost = graph, lost

        def search(self, queries, beam):
            ids, scores = self.graph.search(queries, beam)
            gone = np.isin(ids, self.lost)
            return np.where(gone, -1, ids), np.where(gone, -np.inf, scores)

    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((2000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = rng.standard_normal((500, 32))
    queries[[100, 333]] = vectors[[7, 1500]] + 0.01 * queries[[100, 333]]
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    graph = Severed(SmallWorldGraph.build(vectors), [7, 1200])
    beam, missed = reliable_beam(graph, vectors, 0.95)
    assert {7, 1200} <= set(missed.tolist()) and len(missed) <= 20
    query, vector = map(np.concatenate, zip(*linked_pairs(graph, vectors, queries, 0.95, beam, missed)))
    assert sorted(zip(query.tolist(), vector.tolist())) == [(100, 7), (333, 1500)]


def test_large_groups_are_whole_and_isolated_pairs_found(spark):
    rng = np.random.default_rng(8)
    unit = rng.normal(size=(6000, 24))
    unit[:2000] = unit[0] + 0.1 * rng.normal(size=(2000, 24))  # a third of all rows are near copies
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.normal(size=(500, 24)) / np.sqrt(24)
    unit[5500:] = unit[5000:5500] + 0.3 * aside
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = smallest_reachable(range(6000), np.argwhere(np.triu(near)).tolist())
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    got = by_id(embedding_components(table), "vec_id")
    right = [(got[i].n_links, got[i].component_id) == (near[i].sum(), expected[i]) for i in range(6000)]
    assert near[0].sum() > 1000 and np.mean(right[:2000]) >= 0.99
    pairs = [i for i in range(5000, 6000) if near[i].any()]
    assert len(pairs) > 500 and np.mean([right[i] for i in pairs]) >= 0.98
    assert all(got[i].n_links <= near[i].sum() for i in range(6000))


def test_vectors_without_links_stay_alone(spark):
    table = spark.createDataFrame([(i, [float(i == j) for j in range(40)]) for i in range(40)], "vec_id long, embedding array<double>")
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in embedding_components(table).collect())


def test_linked_rows_share_the_smallest_row():
    rng = np.random.default_rng(3)
    group, links = np.arange(400), rng.integers(0, 400, (330, 2))
    for part in np.array_split(links, 7):
        group = joined_groups(group, part[:, 0], part[:, 1])
    assert group.tolist() == list(smallest_reachable(range(400), links.tolist()).values())


def test_languages_use_text_declaration_and_host(spark):
    english, german = "the house and the garden of the king ", "der Garten und das Haus von dem König "
    rows = [(i, (english if i % 2 else german) * 5, "en" if i % 2 else "de", "h", 0, "", "") for i in range(40)]
    rows += [(90, english * 5, "de", "h", 0, "", ""), (91, None, "en", None, 0, "", ""), (92, "12 34 --", None, "h", 0, "", ""),
             (93, german, None, None, 0, "", "")]
    table = spark.createDataFrame(rows, DOCS)
    got = by_id(identify_languages(document_records(table)))
    assert all(got[i].language == ("en" if i % 2 else "de") and got[i].accepted for i in range(40))
    assert got[90].language == "en" and got[93].language == "de"
    assert not got[91].accepted and not got[92].accepted
    kept = in_known_languages(table)
    assert kept.columns == table.columns and kept.count() == 42


def test_texts_in_other_languages_are_rejected(spark):
    known = {
        "en": "all human beings are born free and equal in dignity and rights they are endowed with reason and conscience",
        "de": "alle Menschen sind frei und gleich an Würde und Rechten geboren sie sind mit Vernunft und Gewissen begabt",
        "es": "todos los seres humanos nacen libres e iguales en dignidad y derechos y dotados como están de razón y conciencia",
        "fr": "tous les êtres humains naissent libres et égaux en dignité et en droits ils sont doués de raison et de conscience"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.sample(text.split(), 15)), lang, "h", 0, "", "")
            for i, (lang, text) in enumerate(list(known.items()) * 20)]
    foreign = ["Il gatto dorme sul divano mentre la nonna prepara la cena per tutta la famiglia.",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах.",
               "人人生而自由,在尊严和权利上一律平等。", "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
               "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=200))]  # made up, encodes nothing
    rows += [(100 + i, text, declared, "h", 0, "", "") for i, (text, declared) in enumerate(itertools.product(foreign, [None, "es"]))]
    table = spark.createDataFrame(rows, DOCS)
    got = by_id(identify_languages(document_records(table)))
    assert all(r.accepted == (i < 100) for i, r in got.items())
    assert all(got[i].language == rows[i][2] for i in range(80))
    assert {r.doc_id for r in in_known_languages(table).collect()} == set(range(80))


def test_licences_are_matched_and_inherited(spark):
    files = [("p/LICENSE", "Released under the MIT License."), ("p/src/a.py", "x = 1"), ("p/src/deep/b.py", None),
             ("p/src/c.py", "Licensed under the Apache License, Version 2.0.\nlong text follows " + "word " * 50),
             ("q/d.py", "no notice"), ("p/src/a.py", "x = 1"), (None, "Released under the MIT License.")]
    got = by_id(scan_licences(spark.createDataFrame(files, "path string, text string")), "path")
    assert {p: (r.licence, r.inherited_from) for p, r in got.items()} == {
        "p/LICENSE": ("MIT", None), "p/src/a.py": ("MIT", "p"), "p/src/deep/b.py": ("MIT", "p"),
        "p/src/c.py": ("Apache-2.0", None), "q/d.py": (None, None)}


def test_headers_and_full_texts_of_each_version_are_told_apart(spark):
    gnu = """/*
 * Copyright (C) 2020 A. Author
 *
 * This {kind} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {name}General Public
 * License as published by the Free Software Foundation; either
 * version {version} of the License, or (at your option) any later version.
 */
int x;"""
    texts = {name: text for name, text in notice_templates() if len(text) > 500}
    files = {
        "GPL-2.0": gnu.format(kind="program", name="", version="2"), "GPL-3.0": gnu.format(kind="program", name="", version="3"),
        "LGPL-2.1": gnu.format(kind="library", name="Lesser ", version="2.1"), "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
        "CC-BY-SA-4.0": "text\nLicensed under CC BY-SA 4.0.\ntext", "CC-BY-ND-3.0": "Licensed under CC BY-ND 3.0.",
        "BSD-3-Clause": "# Copyright (c) 2020, A. Author\n" + "".join(f"# {x}\n" for x in texts["BSD-3-Clause"].splitlines()) + "\nimport os\n" * 40,
        "MIT": "Copyright (c) 2020 A. Author\n\n" + texts["MIT"], "Apache-2.0": texts["Apache-2.0"], "MPL-2.0": texts["MPL-2.0"],
        None: "The committee may permit the sale of the licence to the owner of the house. " * 20}
    rows = [(f"{i}/x", text) for i, text in enumerate(files.values())]
    rows += [(f"full{i}/x", text) for i, text in enumerate(texts.values())]
    got = by_id(scan_licences(spark.createDataFrame(rows, "path string, text string")), "path")
    assert [got[path].licence for path, _ in rows] == [*files, *texts]


def test_every_document_and_page_has_its_own_licence(spark, tmp_path):
    pages = [(1, "https://a.example/x?page=1", "<p>Released under the MIT License.</p>"),
             (2, "https://a.example/x?page=2", "<p>text</p><footer>Licensed under CC BY-NC 4.0.</footer>"),
             (3, "https://b.example/x", "<p>text</p>"), (4, None, "<p>Released under the MIT License.</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    docs = [(1, "some text\nLicensed under the Apache License, Version 2.0.\nmore", "s"), (2, "Released under the MIT License.", "s"), (3, "text", "s")]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = text_licences(spark, str(tmp_path)).collect()
    assert {r.page_id: r.licence for r in rows if r.doc_id is None} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: None, 4: "MIT"}
    assert {r.doc_id: r.licence for r in rows if r.page_id is None} == {1: "Apache-2.0", 2: "MIT", 3: None}
    assert len(rows) == 7


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for result in (near_duplicate_components(empty), without_repeated_passages(empty), mixing_plan(empty), encode_pieces(empty),
                   score_documents(empty), in_known_languages(empty), embedding_components(vectors), top_k(vectors, vectors)):
        assert result.count() == 0


def test_columns_may_have_any_names(spark):
    names = ["language", "known_id", "kept_id", "shard", "copy", "mixed_id", "file", "own", "nearest", "of", "licence", "row", "words"]
    schema = "doc_id long, text string, lang string, source string, path string, " + ", ".join(f"{n} string" for n in names)
    prose = "the people of the town and the river went with their water to the other side of it "
    rows = [(i, prose * 2 + f"number {i}\nReleased under the MIT License.", "en", "a", f"/d/f{i}", *names) for i in range(6)]
    frame = spark.createDataFrame(rows, schema)
    known = in_known_languages(frame)
    assert known.columns == frame.columns and {r["known_id"] for r in known.collect()} == {"known_id"}
    mixed = mixed_documents(frame, "output_shard")
    assert mixed.columns == [*frame.columns, "output_shard"]
    assert {(r["shard"], r["copy"], r["output_shard"] >= 0) for r in mixed.collect()} == {("shard", "copy", True)}
    scanned = scan_licences(frame)
    assert len(set(scanned.columns)) == len(scanned.columns)
    assert {(r["licence"], r["own"], r["of"], r["file"]) for r in scanned.collect()} == {("MIT", "own", "of", "file")}


def test_pipeline_applies_every_stage(spark, tmp_path):
    import corpus_pipeline

    # Made-up documents: a copy, a text without letters and a mail address to mask.
    rng = random.Random(5)
    common = "the and of to in is that for with on are this was not have from".split()
    texts = [" ".join(rng.choices(common, k=80)) for _ in range(12)]
    texts += [texts[0], "0101 " * 50, texts[1][::-1] + " write to jane@example.org now", None]
    rows = [(i, t, "en", "ab"[i % 2], 0, f"kept{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept_id string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert 0 in ids and not ids & {12, 13, 15}
    vocabulary = PieceTransducer(model_path())
    assert not any("jane@example.org" in vocabulary.decode(np.array(r["piece_ids"])) for r in found)


def test_report_of_personal_data_matches_the_patterns(spark):
    """All four kinds, cards included, with the digest, against the patterns applied one by one to random texts."""
    from salescast.llm.personal_data import personal_data_report

    def valid(kind, text):
        digits = [int(d) for d in text if d in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(21)
    # Made-up fragments; the card numbers are well-known test numbers.
    pieces = ["4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111112", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "+40 21 555.0100", "+1", "@", ".",
              "a.b@c-d.example", "x@y", "é", " ", "-", "12", "\n", "word", "+", "(", "ü@x.de"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(0, 14))) for _ in range(1500)] + [None, "", "4111 1111 1111 1111" * 3]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in _report_rows(spark, frame, personal_data_report)}
    for i, text in enumerate(texts):
        spans = {kind: [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(kind, m.group())] for kind, pattern in patterns.items()}
        joined = ",".join(f"{kind}:{a}:{b}" for kind, places in spans.items() for a, b in places)
        row = found[i]
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), text
        assert set(joined.split(",")) - {""} <= set(row["spans"].split(","))


def _report_rows(spark, frame, report):
    import tempfile
    folder = tempfile.mkdtemp(prefix="salescast-personal-")
    frame.write.parquet(os.path.join(folder, "documents.parquet"))
    return report(spark, folder).collect()


def test_targets_follow_the_weights_and_caps(spark):
    """Source targets computed anew: shares 5, 2, 1 of all words, none above three times its source, the rest reshared."""
    sizes = {"a": 40, "b": 900, "c": 700, "d": 3, None: 60}
    rows = [(i, " ".join(["w"] * n), source) for i, (source, total) in enumerate(sizes.items()) for n in [total]]
    found = {r["doc_id"]: r for r in mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    weights, free, left, target = dict(zip(sizes, (5, 2, 1, 5, 2))), set(sizes), sum(sizes.values()), {}
    while True:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        for s in over:
            target[s], left = 3 * sizes[s], left - 3 * sizes[s]
        free -= over
    target |= share
    for i, source in enumerate(sizes):
        assert found[i]["target"] == pytest.approx(target[source])
        assert abs(found[i]["taken"] - target[source]) <= 1
