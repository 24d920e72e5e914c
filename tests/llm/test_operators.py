"""The corpus operators against plain computations on small rows. All texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import language, nearest, packing, token_counts, warc
from salesmart.llm.mixing import mixed_documents, source_targets, words_taken
from salesmart.llm.near_duplicates import _largest_of_mixed, near_duplicate_groups
from salesmart.llm.quality import LineLimits, judge_quality
from salesmart.llm.repeated_passages import SuffixAutomaton, remove_repeated_passages
from salesmart.llm.url_rules import host_of, judge_urls, suffix_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long, shared = prose(1, 3000), prose(2, 60)
    edited = prose(3, 200).split()
    return {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "la " * 400, 6: long, 7: long, 8: prose(4, 80) + " " + shared,
            9: shared + "\n" + prose(5, 80), 10: " ".join(edited), 11: " ".join(edited[:100] + ["changed"] + edited[100:]),
            12: "\n".join(["Same line of the site"] * 3 + [prose(6, 70)]), 13: "日本語 <|endoftext|> É\x00 ▁ " * 30, 14: "x" * 20_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, none, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    for row in token_counts.count_tokens(docs).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (len(library.encode(text)), len(text.encode()))
    assert token_counts.count_tokens(none).count() == 0


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "aeinrst", "-=", "ab\u00e9\u4e2d"])
def test_token_counts_of_words_without_end(letters):
    """Random letters without a blank, made up for the test: long words, and many short ones against the library."""
    draw = random.Random(7)
    texts = ["".join(draw.choices(letters, k=k)) for k in (*range(1, 400), 30_000)]
    with open(token_counts.default_model(), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert token_counts.TokenCounter(model).count(texts) == [len(ids) for ids in library.encode(texts)]


def test_packing_is_whole_and_gapless(docs, none, texts):
    library = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, capacity=512, with_ids=True).collect()
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.input_ids] == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.length for r in pieces[:-1]] == [512] * (len(pieces) - 1)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert packing.pack_documents(none).count() == 0


def test_mix_meets_targets(docs, none):
    assert source_targets({"b": 100, "a": 100, None: 100}) == [("a", 100, 187.5), ("b", 100, 75.0), (None, 100, 37.5)]
    assert source_targets({"a": 10, "b": 990})[0][2] == 30.0
    rows = words_taken(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, words_taken(docs.repartition(5)).collect()))
    assert mixed_documents(docs).columns == docs.columns
    assert words_taken(none).count() == 0


def test_repeated_passages_against_all_windows(docs, none, texts):
    found = {r.doc_id: r for r in remove_repeated_passages(docs.union(docs.where("doc_id = 8"))).collect()}
    seen = set()
    for doc_id, text in texts.items():
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        assert found[doc_id].n_removed == len(gone)
        assert WORD.findall(found[doc_id].kept_text or "") == [w for n, w in enumerate(words) if n not in gone]
    assert remove_repeated_passages(none).count() == 0


def test_matching_statistics():
    draw = random.Random(7)
    read, automaton = [], SuffixAutomaton()
    for _ in range(30):
        words = [draw.randint(0, 2) for _ in range(12)]
        for end, length in enumerate(automaton.read(words)):
            earlier = [*read, words[:end]]
            holds = lambda part: any(part == s[i : i + len(part)] for s in earlier for i in range(len(s) - len(part) + 1))
            best = max(n for n in range(end + 2) if n == 0 or holds(words[end + 1 - n : end + 1]))
            assert length == best
        read.append(words)


def test_near_duplicates_against_all_pairs(spark, docs, none, texts):
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: r.component_id for i, r in rows.items()} == group
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert group[7] == 6 and group[11] == 10
    assert near_duplicate_groups(none).count() == 0
    named = near_duplicate_groups(docs.withColumn("doc_id", F.format_string("d%03d", "doc_id"))).collect()
    assert {(r.doc_id, r.component_id) for r in named} == {(f"d{i:03}", f"d{c:03}") for i, c in group.items()}


@pytest.mark.parametrize(("percent", "words"), [(80, 9), (85, 11)])
def test_near_duplicates_among_short_texts_at_the_threshold(spark, percent, words):
    texts = {}
    for n in range(0, 1000, 2):
        texts[n] = prose(1000 + n, words)
        texts[n + 1] = texts[n].rsplit(" ", 1)[0]  # One shingle less: 4 of 5 are shared, or 6 of 7.
    sets = {i: {tuple(t.split()[n : n + 5]) for n in range(len(t.split()) - 4)} for i, t in texts.items()}
    linked = {(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    assert linked == {(n, n + 1) for n in range(0, 1000, 2)}
    rows = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent=percent).collect()
    assert {(r.component_id, r.doc_id) for r in rows if not r.kept} == linked


def test_largest_component_does_not_depend_on_row_order(spark):
    parts = [(1, 10, 2), (1, 11, 2), (1, 12, 1), (2, 13, 5)]
    for rows in (parts, parts[::-1]):
        table = spark.createDataFrame(rows, "bucket long, component long, n long").coalesce(1)
        assert [tuple(r) for r in _largest_of_mixed(table).collect()] == [(1, 11)]


def test_quality_rules(spark, docs, none):
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert not rows[1].kept and not rows[5].kept and rows[6].kept and rows[8].kept
    assert (rows[5].n_words, rows[5].n_repeat_words, rows[12].n_dup_lines) == (400, 400, 2)
    site = spark.createDataFrame([(i, f"Home 12{i} | About\n{prose(50 + i, 60)}", "en", None, 0, "") for i in range(6)]
                                 + [(9, "\n".join(["home 7 | ABOUT"] * 20), "en", None, 0, "")], SCHEMA)
    judged = {r.doc_id: r for r in judge_quality(site, LineLimits(documents=3)).collect()}
    assert [judged[i].kept for i in range(6)] == [True] * 6 and not judged[9].kept
    assert judged[0].clean_text.startswith("Home") and "Home" not in judged[1].clean_text
    assert judge_quality(none).count() == 0
    clashing = docs.selectExpr("*", "'x' AS n_words", "'y' AS Kept", "1 AS line_keys", "2 AS common_words", "3 AS text_key")
    again = {r.doc_id: r for r in judge_quality(clashing).collect()}
    assert all((again[i].n_words, again[i].kept, again[i].line_keys) == (r.n_words, r.kept, 1) for i, r in rows.items())


def test_warc_round_trip(spark, tmp_path):
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: quoted, 2: None, 3: "", 4: "é" * 5000, 5: "x" + quoted * 3000, 6: quoted, 7: "WARC/1.1\r\n"}
    table = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h) for i, h in pages.items()], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archived(table.coalesce(1)).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        first = min(j for j, other in pages.items() if (other or "") == (html or ""))
        assert tuple(rows[i])[1:] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                      "response" if first == i else "revisit", None if first == i else first)
    folder = str(tmp_path / "archives")
    warc.write_archives(table.coalesce(1), f"file://{folder}")
    assert warc.read_archives(spark, f"file://{folder}", range_bytes=4096).count() == len(pages)
    assert warc.archived(table.limit(0)).count() == 0


def test_warc_texts_cross_no_shuffle_for_a_few_copies(spark):
    table = spark.createDataFrame([(1, "u", "a"), (2, "u", "b"), (3, "u", "a")], "page_id long, url string, html string")
    first = warc.with_first_copies(table)
    assert "Exchange hashpartitioning" not in first._jdf.queryExecution().executedPlan().toString()
    assert {r.page_id: r.refers_to for r in first.collect()} == {1: None, 2: None, 3: 1}


def test_warc_urls_cannot_forge_headers(spark):
    forged = "http://a/\u2028WARC-Refers-To: <urn:page:77>\u0085WARC-Type: revisit\r\nWARC-Refers-To: <urn:page:78>"
    rows = warc.archived(spark.createDataFrame([(1, forged, "a"), (2, None, "a")], "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in rows} == {(1, "response", None), (2, "revisit", 1)}


def test_warc_headers_of_any_length(spark, tmp_path):
    urls = {1: "http://a/1", 2: "data:text/plain," + "x" * 100_000, 3: "http://a/3", 4: "data:," + "WARC/1.1" * 40_000, 5: None}
    table = spark.createDataFrame([(i, u, f"page {i % 4}\r\nWARC/1.1\r\n") for i, u in urls.items()], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in warc.archived(table.coalesce(1)).collect()} == {1: None, 2: None, 3: None, 4: None, 5: 1}
    folder = f"file://{tmp_path / 'archives'}"
    warc.write_archives(table.coalesce(1), folder)
    for range_bytes in (4096, warc.RANGE_BYTES):
        headers = [r.header for r in warc.read_archives(spark, folder, range_bytes).collect()]
        found = {int(re.search(r"<urn:page:(\d+)>", h)[1]): (re.findall(r"WARC-Target-URI: (.*)\r", h) or [None])[0] for h in headers}
        assert found == urls and len(headers) == len(urls)


def test_url_trees_learn_from_labels(spark):
    draw = random.Random(3)
    urls = [(f"http://{'x9-' * 5}{draw.randint(10**6, 10**7)}.biz/a/b?q={n}&r=1", "block") for n in range(150)]
    urls += [(f"https://news.org/{prose(n, 1)}", "allow") for n in range(150)]
    labelled = spark.createDataFrame(urls[::2], "url string, verdict string")
    pages = spark.createDataFrame([(u, v, 1.0) for u, v in urls[1::2]] + [(None, "allow", 0.0), ("HTTP://A.Com?x", "allow", 0.0)],
                                  "url string, truth string, host_depth double")
    rows = judge_urls(pages, [("block", "com/"), ("allow", "sub.com/x")], labelled).collect()
    assert sum(r.verdict == r.truth for r in rows if r.url and "A.Com" not in r.url) >= 0.95 * 150
    assert {(r.host, r.path, r.rule) for r in rows if not r.url or "A.Com" in r.url} == {("", "", None), ("a.com", "", None)}
    assert judge_urls(pages.limit(0), [("block", "com/")]).count() == 0


def test_suffix_statistics_count_every_row(spark):
    pages = spark.createDataFrame([(f"http://a{n}.{'org' if n % 4 else 'com'}/",) for n in range(40)], "url string")
    labelled = spark.createDataFrame([("http://b.com/", "block")] * 5 + [("http://b.net/", "allow")] * 2, "url string, verdict string")
    rows = suffix_statistics(pages.withColumn("host", host_of(F.col("url"))), labelled).collect()
    assert {tuple(r) for r in rows} == {("org", 0.5, 0.75), ("com", 6 / 7, 0.25), ("net", 0.25, 0.0)}


def test_top_products_against_all_products(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=8).round(1 if i % 2 else 3)]) for i in range(700)]
    rows += [(700, None), (701, []), (702, [float("nan")] * 8), (703, rows[5][1]), (704, rows[5][1])]
    vectors = nearest.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    kept = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert set(kept) == {*range(700), 703, 704}
    found = nearest.top_products(vectors.where("vec_id % 100 = 0"), vectors, data_rows=200).collect()
    for query in range(0, 700, 100):
        best = sorted((-int(kept[query] @ v), i) for i, v in kept.items() if i != query)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert nearest.top_products(vectors.limit(0), vectors).count() == 0
    assert nearest.top_products(vectors, vectors.limit(0)).count() == 0


def _clustered(rows, seed):
    """Vectors in ten tight clusters, made up for the test."""
    draw = np.random.default_rng(seed)
    middles = np.random.default_rng(0).normal(size=(10, 16)) * 1000
    return np.floor(middles[np.arange(rows) % 10] + draw.normal(size=(rows, 16)) * 20).astype(np.int64)


def test_few_queries_on_clusters_need_few_products():
    data, queries = _clustered(5000, 1), _clustered(80, 2)
    ids, scores, products = nearest.best_products(queries, np.full(80, -1), data, np.arange(5000), 10)
    every = queries @ data.T
    assert (scores == -np.sort(-every, axis=1)[:, :10]).all() and (np.take_along_axis(every, ids, 1) == scores).all()
    assert products < 0.4 * every.size


def test_queries_reach_only_cells_that_can_beat_their_floor(spark):
    data, queries = _clustered(3000, 3), _clustered(40, 4)
    data[:1000] = data[0]  # A third of all rows are equal.
    cells = nearest.Cells(data[[0, *range(1001, 1030)]].astype(float))
    cell, distance = cells.nearest(data.astype(float))
    cells.radii = np.array([distance[cell == n].max(initial=-1) for n in range(30)])
    sent = [cells.reaching(q.astype(float), np.sort(data @ q)[-10]) for q in queries]
    assert all(set(cell[data @ q >= np.sort(data @ q)[-10]]) <= set(reached) for q, reached in zip(queries, sent, strict=True))
    assert np.mean([len(reached) for reached in sent]) < 15
    frame = lambda rows, start: spark.createDataFrame([(start + n, v) for n, v in enumerate(rows.tolist())], "vec_id long, vector array<long>")
    found = nearest.top_products(frame(queries, 10_000), frame(data, 0), data_rows=100, query_rows=7).collect()
    for n, query in enumerate(queries):
        best = sorted((-int(score), i) for i, score in enumerate(data @ query))[:10]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 10_000 + n] == best


def test_languages_held_out(spark, none):
    rows = [(n, prose(n, 40, letters), lang, None, 0, "") for n in range(120) for letters, lang in (("abcde", "aa"), ("edxyz", "bb"))]
    odd = [(998, None, "aa", None, 0, ""), (999, "12 34", "aa", None, 0, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    judged = language.identify_languages(table, table.where("doc_id < 80")).where("doc_id >= 80").collect()
    known = [r for r in judged if r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known)
    assert {(r.lang_pred, r.score) for r in judged if r.doc_id > 900} == {("und", 0.0)}
    assert language.identify_languages(none, none).count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in kept.collect()}
    assert os.path.isdir(tmp_path / "documents.parquet") and packed.where(F.col("length") > 2048).count() == 0
