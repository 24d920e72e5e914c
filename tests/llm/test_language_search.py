"""Spelling variants, ranked search and the language model against plain computations on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import language_model, spelling
from salesmart.llm.language_model import Model, Vocabulary, Weights, score_texts, token_contexts
from salesmart.llm.ranked_search import rank_documents
from salesmart.llm.words import word_batches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- spelling ---------------------------------------------------------------

def expected_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    letters = sorted(set("".join(counts)))
    found = {}
    for word, n in counts.items():
        edits = {word[:i] + word[i + 1:] for i in range(len(word))}
        edits |= {word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in letters}
        near = sorted((v for v in edits & counts.keys() if v != word), key=lambda v: (-counts[v], v))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {(w, form, root(w), n, near, form_n) for w, (form, n, near, form_n) in found.items()}


@pytest.mark.parametrize("group_words", [20_000, 4])
def test_spelling_variants_equal_comparison_of_all_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    rng = random.Random(group_words)
    vocabulary = {"".join(rng.choice("abé") for _ in range(rng.choice([4, 5, 5, 6, 7]))) for _ in range(500)} | {"x" * 300, "x" * 301}
    words = [w for w in vocabulary for _ in range(rng.randint(1, 12))] + ["x" * 300] * 9 + ["x" * 301] * 3 + [None, ""]
    table = spark.createDataFrame([(w, 1, "other") for w in words], "word string, n int, form string")
    got = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_variants(words)


def test_equally_frequent_forms_go_by_the_whole_word(spark):
    words = ["aaaaé"] * 3 + ["éaaaé"] * 12 + ["éaaaaé"] * 12
    got = [tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert set(got) == expected_variants(words) and ("aaaaé", "éaaaaé", "éaaaaé", 3, 2, 12) in got


def test_words_of_odd_texts(spark):
    texts = spark.createDataFrame([(1, "Éa-Bc ñ'Ü×x 12"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in spelling.document_words(texts).collect()] == ["Éa", "bc", "ñ", "Ü×x"]
    assert spelling.spelling_variants(spelling.document_words(texts)).collect() == []


# --- ranked search ----------------------------------------------------------

def expected_ranks(items, documents, k):
    held = [(i, Counter(TERM.findall(lower(t)))) for i, t in documents]
    n, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted, found = {}, set()
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall(lower(text)))
    for item, terms in wanted.items():
        scores = []
        for doc, c in held:
            m = 10 + 90 * c.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scores.append((-score, doc))
        found |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return found


@pytest.mark.parametrize("tile", [4096, 3])
def test_ranks_equal_scores_of_all_pairs(spark, monkeypatch, tile):
    from salesmart.llm import ranked_search
    monkeypatch.setattr(ranked_search, "TERMS_IN_TILE", tile)
    monkeypatch.setattr(ranked_search, "PAIRS_TOGETHER", 60 * tile)
    rng = random.Random(8)
    words = ["Ab", "ab", "né", "x1", "zz", "q", "Ü", "long" * 50, *(f"w{i}" for i in range(30))]
    text = lambda n: "".join(rng.choice(words) + rng.choice(" .-\n") for _ in range(n))
    documents = [(i, text(rng.choice([0, 1, 3, 20]))) for i in range(300)] + [(i, "ab zz") for i in range(300, 340)] + [(400, None), (401, text(5000))]
    items = [(i, text(5)) for i in range(40)] + [(0, "zz"), (0, "zz"), (None, "q"), (50, None), (51, "nowhere"), (52, "ab zz")]
    rng.shuffle(documents)
    got = rank_documents(spark.createDataFrame(items, "item_id long, text string"),
                         spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, rank int, score int").repartition(5), k=7)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected_ranks(items, documents, 7)


def test_search_without_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert rank_documents(none, some).collect() == rank_documents(some, none).collect() == []


# --- language model ---------------------------------------------------------

def made_up_texts(n, seed):
    """Texts in two made-up languages, with words that only one text has."""
    rng = random.Random(seed)
    kinds = [[f"{a}{b}" for a in "bdfg" for b in ends] for ends in ("ola", "ing")]
    return [(i, " ".join([*rng.choices(kinds[i % 2], [1 / (k + 1) for k in range(len(kinds[0]))], k=60), f"Only{seed}x{i}"])) for i in range(n)]


@pytest.mark.parametrize("common_words", [1 << 19, 6])
def test_scores_of_texts(spark, common_words):
    training = [*made_up_texts(200, 1), (900, None), (901, "")]
    documents = [*made_up_texts(40, 2), (500, None), (501, "  "), (501, "BOLA bola unheard")]
    schema = "doc_id long, text string"
    rows = score_texts(spark.createDataFrame([(*d, 0) for d in documents], schema + ", n_tokens int"), spark.createDataFrame(training, schema),
                       common_words=common_words).collect()
    counts = Counter(t for _, text in training for t in [*lower(text).split(), None])
    total, plain = counts.total(), []
    for doc, text in documents:
        tokens = [*lower(text).split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        plain.append((doc, len(tokens), sum(t in counts for t in tokens), total, round(base, 6)))
    assert sorted(plain) == sorted((*r[:4], round(r["base_score"], 6)) for r in rows)
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in rows)
    if common_words > 6:
        assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_scores_without_training_texts(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = score_texts(documents, documents.where("false")).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert score_texts(documents.where("false"), documents).collect() == []


@pytest.fixture(scope="module")
def small_model():
    words = next(word_batches(pa.array([t for _, t in made_up_texts(60, 3)])))[2]
    hashes, counts = np.unique(words.hashes(), return_counts=True)
    common = counts > 1
    model = Model(Vocabulary.build(hashes[common], np.arange(common.sum()) % 5, counts[common], 60, counts.sum() + 60, len(counts) + 1), Weights.zeros())
    rng = np.random.default_rng(0)
    for table in (model.weights.of_class, model.weights.of_word):
        table[:] = rng.normal(0, 0.3, table.shape)
    tokens, _, features = token_contexts(words)
    return model, model.words.index().find(tokens), features


def test_probabilities_of_all_tokens_add_up_to_one(small_model):
    model, _, features = small_model
    everything = np.arange(-1, len(model.words.counts))
    for at in range(5):
        shares = np.exp(model.log_shares(everything, np.repeat(features[:, at : at + 1], len(everything), axis=1)))
        assert abs(shares.sum() - 1) < 1e-4


def test_gradients_equal_differences(small_model):
    model, numbers, features = small_model
    numbers, features = numbers[:50], features[:, :50]
    for table, rows, gradient in model.gradients(numbers, features):
        row, column = int(rows[0][0]), int(np.abs(gradient[0][: table.shape[1]]).argmax())
        slope = sum(gradient[feature == row, column].sum() for feature in rows)
        scores = []
        for change in (0.02, -0.02):
            table[row, column] += change
            scores.append(model.log_shares(numbers, features).sum())
            table[row, column] -= change
        assert abs((scores[0] - scores[1]) / 0.04 - slope) < 0.02 * max(1, abs(slope))


def test_endings_are_the_last_bytes():
    words = next(word_batches(pa.array(["a bc defg"])))[2]
    assert language_model._endings(words).tolist() == [0x610000, 0x636200, 0x676665]
