"""Search, phrases and repeated passages against plain versions that go word by word.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import collocations, lexical_search, repeated_text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def prose(spark):
    """Texts from few words, with shared passages, odd separators and repeated rows."""
    dice = random.Random(7)
    words = ["Of", "the", "é", "straße", "x1", "don't", "中文", "a-b", "Ünder", "\x1cz"] + [f"w{i}" for i in range(60)]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]

    def text(size: int) -> str:
        return "".join(w + dice.choice(ends) for w in dice.choices(words, [1 / (i + 1) for i in range(70)], k=size))

    passages = [text(size) for size in (49, 50, 51, 70, 200)]
    rows = [(0, None, None), (1, "", "en"), (2, " \n.", "en")]
    for i in range(3, 160):
        parts = [text(dice.randrange(40)), dice.choice(passages), text(dice.randrange(40)), dice.choice(passages)]
        rows.append((i * 7 % 160, "".join(parts[:dice.randrange(1, 5)]), dice.choice(["en", "de", None])))
    rows.append((200, "again " * 120, "en"))
    rows.append((201, "again " * 60, "en"))
    return spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, lang string, anchor string")


def plain_ranks(docs, queries, k):
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("set_terms", [8192, 3])
def test_search_equals_scoring_every_document(spark, prose, monkeypatch, set_terms):
    monkeypatch.setattr(lexical_search, "SET_TERMS", set_terms)
    asked = [(1, "Of the w3, w40 W41"), (2, "w1 w1 STRASSE straße 中文"), (3, None), (4, "nowhere"), (5, "don't a-b"), (6, "of")]
    queries = spark.createDataFrame(asked + asked[:1], "item_id int, text string")
    found = lexical_search.rank_documents(prose, queries, 12)
    docs = [(r.doc_id, r.text) for r in prose.collect()]
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(docs, asked, 12))


def test_blocks_are_skipped_but_no_answer_is_lost():
    rng = np.random.default_rng(3)
    impacts = rng.integers(1, 50, (3000, 6)) * (rng.random((3000, 6)) < 0.6)
    impacts[:100] += 900 * (impacts[:100] > 0)
    query, weights = np.arange(6), rng.integers(1, 9, 6)
    postings = lexical_search.BlockedPostings(np.arange(3000), impacts, [query] * 6)
    best = lexical_search.Best(10)
    postings.search(query, weights, best)
    scores = impacts @ weights
    assert best.ids.tolist() == sorted(range(3000), key=lambda i: (-scores[i], i))[:10]
    assert any((summary @ weights < best.least).any() for _, _, summary in postings.blocks.values())


def plain_phrases(docs, least, most):
    counts = {}
    for text, lang in docs:
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            c.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        total = sum(v for p, v in c.items() if len(p) == 1)
        frequent = {p: v for p, v in c.items() if len(p) > 1 and v >= least}
        covered = {s for p, v in frequent.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * v >= 50 * c[s]}
        rows = []
        for p in frequent.keys() - covered:
            a = c[p]
            score, _, left, right = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1):
            yield lang, rank, p.decode(), -a, left, right, total, -score


def test_phrases_equal_a_plain_count(prose):
    found = collocations.collocations(prose, 4, 60)
    docs = [(r.text, r.lang) for r in prose.collect()]
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(docs, 4, 60))


@pytest.mark.parametrize("pairs, sizes", [(None, (1, 2)), (np.full(1 << collocations.PAIR_BITS - 3, 255, np.uint8), (3,))])
def test_small_limits_lose_no_phrase(monkeypatch, pairs, sizes):
    """Texts are counted in parts, words are forgotten and subtrees spilled many times."""
    for name, value in {"STEP": 7, "WORDS_HELD": 20, "PHRASES_HELD": 10, "CONTAINER": 8}.items():
        monkeypatch.setattr(collocations, name, value)
    words = random.Random(2).choices([f"w{i}" for i in range(40)] + ["the", "of"] * 9, k=400)
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "de"]), pa.array([" ".join(words).encode()] * 2)], ["lang", "text"])
    found, runs = Counter(), 0
    for run in collocations.count_batches(iter([batch]), pairs):
        runs += 1
        for row in run.to_pylist():
            assert row["words"] == len(row["phrase"].split())
            found[row["lang"], row["phrase"]] += row["n"]
    want = Counter((lang, " ".join(words[i:i + k])) for lang in ("en", "de") for k in sizes for i in range(401 - k))
    assert runs > 10 and found == want


def test_trie_keeps_every_count_while_it_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(collocations, "CONTAINER", 20)
    rng = np.random.default_rng(5)
    trie, left, want = collocations.PhraseTrie(), Counter(), Counter()
    for size in (1, 500, 3000, 40):
        keys = (rng.zipf(1.3, size) % 50 + 1 << 42) + (rng.integers(0, 30, size) << 21)
        want.update(keys.tolist())
        trie.add(keys)
        for keys, counts in trie.spill(100):
            assert (np.diff(keys) > 0).all()
            left.update(dict(zip(keys.tolist(), counts.tolist())))
    assert len(trie.containers) > 10
    for keys, counts in trie.spill(0):
        left.update(dict(zip(keys.tolist(), counts.tolist())))
    assert left == want


@pytest.mark.parametrize("words", [1, 2])
def test_short_phrases_spread_over_their_container(words):
    """Else each phrase is looked for in many full places before a free one is found."""
    keys = np.arange(1, 50_001) << (3 - words) * collocations.WORD_BITS
    held = collocations.Container(keys, np.ones(len(keys), np.int64))
    free = np.flatnonzero(held.keys == 0)
    assert held.used == len(keys) and np.diff(free).max() < 100


def plain_removal(docs):
    texts = sorted((i, WORD.findall(text or "")) for i, text in docs)
    first = {}
    for i, words in texts:
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    for i, words in texts:
        stays = [True] * len(words)
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < i:
                stays[at:at + 50] = [False] * 50
        yield i, " ".join(w for w, s in zip(words, stays) if s), len(words), len(words) - sum(stays)


@pytest.mark.parametrize("most_stretches", [2048, 2])
def test_removal_equals_looking_up_every_window(prose, monkeypatch, most_stretches):
    monkeypatch.setattr(repeated_text, "AUTOMATON_STRETCHES", most_stretches)
    found = repeated_text.remove_repeated_text(prose)
    want = sorted(plain_removal([(r.doc_id, r.text) for r in prose.collect()]))
    assert sum(row[3] for row in want) > 1000
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_and_missing_ids(spark):
    """Equal ids are not smaller than each other; rows without an id come last."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(5, text), (5, text), (5, "new " + text), (None, text), (None, text)],
                                 "doc_id long, text string")
    found = repeated_text.remove_repeated_text(docs).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, found), key=str) == [(5, 0), (5, 0), (5, 0), (None, 60), (None, 60)]


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    queries, no_queries = (df.withColumnRenamed("doc_id", "item_id") for df in (odd_docs, no_docs))
    for docs in (odd_docs, no_docs):
        rows = docs.count()
        assert repeated_text.remove_repeated_text(docs).count() == rows
        assert bool(collocations.collocations(docs).count()) == bool(rows)
        assert bool(lexical_search.rank_documents(docs, queries).count()) == bool(rows)
    assert lexical_search.rank_documents(odd_docs, no_queries).count() == 0
