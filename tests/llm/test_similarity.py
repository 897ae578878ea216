"""Near duplicates, fingerprints and vector search against brute force."""

from hashlib import sha256

import itertools

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sluice.llm import imatch, jobs, metric_search, simhash
from sluice.llm.components import connected_components
from sluice.llm.neighbours import deal_in_order, following


def slow_fingerprint(text):
    words = [w for w in text.encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition():
    for text in ("", "One", "one TWO", "a b c d e f", "É é É\x0bß " * 9, "x y z " * 40):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    seeds = draw.integers(0, 2 ** 63, 40, dtype=np.uint64)
    prints = {int(s) for s in seeds} | {0, 2 ** 64 - 1}
    for s in seeds[:20]:  # chains and clusters of close values
        value = int(s)
        for _ in range(12):
            value ^= 1 << int(draw.integers(0, 64)) | 1 << int(draw.integers(0, 64))
            prints.add(value)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            root[find(a)] = find(b)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    for rows in (1 << 24, 100):
        links = simhash.near_links(table, table_rows=rows)
        label = {r.node: r.root for r in connected_components(links).collect()}
        for (p, s), (q, t) in itertools.combinations(zip(prints, signed), 2):
            assert (find(p) == find(q)) == (label.get(s, s) == label.get(t, t))


def test_components_of_long_chains_and_self_links(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100), (7, 6), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(61)} | {(100, 100)}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    group = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert group == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 7, 8]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_repeated_and_missing_ids_lose_no_text(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(30)) for name in ("ant", "bee", "cow", "dog")}
    rows = [(1, "ant"), (1, "bee"), (1, "bee"), (None, "cow"), (None, "cow"), (None, "dog"), (2, "dog")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in rows],
                                 "doc_id long, text string, name string")
    kept = simhash.drop_near_duplicates(docs).select("doc_id", "name").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "ant"), (1, "bee"), (2, "dog"), (None, "cow")]


def test_lexicon_fingerprints(odd_docs, no_docs):
    bits = imatch.lexicon(odd_docs)
    rows = odd_docs.select("doc_id", imatch.fingerprint(F.col("text"), bits).alias("own"),
                           imatch.fingerprint(F.upper("text"), bits).alias("upper")).collect()
    assert len(rows) == odd_docs.count()
    by_id = {}
    for r in rows:
        assert r.own == r.upper and r.own  # terms ignore case
        assert by_id.setdefault(r.doc_id, r.own) == r.own
    assert by_id[3] == by_id[4] and by_id[5] == by_id[6] and by_id[0] == by_id[1]
    assert by_id[5] != by_id[7]
    empty = no_docs.select(imatch.fingerprint(F.col("text"), imatch.lexicon(no_docs)))
    assert empty.count() == 0


def test_fingerprints_ignore_order_and_terms_outside_the_lexicon(spark):
    common = " ".join(f"term{i}" for i in range(300))
    docs = spark.createDataFrame([(i, common if i < 3 else f"rare{i} word{i}") for i in range(40)],
                                 "doc_id long, text string")
    bits = imatch.lexicon(docs)
    turned = " ".join(reversed(common.split()))
    texts = spark.createDataFrame([(common,), (f"{turned} {turned}",), (f"{common} unheard",),
                                   ("unheard of",), ("of unheard of",), ("unheard",)], "text string")
    own = [r.own for r in texts.select(imatch.fingerprint(F.col("text"), bits).alias("own")).collect()]
    assert own[0] == own[1] == own[2]
    assert own[3] == own[4] and len({str(o) for o in own[2:]}) == 3


def test_likeness_falls_with_shared_terms(spark):
    words = [f"term{i}" for i in range(4000)]
    texts = [" ".join(words[i * 10:i * 10 + 200]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bits = imatch.lexicon(docs)
    prints = docs.select("doc_id", imatch.fingerprint(F.col("text"), bits).alias("own"),
                         imatch.fingerprint(F.lit(texts[0]), bits).alias("first"))
    near = dict(prints.select("doc_id", imatch.likeness(prints["own"], prints["first"])).collect())
    assert near[0] == 1.0 and near[2] > near[10] > near[19]


def test_texts_without_common_terms_keep_their_own_fingerprints(spark):
    docs = spark.range(100_000).select(F.concat(F.lit("only"), "id").alias("text"))
    prints = docs.select(imatch.as_text(imatch.fingerprint(F.col("text"), imatch.lexicon(docs))).alias("own"))
    assert prints.distinct().count() == 100_000


def test_documents_without_an_id_come_after_all_others(spark, tmp_path):
    texts = {7: "seven seven", 3: "three one", None: "nobody knows"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.edited_sha256 for r in jobs.lexicon_fingerprints(spark, str(tmp_path)).collect()}
    edited = {7: "seven " + "three", 3: "three" + "nobo", None: "nobody" + "seven "}
    assert found == {i: sha256(t.encode()).hexdigest() for i, t in edited.items()}


def test_next_row_in_descending_order(spark):
    ids = [5, -3, 10 ** 12, 7, 8, 9, 100, 101]
    dealt = deal_in_order(spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string"), "id")
    got = {r.id: r.next for r in dealt.withColumn("next", following("id", "v")).where("not guest").collect()}
    order = sorted(ids, reverse=True)
    assert got == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(0, 4, (900, 8)))
    vectors[100:500] = vectors[100]  # one vector repeated, so most scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] + [0.0] * 6), (1002, [float("nan")] + [0.0] * 7), (1003, [1.0]),
           (1004, [float("inf")] + [0.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = {}
    for r in metric_search.top_k(table, table.where("vec_id % 50 = 0 or vec_id = 1003"), 7).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert 1003 not in found and 1000 not in found
    for i in range(0, 900, 50):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:7]
        assert sorted(found[i]) == [(n + 1, j, scores[j]) for n, j in enumerate(best)]


def test_nearest_vectors_leave_out_non_finite_ones(spark, tmp_path):
    rows = [(i, [i / 64, 1.0]) for i in range(41)]
    odd = [(60, [float("inf"), 1.0]), (61, [float("nan"), 9.0]), (62, [None, 9.0]), (63, None), (80, [float("-inf"), 1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {}
    for r in jobs.nearest_vectors(spark, str(tmp_path)).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert found == {0: {n: n for n in range(1, 21)}, 20: {n: 41 - n for n in range(1, 21)},
                     40: {n: 40 - n for n in range(1, 21)}}
