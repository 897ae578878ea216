"""Runnable jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (byte_bpe, collocations, host_reputation, html_text, imatch, lexical_search,
                        metric_search, packing, quality_rules, repeated_text, secret_scan, simhash)
from sluice.llm.common import staged, table, text_of
from sluice.llm.neighbours import deal_in_order, following

# Texts from this score on count as good.
GOOD_SCORE = 0.3

# Sites to allow or block whatever their pages are like.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to test the classifier on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_rules.RuleModel:
    """The classifier learnt from the labels outside the held-out fifth."""
    return quality_rules.fit(docs, labels.where(~held_out(F.col("doc_id"))), "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the fifth that the classifier has not seen."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    return quality_rules.with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def passage_key(text: Column) -> Column:
    """Hash of a text's longest line with its white space evened out, to find the
    same text on a page and among the documents; null without any words."""
    lines = F.transform(F.split(text, "\n"), lambda t: F.trim(F.regexp_replace(t, r"\s+", " ")))
    longest = F.array_max(F.transform(lines, lambda t: F.struct(F.length(t).alias("n"), t.alias("line"))))
    return F.when(longest["n"] > 0, F.xxhash64(longest["line"]))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url. A page is a labelled outcome where a labelled
    document has its text, and a bad one where most such documents are of low
    quality or toxic."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    labels = table(spark, folder, "labels").select(
        "doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad")).dropna()
    known = (table(spark, folder, "documents").select("doc_id", passage_key(F.col("text")).alias("passage"))
             .join(labels, "doc_id").groupBy("passage").agg((F.avg("bad") > 0.5).alias("bad")))
    texts = html_text.extract_text(pages).select(
        host_reputation.host_of(F.col("url")).alias("host"), passage_key(F.col("text")).alias("passage"))
    # Pages with the same passage on the same host are counted before they are dealt out.
    counted = texts.groupBy("passage", "host").agg(F.count(F.lit(1)).alias("pages"))
    outcomes = staged(counted.join(known, "passage").select("host", "bad", "pages"), "outcomes")
    return host_reputation.judge_urls(pages.select("page_id", "url"), outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again;
    digests of the ids and of the decoded bytes prove both directions."""
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents"))
    return byte_bpe.decode_ids(encoded).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2,048."""
    return packing.pack_documents(table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those of known form, and
    all spans as ``kind:start:end``."""
    docs = table(spark, folder, "documents")
    ratio = secret_scan.likelihood_ratio(secret_scan.labelled_strings(docs))
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), ratio).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(by_form), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others,
    over components in whole steps of 1/64. Vectors with null or non-finite
    components take no part; they are left out first, as whole numbers are finite."""
    usable = table(spark, folder, "embeddings").where(metric_search.finite(F.col("embedding")))
    vectors = usable.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")).cast("double")).alias("vector"))
    return metric_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def lexicon_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited copy, whose second
    half comes from the next document, and how alike they are. Documents without an id
    come after all others, in the order of a hash of their texts."""
    last = F.lit(-2 ** 63) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    docs = (table(spark, folder, "documents").select("doc_id", text_of("text").alias("text"))
            .withColumn("place", F.coalesce("doc_id", last)))
    bits = imatch.lexicon(docs)
    edited = F.expr("left(text, length(text) - length(text) div 2) || left(next, length(text) div 2)")
    texts = deal_in_order(docs, "place").withColumn("next", following("place", "text")).withColumn(
        "edited", F.coalesce(edited, "text"))
    prints = texts.select(
        "range", "guest", "place", "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), imatch.fingerprint(F.col("text"), bits).alias("own"),
        imatch.fingerprint(F.col("edited"), bits).alias("edited"))
    return prints.withColumn("next", following("place", "own")).where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", imatch.as_text(F.col("own")).alias("fingerprint"),
        imatch.as_text(F.col("edited")).alias("edited_fingerprint"),
        imatch.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        imatch.likeness(F.col("own"), F.col("next")).alias("near_next"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item's words."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tight_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 tightest phrases of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses as repeated passages, and a digest of the rest."""
    kept = repeated_text.remove_repeated_text(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
