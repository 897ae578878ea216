"""Secret scans: known forms, and random strings found by Markov models.

Three patterns find secrets by their form. For the rest, two character models
are trained on labelled strings, one on random strings and one on ordinary words
and identifiers. A string in a text is reported where the random model explains
its character sequence much better than the ordinary one.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import short_batches, text_of

# Known forms, in the order in which spans that start together are listed, with
# the group whose length counts and its least length.
FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # A run of hex digits is matched as a whole, so its least length can be part
    # of the pattern, which skips ordinary words quickly.
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [*(form[0] for form in FORMS), "random"]

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# Strings the models judge: shorter ones say too little.
LEAST_CHARS = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
# Mean log-likelihood ratio per character from which a string counts as random.
THRESHOLD = 1.0

# Transitions from a character that its frequencies alone are worth.
PRIOR_SEEN = 20

# About this many documents supply the ordinary strings of the models.
TRAINING_DOCS = 4000
REPLACEMENT = "[secret]"

INDEX = np.full(128, -1)
INDEX[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
SPAN = "array<struct<kind: string, start: long, end: long>>"


def form_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms: leftmost matches that do not overlap per kind,
    without those that are too short."""
    spans = []
    for kind, pattern, group, least in FORMS:
        for found in pattern.finditer(text):
            if found.end(group) - found.start(group) >= least:
                spans.append((kind, found.start(), found.end()))
    return spans


def random_strings(count: int = 3000, seed: int = 7) -> list[str]:
    """Strings labelled random: uniform draws from the alphabets keys use."""
    draw = random.Random(seed)
    alphabets = [ALPHABET, string.ascii_letters + string.digits,
                 string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits]
    return ["".join(draw.choices(alphabets[i % 4], k=40)) for i in range(count)]


def identifiers(words: list[str]) -> list[str]:
    """Strings labelled ordinary: words joined the ways programs and paths do, half of
    them with a number such as versions, sizes and years have."""
    joined = []
    for i in range(0, len(words) - 2, 3):
        turn = i // 3
        part = [w.lower() for w in words[i:i + 3]]
        if turn // 8 % 2:
            # Short numbers are the most common ones.
            number = str(zlib.crc32(part[0].encode()) % 10 ** (1 + turn // 16 % 4))
            part = [part[0], part[1] + number, part[2]] if turn // 64 % 2 else [part[0], number, part[1]]
        camel = "".join(w.capitalize() for w in part)
        constant = "_".join(part).upper()
        joined.append((camel, part[0] + camel[len(part[0]):], "_".join(part), "-".join(part),
                       "/".join(part), constant, constant, f"/{part[0]}/{part[1]}-{part[2]}")[turn % 8])
        if turn % 8 == 0:
            # Names with doubled marks, and the lines drawn under headings and in tables.
            joined += [f"__{part[0]}__", "=-_+"[turn // 8 % 4] * LEAST_CHARS]
    return joined


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character of ALPHABET follows each other one."""
    n = len(ALPHABET)
    codes = INDEX[np.frombuffer("\x00".join(strings).encode(), dtype=np.uint8)]
    pair = (codes[:-1] >= 0) & (codes[1:] >= 0)
    return np.bincount(codes[:-1][pair] * n + codes[1:][pair], minlength=n * n)


def likelihood_ratio(labelled: DataFrame, string_col: str = "string",
                     label_col: str = "is_random") -> np.ndarray:
    """Fit both models on labelled strings: the log ratio of each transition's
    probability as random and as ordinary text.

    Each task counts its own strings, so only tables of counts are gathered.
    Rare transitions lean on how frequent the second character is at all; null
    strings are skipped.
    """
    n = len(ALPHABET)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, n * n), dtype=np.int64)
        for batch in batches:
            batch = batch.dropna()
            for label in (0, 1):
                chosen = batch["string"][batch["label"] == bool(label)]
                if len(chosen):
                    total[label] += transitions(list(chosen))
        label, pair = np.nonzero(total)
        yield pd.DataFrame({"label": label, "pair": pair, "seen": total[label, pair]})

    rows = (labelled.select(F.col(string_col).alias("string"), F.col(label_col).alias("label"))
            .mapInPandas(count, "label int, pair int, seen long")
            .groupBy("label", "pair").agg(F.sum("seen").alias("seen")).toPandas())
    counts = np.zeros((2, n * n))
    counts[rows["label"], rows["pair"]] = rows["seen"]
    counts = counts.reshape(2, n, n)
    single = 1 + counts.sum(axis=1, keepdims=True)
    counts += PRIOR_SEEN * single / single.sum(axis=2, keepdims=True)
    model = np.log(counts / counts.sum(axis=2, keepdims=True))
    return model[1] - model[0]


def labelled_strings(docs: DataFrame, text_col: str = "text",
                     training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Labelled strings for the models: generated random ones, and words and
    identifiers from about ``training_docs`` documents outside the known forms."""
    spark = docs.sparkSession
    short_batches(spark)
    share = min(1.0, training_docs / max(1, docs.count()))

    def ordinary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                for _, start, end in form_spans(text):
                    text = text[:start] + " " * (end - start) + text[end:]
                words = ORDINARY.findall(text)
                yield pd.DataFrame({"string": words + identifiers(words)}, dtype=object)

    words = (docs.select(text_of(text_col).alias("text")).sample(share, seed=7)
             .mapInPandas(ordinary, "string string").withColumn("is_random", F.lit(False)))
    drawn = spark.createDataFrame(pd.DataFrame({"string": random_strings()}))
    return words.unionByName(drawn.withColumn("is_random", F.lit(True)))


def _outside(start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that lie outside the ``known`` ones (ascending) and are
    long enough to be judged."""
    for a, b in known:
        if a < end and start < b:
            if a - start >= LEAST_CHARS:
                yield start, a
            start = b
    if end - start >= LEAST_CHARS:
        yield start, end


def find_spans(text: str, ratio: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[str, int, int]]:
    """All spans by start, then kind: known forms, and random strings elsewhere."""
    spans = form_spans(text)
    known = sorted((start, end) for _, start, end in spans)
    for found in CANDIDATE.finditer(text):
        for start, end in _outside(*found.span(), known):
            codes = INDEX[np.frombuffer(text[start:end].encode(), dtype=np.uint8)]
            if ratio[codes[:-1], codes[1:]].mean() >= threshold:
                spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, ratio: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """Column of a text's spans ``(kind, start, end)``: code points, end exclusive.
    A null or empty text has none."""

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s))
                                    for s in find_spans(t or "", ratio, threshold)])

    return spans(text)


def redact(text: str, ratio: np.ndarray, threshold: float = THRESHOLD) -> str:
    """The text with each secret (spans that touch count as one) replaced."""
    parts, done = [], 0
    for _, start, end in find_spans(text, ratio, threshold):
        if start > done or not parts:
            parts += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_documents(docs: DataFrame, ratio: np.ndarray, text_col: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all secrets replaced; texts without any, and nulls, stay as
    they are. All columns are kept."""
    short_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else redact(t, ratio, threshold))

    return docs.withColumn(text_col, clean(text_col))
