"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled texts. Each path from a root to a node is a
rule: a conjunction of thresholds on statistics of the text. A logistic model
with a lasso penalty gives most rules the weight zero; the rest are compiled into
one Spark column expression, so that scoring needs no model object.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import short_batches, staged

# Labelled texts used at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000

TREES, DEPTH, LASSO = 24, 3, 2e-4

STATISTICS = ["log_chars", "log_words", "word_chars", "upper", "digits", "symbols", "space",
              "distinct_words", "top_word", "repeats", "symbol_ends", "line_words"]
HELD = "__statistics"


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Upper-case letter 0, other letter 1, number 2, white space 3, symbol 4."""
    kinds = {"Lu": 0, "Zs": 3, "Zl": 3, "Zp": 3, "Cc": 3}
    first = {"L": 1, "N": 2}
    names = (unicodedata.category(chr(i)) for i in range(0x110000))
    return np.fromiter((kinds.get(c, first.get(c[0], 4)) for c in names), np.uint8, 0x110000)


def statistics(text: str) -> tuple[float, ...]:
    """The values of STATISTICS for one whole text; shares lie between 0 and 1,
    and all values are 0 for a text without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    upper, lower, digits, space, symbols = np.bincount(_kinds()[points], minlength=5).tolist()
    chars, count = len(text), len(words)
    seen = Counter(words)
    return (float(np.log1p(chars)), float(np.log1p(count)), (chars - space) / count,
            upper / max(1, upper + lower), digits / chars, symbols / chars, space / chars,
            len(seen) / count, max(seen.values()) / count,
            sum(a == b for a, b in pairwise(words)) / count,
            sum(not w[-1].isalnum() for w in words) / count,
            float(np.log1p(count / (text.count("\n") + 1))))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column of the text's statistics."""
    short_batches(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t or "") for t in texts], columns=STATISTICS, dtype=float)

    return docs.withColumn(HELD, measured(text_col))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a tuple of (statistic, is at most, threshold)."""

    intercept: float
    rules: tuple[tuple[tuple[tuple[str, bool, float], ...], float], ...]

    def score(self) -> Column:
        """The probability of the good label, over the statistics column."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))


def _holds(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    held = F.lit(True)
    for name, at_most, threshold in rule:
        value = F.col(f"{HELD}.{name}")
        held = held & (value <= threshold if at_most else value > threshold)
    return held


def tree_paths(description: str) -> list[tuple[tuple[str, bool, float], ...]]:
    """The distinct paths in a forest's printed trees, each from a root to a node;
    paths with the same conditions in another order are one."""
    paths, path = {}, []
    depth = 0
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path, depth = [], len(line) - len(line.lstrip()) + 2
        elif found := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            level = len(line) - len(line.lstrip()) - depth
            path = [*path[:level], (STATISTICS[int(found[1])], found[2] == "<=", float(found[3]))]
            paths[tuple(sorted(set(path)))] = None
    return list(paths)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
        text_col: str = "text", training_rows: int = TRAINING_ROWS) -> RuleModel:
    """Learn rules from the texts whose id has a label of 0 or 1 in ``labels``.

    Only statistics of the text are inputs. At most ``training_rows`` labels are
    used. Null labels are skipped, and of repeated ids the smallest label counts.
    Without texts of both labels the model has no rules and scores their share
    of label 1, or one half where there are none.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col)
              .agg(F.min(label_col).cast("double").alias("__label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(training_rows))
    known = staged(with_statistics(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
                   .select(f"{HELD}.*", F.col("__label").alias("label")), "statistics").coalesce(4)
    share, kinds = known.agg(F.avg("label"), F.countDistinct("label")).first()
    if kinds < 2:
        share = 0.5 if share is None else min(max(share, 0.01), 0.99)
        return RuleModel(float(np.log(share / (1 - share))), ())
    trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, subsamplingRate=0.5,
                                   featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(known))
    paths = tree_paths(trees.toDebugString)
    if not paths:
        return RuleModel(float(np.log(share / (1 - share))), ())
    facts = known.select("label", F.struct(*STATISTICS).alias(HELD)).select(
        "label", *[_holds(p).cast("double").alias(f"r{i}") for i, p in enumerate(paths)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=30).fit(
        VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="features").transform(facts))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple(
        (paths[i], float(weights[i])) for i in np.flatnonzero(np.abs(weights) > 1e-6)))


def with_score(docs: DataFrame, model: RuleModel, out_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1; null counts as empty."""
    return with_statistics(docs, text_col).withColumn(out_col, model.score()).drop(HELD)
