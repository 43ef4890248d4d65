"""A quality score for texts: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Per class the
training rows are reduced to a count, sums and sums of products, one
aggregation over all of them, from which mean and covariance follow.  The
covariances are shrunk towards the one both classes share, and that towards its
diagonal, so a class with few or very even texts still has an inverse.  A text's score is
the probability of the better class, from the difference of the two Gaussian
log-densities; their Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm.columns import bound
from seqtables.llm.quality_rules import STOP_WORDS, SYMBOLS, WORD
from seqtables.plans.tables import read_table
from seqtables.session import materialize

ACCEPTED = 0.3
# Share of the covariance that both classes have in common, and of that one's diagonal.
SHRINKAGE = 0.1
# Every ratio counts this many words, lines or letters of an average text beside the text's own.
_PRIOR = 40


def _log_ratio(part: Column, whole: Column, usual: float) -> Column:
    return F.log((part + usual * _PRIOR) / (whole + _PRIOR))


def text_features(text: Column) -> Column:
    """A text's statistics as an array of finite doubles; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))

    def features(words: Column) -> Column:
        n = F.size(words)
        lines = F.split(text, "\n")
        return F.array(
            _log_ratio(count(f"[{SYMBOLS}]"), n, 0.01),
            _log_ratio(count("[!?]{2}"), n, 0.01),
            _log_ratio(count(r"\p{Lu}{2}"), n, 0.01),
            _log_ratio(F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))), n, 0.2),
            _log_ratio(n - F.size(F.array_distinct(words)), n, 0.2),
            _log_ratio(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines), 0.05),
            _log_ratio(F.length(text), n, 6.0),
        )

    return bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), features)


class Discriminant(NamedTuple):
    """Per class (0, 1): log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offsets: list[float]
    means: list[list[float]]
    factors: list[list[list[float]]]

    def score(self, x: Column) -> Column:
        """Probability of class 1 for a feature array."""

        def log_density(k: int) -> Column:
            centred = [F.get(x, i) - m for i, m in enumerate(self.means[k])]
            rows = [sum((centred[j] * row[j] for j in range(1, i + 1)), centred[0] * row[0])
                    for i, row in enumerate(self.factors[k])]
            return self.offsets[k] - sum((r * r for r in rows[1:]), rows[0] * rows[0]) / 2

        # Beyond 500 the exponential would overflow; the score is 0 or 1 there anyway.
        gap = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), log_density(0) - log_density(1)))
        return 1 / (1 + F.exp(gap))


def fit(rows: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | float:
    """Fit on ``rows(features, label)`` with labels 0 and 1; rows with a null label are left out.

    Returns the share of label 1 (0.5 without rows) if only one label occurs,
    as there is nothing to tell apart then.
    """
    size = rows.select(F.size("features")).first()
    d = size[0] if size else 0
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = lambda i: F.get("features", F.lit(i))
    found = {
        r["label"]: r
        for r in rows.where(F.col("label").isin(0, 1)).groupBy("label").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(x(i)) for i in range(d)]).alias("sums"),
            F.array(*[F.sum(x(i) * x(j)) for i, j in pairs]).alias("products"),
        ).collect()
    }
    if len(found) < 2:
        return float(next(iter(found), 0.5))
    counts = np.array([found[k]["n"] for k in (0, 1)], float)
    means = [np.array(found[k]["sums"]) / found[k]["n"] for k in (0, 1)]
    own = []
    for k in (0, 1):
        second = np.zeros((d, d))
        for (i, j), value in zip(pairs, found[k]["products"]):
            second[i, j] = second[j, i] = value / counts[k]
        own.append(second - np.outer(means[k], means[k]))
    shared = (own[0] * counts[0] + own[1] * counts[1]) / counts.sum()
    shared = (1 - shrinkage) * shared + shrinkage * np.diag(np.diag(shared)) + 1e-6 * np.eye(d)
    factors = [np.linalg.cholesky((1 - shrinkage) * c + shrinkage * shared) for c in own]
    return Discriminant(
        [math.log(n / counts.sum()) - float(np.log(np.diag(f)).sum()) for n, f in zip(counts, factors)],
        [m.tolist() for m in means],
        [np.linalg.inv(f).tolist() for f in factors],
    )


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """``docs`` (without its text) plus ``score``, learnt from the labelled rows where ``training`` holds.

    ``labels`` holds ``doc_id, quality``.  Texts are read once, and their
    features alone are kept and joined to the labels.  Null and empty texts are
    scored like any other; a column ``score`` of ``docs`` is replaced.
    """
    others = [c for c in docs.columns if c != text_col]
    features = materialize(docs.select(*others, text_features(F.col(text_col)).alias("text_features")))
    known = features.where(training).select("doc_id", F.col("text_features").alias("features")).join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id"
    )
    model = fit(known)
    score = F.lit(model) if isinstance(model, float) else model.score(F.col("text_features"))
    return features.withColumn("score", score).drop("text_features")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score and class, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, labels, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
