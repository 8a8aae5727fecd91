"""Score document quality with hierarchical empirical Bayes.

A classifier provides the evidence from the text, and the document's site provides the prior. The
quality rate of each path is shrunk toward its host's rate, which is in turn shrunk toward the
corpus rate. The shrinkage strength is estimated from the between-site variance in the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    try_parse_url,
    xxhash64,
)

from tabloom.llm.logistic import fit_logistic, sigmoid
from tabloom.llm.quality_signals import SIGNALS, compute_text_signals
from tabloom.llm.rows import (
    ROW_KEY,
    select_keyed_text,
    sample_labelled_docs,
    row_struct,
)
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import columns_by_name, map_texts
from tabloom.operators.lookup import broadcast_if_small, join_lookup

MAX_TRAINING_ROWS = 20_000
_KNOT_QUANTILES = np.linspace(0.02, 0.98, 7)
_RIDGE = 0.3
# Bounds on the weight of the parent rate, as an equivalent number of the site's documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1e6)


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model that is piecewise linear in each signal and constant beyond its knots."""

    knots: list[np.ndarray]
    weights: np.ndarray
    intercept: float
    training_log_odds: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of high quality under the class prior of the training sample."""
        return (
            _piecewise_linear_basis(compute_text_signals(texts), self.knots)
            @ self.weights
            + self.intercept
        )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityClassifier:
    """Fit a classifier for ``labels.quality`` on at most ``max_training_rows`` labelled documents.

    With no labels, the classifier scores every text 0.5.
    """

    def extract_signals(batch: pa.RecordBatch) -> dict:
        return columns_by_name(batch) | dict(
            zip(SIGNALS, compute_text_signals(batch["text"]).T, strict=True)
        )

    sample = sample_labelled_docs(docs, labels, "quality", max_training_rows)
    schema = ", ".join(f"{name} double" for name in ("label", *SIGNALS))
    rows = np.column_stack(
        [c.to_numpy() for c in map_texts(sample, extract_signals, schema).toArrow()]
    )
    rows = rows[np.lexsort(rows.T)]
    targets, signals = rows[:, 0], rows[:, 1:]

    # Compute knots per class so that the minority class gets the same resolution.
    signals_by_class = [signals[targets == label] for label in np.unique(targets)]
    quantiles = [
        np.quantile(values, _KNOT_QUANTILES, axis=0) for values in signals_by_class
    ]
    knots = [
        np.unique(candidates)
        for candidates in np.reshape(quantiles, (-1, len(SIGNALS))).T
    ]
    weights, intercept = fit_logistic(
        _piecewise_linear_basis(signals, knots), targets, _RIDGE
    )
    log_odds = math.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5))
    return QualityClassifier(knots, weights, intercept, log_odds)


def _piecewise_linear_basis(signals: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Encode each signal as its relative position in each knot interval, clipped to [0, 1]."""
    basis = [
        (values[:, None] - signal_knots[:-1]) / np.diff(signal_knots)
        for values, signal_knots in zip(signals.T, knots, strict=True)
    ]
    return np.hstack(basis).clip(0, 1)


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercase host and first path directory. Each is null if missing."""
    host = lower(try_parse_url(url, lit("HOST")))
    directory = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]+)/", 1)
    return host, nullif(directory, lit(""))


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the posterior ``score`` and a ``kept`` flag for each input row.

    The output also includes the score's components: the classifier's ``text_score``, and
    ``host_rate`` and ``path_rate``, the posterior rates of high-quality documents for the row's
    ``host`` and ``path``. These are leave-one-out estimates that exclude the row being scored.

    Text is never truncated. Null, empty or blank text scores 0. A null host or path is treated as
    a regular site. The threshold is inclusive. Duplicate rows and null ids are scored normally,
    other columns are ignored, and empty input produces empty output.
    """
    return _score_and_flag(docs, classifier, host, path, threshold).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``kept``, with all columns unchanged."""
    site_key = xxhash64("host", col("host").isNull(), "path").alias("site")
    scores = _score_and_flag(docs, classifier, host, path, threshold)
    rejected = materialise(
        scores.filter(~col("kept")).select(*ROW_KEY, site_key).distinct()
    )
    keyed_docs = select_keyed_text(
        docs, row_struct(docs), *_site_columns(host, path)
    ).select("row", *ROW_KEY, site_key)
    return keyed_docs.join(
        broadcast_if_small(rejected), [*ROW_KEY, "site"], "left_anti"
    ).select("row.*")


def _site_columns(host: Column, path: Column) -> list[Column]:
    return [host.cast("string").alias("host"), path.cast("string").alias("path")]


def _score_and_flag(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> dict:
        is_blank = batch["is_blank"].to_numpy(zero_copy_only=False)
        log_odds = np.where(is_blank, -np.inf, classifier.log_odds(batch["text"]))
        evidence = log_odds - classifier.training_log_odds
        return columns_by_name(batch) | {
            "text_score": sigmoid(log_odds),
            "evidence": evidence,
        }

    texts = select_keyed_text(docs, *_site_columns(host, path)).withColumn(
        "is_blank", ~col("text").rlike(r"\S")
    )
    schema = (
        "doc_id long, rank long, tie long, host string, path string, is_blank boolean,"
        " text_score double, evidence double"
    )
    docs_with_rates = _with_site_rates(
        materialise(map_texts(texts, score_batch, schema))
    )
    prior_odds = col("path_rate") / greatest(1 - col("path_rate"), lit(1e-12))
    score = 1 - 1 / (1 + exp("evidence") * prior_odds)
    return docs_with_rates.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        *("text_score", "host", "host_rate", "path", "path_rate", *ROW_KEY),
    )


def _with_site_rates(scored_docs: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate``. Blank texts do not contribute to the estimates."""
    doc_weight = (~col("is_blank")).cast("int")
    text_score = col("text_score")
    path_stats = materialise(
        scored_docs.groupBy("host", "path").agg(
            count("*").alias("rows"),
            F.sum(doc_weight).alias("path_n"),
            F.sum(text_score).alias("path_sum"),
            F.sum(text_score * text_score).alias("path_squares"),
        )
    )
    sum_exprs = [
        F.sum(f"path_{name}").alias(f"host_{name}") for name in ("n", "sum", "squares")
    ]
    host_stats = path_stats.groupBy("host").agg(count("*").alias("paths"), *sum_exprs)
    site_stats = join_lookup(path_stats, host_stats, ["host"], weight="paths")

    n, score_sum, _ = path_stats.agg(*sum_exprs).first()
    corpus_rate = lit(((score_sum or 0) + 0.5) / ((n or 0) + 1))
    host_strength = _estimate_prior_strength(host_stats, "host", corpus_rate)
    path_strength = _estimate_prior_strength(
        site_stats, "path", _posterior_mean("host", corpus_rate, host_strength)
    )

    host_rate = _posterior_mean(
        "host", corpus_rate, host_strength, doc_weight, text_score
    )
    path_rate = _posterior_mean(
        "path", host_rate, path_strength, doc_weight, text_score
    )
    joined = join_lookup(scored_docs, site_stats, ["host", "path"], weight="rows")
    return joined.withColumns({"host_rate": host_rate, "path_rate": path_rate})


def _posterior_mean(
    level: str,
    prior_mean: Column,
    prior_strength: float,
    excluded_n: Column | int = 0,
    excluded_score: Column | int = 0,
) -> Column:
    """Return the mean of a site's beta posterior, optionally leaving one document out."""
    score_sum = col(f"{level}_sum") - excluded_score
    n = col(f"{level}_n") - excluded_n
    return (score_sum + prior_strength * prior_mean) / (n + prior_strength)


def _estimate_prior_strength(
    site_stats: DataFrame, level: str, prior_mean: Column
) -> float:
    """Estimate the strength of the beta prior by the method of moments.

    Higher within-site correlation gives a weaker prior.
    """
    n, score_sum, sum_squares = (
        col(f"{level}_{name}") for name in ("n", "sum", "squares")
    )
    squared_deviations = (
        sum_squares - 2 * prior_mean * score_sum + n * prior_mean * prior_mean
    )
    cross_products = (score_sum - n * prior_mean) ** 2 - squared_deviations
    moments = F.sum(cross_products / n), F.sum((n - 1) * prior_mean * (1 - prior_mean))
    covariance, variance = site_stats.filter(n > 1).agg(*moments).first()
    if not covariance or covariance <= 0:
        return _PRIOR_STRENGTH_RANGE[1]
    return float(np.clip(variance / covariance - 1, *_PRIOR_STRENGTH_RANGE))
