"""Resample a corpus to match a target token share for each domain.

Only a few documents have domain labels. A classifier assigns every document a posterior over the
domains, and the document's tokens are attributed to each domain in that proportion. Per-document
sampling rates are then fitted so that the expected token counts jointly meet all domain targets.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import Columns, flatten_to_bytes, map_chunks, find_word_bounds
from tripflow.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    build_identity_columns,
    index_range,
    text_bytes,
    with_key,
)
from tripflow.llm.domains import DomainClassifier, train_domain_classifier
from tripflow.scratch import materialize

# Cap the default token budget at this fraction of the maximum the scarcest domain can support.
_HEADROOM = 0.95


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target domain mixture.

    `weights` are relative, and a weight of 0 targets no tokens from that domain. `max_rate` caps
    the expected number of copies of a document; values above 1 allow upsampling. `total_tokens`
    defaults to just under the maximum the scarcest domain supports, capped at the corpus size.
    Fitting stops once no domain changes by more than `tolerance` of the total in one step, or
    after `max_steps`.
    """

    weights: Mapping[str, float]
    max_rate: float = 1.0
    total_tokens: float | None = None
    examples_per_domain: int = 1000
    tolerance: float = 2e-4
    max_steps: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or not any(self.weights.values()):
            raise ValueError("weights must not be negative, and one must be positive")
        if self.max_rate <= 0:
            raise ValueError("max_rate must be positive")


def compute_mixing_rates(
    docs: DataFrame, labels: DataFrame, config: MixConfig
) -> DataFrame:
    """Return `doc_id`, `tokens` (word count), `posteriors`, `rate` and sampled `copies` per row.

    `labels` has `doc_id` and `domain`; null and unconfigured labels are ignored. The weights of
    domains with no labelled documents are redistributed among the others. If no target domain has
    a labelled document, every rate is 1. Infeasible targets are approximated as closely as possible.

    `copies` is the rate stochastically rounded using a hash of the row's id, its text and the seed,
    so duplicate rows and retried tasks get the same result. Null and empty texts have no tokens and
    get the rate implied by their posteriors. Null ids are allowed. Texts are classified in full.
    """
    return _compute_rates(docs, labels, config).drop(*KEY_COLUMNS)


def mix_domains(docs: DataFrame, labels: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs`, unchanged, once per copy sampled by `compute_mixing_rates`."""
    copy_counts = (
        _compute_rates(docs, labels, config)
        .groupBy(KEY_COLUMNS)
        .agg(F.max("copies").alias("copies"))
    )
    rows = with_key(docs).join(
        materialize(copy_counts.filter(F.col("copies") > 0), "drawn"), KEY_COLUMNS
    )
    return rows.select("row", F.explode(index_range(F.col("copies")))).select("row.*")


def fit_rates(
    classified_docs: DataFrame, weights: np.ndarray, config: MixConfig
) -> Column:
    """Fit a sampling rate for each (`tokens`, array `posterior`) row by projected gradient descent.

    Minimises the squared errors between expected and target tokens, each divided by the domain's
    available tokens, with rates constrained to [0, `max_rate`]. Under a token-weighted distance
    between rates, a row's gradient is its posterior times the relative residuals, and a step size
    of 1 is stable. Each step therefore takes one aggregation, and rates are recomputed from the
    residual history instead of being stored.
    """

    def compute_expected_tokens(rate: Column) -> np.ndarray:
        rows = classified_docs.select(
            "posterior", F.explode(F.array(rate * F.col("tokens"))).alias("n")
        )
        totals = (
            F.sum(F.col("n") * F.col("posterior")[k]) for k in range(len(weights))
        )
        return np.array([total or 0.0 for total in rows.agg(*totals).first()])

    available_tokens = np.maximum(compute_expected_tokens(F.lit(1.0)), 1e-9)
    target_shares = weights / weights.sum()
    budget = config.total_tokens
    if budget is None:
        budget = min(
            available_tokens.sum(),
            _HEADROOM * config.max_rate / (target_shares / available_tokens).max(),
        )
    initial_rate = min(budget / available_tokens.sum(), config.max_rate)
    residuals = []
    expected = initial_rate * available_tokens
    for _ in range(config.max_steps):
        # Round so that floating-point summation order does not affect the result.
        residuals.append(
            np.round((budget * target_shares - expected) / available_tokens, 9)
        )
        expected, previous = (
            compute_expected_tokens(
                _replay_gradient_steps(initial_rate, residuals, config.max_rate)
            ),
            expected,
        )
        if np.abs(expected - previous).max() <= config.tolerance * budget:
            break
    return _replay_gradient_steps(initial_rate, residuals, config.max_rate)


def _replay_gradient_steps(
    initial_rate: float, residuals: list[np.ndarray], max_rate: float
) -> Column:
    update_exprs = (
        " + ".join(f"posterior[{k}] * {x}D" for k, x in enumerate(residual))
        for residual in residuals
    )
    return F.aggregate(
        F.array(*map(F.expr, update_exprs)),
        F.lit(float(initial_rate)),
        lambda rate, update: F.least(
            F.greatest(rate + update, F.lit(0.0)), F.lit(float(max_rate))
        ),
    )


def _classify(docs: DataFrame, classifier: DomainClassifier | None) -> DataFrame:
    def classify_chunk(chunk: pa.RecordBatch) -> Columns:
        data, offsets = flatten_to_bytes(chunk["text"])
        token_counts = np.diff(
            np.searchsorted(find_word_bounds(data, offsets)[0], offsets)
        )
        posteriors = (
            list(classifier.posteriors(chunk["text"]))
            if classifier
            else [[]] * len(chunk)
        )
        return [
            *chunk.select(["doc_id", *KEY_COLUMNS]).columns,
            token_counts,
            posteriors,
        ]

    schema = f"doc_id long, {KEY_SCHEMA}, tokens long, posterior array<double>"
    return map_chunks(
        docs.select(*build_identity_columns(), text_bytes()), classify_chunk, schema
    )


def _compute_rates(docs: DataFrame, labels: DataFrame, config: MixConfig) -> DataFrame:
    classifier = train_domain_classifier(
        docs, labels, list(config.weights), config.examples_per_domain
    )
    domains = classifier.domains if classifier else []
    classified_docs = materialize(_classify(docs, classifier), "posteriors")
    weights = np.array([config.weights[domain] for domain in domains], float)
    rate = fit_rates(classified_docs, weights, config) if weights.any() else F.lit(1.0)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(*KEY_COLUMNS, F.lit(config.seed)), 11) / 2.0**53
    )
    return classified_docs.withColumn("rate", rate).select(
        "doc_id",
        *KEY_COLUMNS,
        "tokens",
        F.map_from_arrays(F.lit(domains).cast("array<string>"), "posterior").alias(
            "posteriors"
        ),
        "rate",
        F.floor(F.col("rate") + uniform_draw).cast("int").alias("copies"),
    )
