"""Toxicity scoring on deobfuscated text.

The model is a logistic regression whose features are words and word prefixes with a much higher
density in toxic examples than in clean ones. Using density distinguishes abuse from a single
mention of a word in a long text.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import Columns, map_chunks, get_parent_indices
from tripflow.llm.deobfuscation import Restorer, train_restorer
from tripflow.llm.documents import text_bytes
from tripflow.llm.linear import run_gradient_descent, sigmoid
from tripflow.scratch import Materializer, workspace

# Length bounds for a feature (cue), which is a prefix of a word plus its trailing space.
_SHORTEST_CUE, _LONGEST_CUE = 3, 16
# Critical value for twice the log-likelihood ratio at the 5% significance level.
_CHI_SQUARE_THRESHOLD = 3.84
# Caps the number of integers broadcast, regardless of the feature count. Does not affect scores.
_CUE_BUCKETS = 2**20
_L1_PENALTY = 0.1
_L2_PENALTY = 0.5
_ITERATIONS = 500


def strengths(counts: Counter, text: str) -> np.ndarray:
    """Return log-scaled feature densities, smoothed because short texts give little evidence."""
    word_count = text.count(" ") + 1
    return np.log1p(np.fromiter(counts.values(), float) * 200 / (word_count + 100))


@dataclass(frozen=True)
class FeatureMatcher:
    beginnings: Sequence[str]

    def find(self, text: str) -> tuple[list[int], np.ndarray]:
        """Return the indices and strengths of the features in a deobfuscated text."""
        matches = self._automaton.iter(f" {text} ") if self.beginnings else ()
        counts = Counter(index for _, index in matches)
        return list(counts), strengths(counts, text)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for index, prefix in enumerate(self.beginnings):
            automaton.add_word(f" {prefix}", index)
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    cues: FeatureMatcher
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        indices, values = self.cues.find(text)
        return float(sigmoid(self.bias + self.weights[indices] @ values))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, based only on its full text.

    The language model is trained on all of `docs`. The classifier is trained on at most
    `max_examples` of `labels` (`doc_id`, `toxic` 0 or 1), sampled by a hash of the id. Null labels
    and ids are excluded from that sample, and an id with conflicting labels counts as toxic. Null
    and empty texts get the score of a text with no features, which is near 0 if there are no toxic
    examples. Duplicate rows and rows with null ids are all scored.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    restorer = sc.broadcast(train_restorer(docs))
    model = sc.broadcast(_train(texts, labels, restorer, max_examples))

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            [*map(model.value.score, _restore_texts(batch, restorer.value))],
        ]

    return map_chunks(texts, score_batch, "doc_id long, score double")


def _restore_texts(batch: pa.RecordBatch, restorer: Restorer) -> list[str]:
    return [
        restorer.restore(text.decode(errors="replace"))
        for text in batch["text"].to_pylist()
    ]


def _train(
    texts: DataFrame, labels: DataFrame, restorer: Broadcast, max_examples: int
) -> ToxicityModel:
    def restore_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], batch["toxic"], _restore_texts(batch, restorer.value)]

    def vectorize_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            batch["toxic"],
            *zip(*map(matcher.find, batch["text"].to_pylist())),
        ]

    sample = (
        labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with workspace(texts.sparkSession, "toxicity") as store:
        labelled = texts.join(F.broadcast(sample), "doc_id")
        examples = store(
            map_chunks(
                labelled, restore_batch, "doc_id long, toxic boolean, text string"
            )
        )
        log_ratios = _select_significant_features(
            store(_aggregate_feature_totals(examples, store))
        )
        matcher = FeatureMatcher(list(log_ratios))
        schema = "doc_id long, toxic boolean, cues array<int>, strengths array<float>"
        # Keep one text per id so that `max_examples` holds even when many rows share an id.
        vectors = (
            map_chunks(examples, vectorize_batch, schema)
            .groupBy("doc_id", "toxic")
            .agg(F.max(F.struct("cues", "strengths")).alias("found"))
            .select("doc_id", "toxic", "found.*")
            .toArrow()
        )
    weights, bias = _fit_logistic(
        vectors.sort_by("doc_id"), np.array([*log_ratios.values()])
    )
    return ToxicityModel(
        FeatureMatcher([*compress(log_ratios, weights)]), weights[weights > 0], bias
    )


def _extract_features(examples: pa.RecordBatch) -> Columns:
    features, values = [], []
    for text in examples["text"].to_pylist():
        counts: Counter[str] = Counter()
        for word, count in Counter(text.split()).items():
            word = f"{word} "[:_LONGEST_CUE]
            for length in range(_SHORTEST_CUE, len(word) + 1):
                counts[word[:length]] += count
        features += counts
        values.append(strengths(counts, text))
    toxic = np.repeat(examples["toxic"].to_pylist(), [*map(len, values)])
    return [features, toxic, np.concatenate(values)]


def _aggregate_feature_totals(examples: DataFrame, store: Materializer) -> DataFrame:
    """Sum each feature's strength per class (`in_toxic`, `in_clean`), in exact thousandths.

    Only features that occur in multiple toxic examples are candidates for selection; for the rest,
    only the combined total is needed. Features that share no hash bucket with a candidate are
    therefore pooled under a null `cue` before the shuffle. All other totals are complete.
    """
    strength = F.rint(1000 * F.col("strength"))
    toxic = F.col("toxic").cast("int")
    metrics = dict(
        toxic_examples=toxic, in_toxic=strength * toxic, in_clean=strength * (1 - toxic)
    )

    def explode_features(texts: DataFrame) -> DataFrame:
        features = map_chunks(
            texts, _extract_features, "cue string, toxic boolean, strength double"
        )
        return features.withColumns(metrics).select("cue", *metrics)

    def sum_by_feature(features: DataFrame) -> DataFrame:
        return features.groupBy("cue").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    toxic_totals = store(
        sum_by_feature(explode_features(examples.filter(F.col("toxic"))))
    )
    combined = toxic_totals.unionByName(
        explode_features(examples.filter(~F.col("toxic")))
    )
    bucket = F.pmod(F.hash("cue"), F.lit(_CUE_BUCKETS))
    candidate_buckets = (
        toxic_totals.filter(_is_candidate()).select(bucket.alias("wanted")).distinct()
    )
    joined = combined.join(
        F.broadcast(candidate_buckets), bucket == F.col("wanted"), "left"
    )
    return sum_by_feature(
        joined.withColumn("cue", F.when(F.col("wanted").isNotNull(), F.col("cue")))
    )


def _is_candidate() -> Column:
    return F.col("cue").isNotNull() & (F.col("toxic_examples") > 1)


def _select_significant_features(totals: DataFrame) -> Mapping[str, float]:
    """Return the log odds ratio of every feature significantly associated with toxic examples.

    The training sample bounds the feature count, and the elastic net makes the final selection.
    """
    prior = totals.agg(
        F.sum("in_toxic") / F.sum(F.col("in_toxic") + F.col("in_clean"))
    ).first()[0]
    if not prior or prior == 1:
        return {}
    toxic = F.col("in_toxic") / 1000
    clean = F.col("in_clean") / 1000
    log_likelihood_ratio = sum(
        F.coalesce(
            observed * F.log(observed / (class_prior * (toxic + clean))), F.lit(0.0)
        )
        for observed, class_prior in ((toxic, prior), (clean, 1 - prior))
    )
    log_odds_ratio = F.log((toxic / prior + 1) / (clean / (1 - prior) + 1))
    candidates = totals.filter(_is_candidate() & (log_odds_ratio > 0))
    significant = candidates.filter(2 * log_likelihood_ratio >= _CHI_SQUARE_THRESHOLD)
    return dict(sorted(significant.select("cue", log_odds_ratio).collect()))


def _fit_logistic(examples: pa.Table, scales: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias. A larger scale means a weaker elastic-net penalty."""
    # Add one clean example with no features so that an empty sample yields low scores.
    toxic = np.append(examples["toxic"].to_numpy(), False)
    indices, raw_values = (
        examples[name].combine_chunks() for name in ("cues", "strengths")
    )
    rows = np.append(get_parent_indices(indices), np.arange(len(toxic)))
    columns = np.append(indices.flatten().to_numpy(), np.full(len(toxic), len(scales)))
    is_feature = np.arange(len(scales) + 1) < len(scales)
    scales = np.append(scales, 1.0)
    values = (
        np.append(raw_values.flatten().to_numpy(), np.ones(len(toxic)))
        * scales[columns]
    )
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + _L2_PENALTY
    )

    def update_weights(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(np.bincount(rows, values * weights[columns])) - toxic
        penalty = is_feature * (_L1_PENALTY + _L2_PENALTY * weights)
        gradient = np.bincount(columns, values * errors[rows]) + penalty
        return np.maximum(
            weights - gradient / curvature, np.where(is_feature, 0, -np.inf)
        )

    weights = (
        run_gradient_descent(update_weights, np.zeros(len(scales)), _ITERATIONS)
        * scales
    )
    return weights[:-1], float(weights[-1])
