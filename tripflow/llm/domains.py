"""A text classifier that predicts probabilities over a small set of domains."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import Columns, map_chunks
from tripflow.llm.documents import text_bytes
from tripflow.llm.linear import run_gradient_descent, softmax
from tripflow.scratch import workspace

_FEATURE_BITS = 10
_ITERATIONS = 400
_L2_PENALTY = 1e-5


def extract_trigram_features(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of its hashed byte trigram frequencies."""
    features = np.zeros((len(texts), 2**_FEATURE_BITS), np.float32)
    for row, text in enumerate(texts.to_pylist()):
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        features[row] = np.bincount(buckets, minlength=features.shape[1]) / max(
            len(buckets), 1
        )
    return np.sqrt(features)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the features from `extract_trigram_features`."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per text and one column per domain. Rows sum to 1."""
        # Round because the last digits of a matrix product depend on the other rows in the batch.
        scores = (extract_trigram_features(texts).astype(float) @ self.weights).round(6)
        return softmax(scores + self.bias)


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    examples_per_domain: int = 1000,
) -> DomainClassifier | None:
    """Train a classifier for the `domains` that have labeled examples in `docs`.

    `labels` must have `doc_id` and `domain` columns. Up to `examples_per_domain` documents are
    sampled per domain by ID hash. Labels outside `domains` are ignored. Returns None if there are
    no training examples.
    """

    def featurize(chunk: pa.RecordBatch) -> Columns:
        return [
            chunk["doc_id"],
            chunk["domain"],
            list(extract_trigram_features(chunk["text"])),
        ]

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    with workspace(docs.sparkSession, "domains") as materialize:
        matched_labels = labels.select("doc_id", "domain").join(
            texts, "doc_id", "left_semi"
        )
        sorted_labels = materialize(matched_labels.distinct()).orderBy(
            F.xxhash64("doc_id")
        )
        samples = (
            sorted_labels.filter(F.col("domain") == d).limit(examples_per_domain)
            for d in domains
        )
        featurized = map_chunks(
            texts.join(
                F.broadcast(reduce(lambda acc, df: acc.union(df), samples)), "doc_id"
            ),
            featurize,
            "doc_id long, domain string, features array<float>",
        )
        # Deduplicate by ID so the per-domain limit holds even when many rows share an ID.
        examples = featurized.groupBy("domain", "doc_id").agg(
            F.min("features").alias("features")
        )
        table = examples.toArrow().sort_by(
            [("domain", "ascending"), ("doc_id", "ascending")]
        )
    if not len(table):
        return None
    class_names, class_ids = np.unique(table["domain"].to_pylist(), return_inverse=True)
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return DomainClassifier(class_names.tolist(), *_fit_softmax(features, class_ids))


def _fit_softmax(
    features: np.ndarray, class_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mean = features.mean(axis=0)
    targets = np.eye(class_ids.max() + 1, dtype=np.float32)[class_ids]
    inputs = np.column_stack([features - mean, np.ones(len(features), np.float32)])

    def update_weights(weights: np.ndarray) -> np.ndarray:
        # Centered unit vectors bound the curvature by 1/2, so a learning rate just under 2 is safe.
        errors = softmax(inputs @ weights) - targets
        return weights - 1.9 * (inputs.T @ errors / len(inputs) + _L2_PENALTY * weights)

    weights = run_gradient_descent(
        update_weights,
        np.zeros((inputs.shape[1], targets.shape[1]), np.float32),
        _ITERATIONS,
    )
    return weights[:-1], weights[-1] - mean @ weights[:-1]
