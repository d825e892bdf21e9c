"""Tests for classifying unlabelled documents and fitting sampling rates to domain targets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.mixing import MixConfig, fit_rates, mix_domains, compute_mixing_rates
from tripflow.scratch import materialize

LANGUAGES = ["en"] * 7 + ["de"] * 2 + ["fr"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_text(n, 20 + n % 90, lang), lang)
        for n, lang in enumerate(LANGUAGES * 300)
    ]
    return materialize(with_conflicting_columns(make_documents_df(spark, rows)))


def make_labels_df(docs):
    return docs.where(F.col("doc_id") % 7 == 0).select(
        "doc_id", F.col("lang").alias("domain")
    )


@pytest.mark.parametrize("max_rate", [1.0, 8.0])
def test_sample_matches_target_token_shares_by_true_language(docs, max_rate):
    config = MixConfig(
        {"en": 2, "de": 1, "fr": 1, "never labelled": 5},
        max_rate,
        examples_per_domain=30,
    )
    mixed_df = mix_domains(docs, make_labels_df(docs), config)
    result = mixed_df.toArrow().to_pandas()
    tokens_by_lang = result.text.str.split().str.len().groupby(result.lang).sum()
    target_shares = {"en": 0.5, "de": 0.25, "fr": 0.25}
    assert dict(tokens_by_lang / tokens_by_lang.sum()) == pytest.approx(
        target_shares, abs=0.03
    )
    assert mixed_df.columns == docs.columns and result.doc_id.is_unique == (
        max_rate == 1
    )


def test_fits_rates_jointly_for_overlapping_domains(spark):
    rng = np.random.default_rng(0)
    posterior = rng.dirichlet([0.8, 0.3, 0.2], 2000)
    tokens = rng.integers(0, 500, 2000)
    memberships_df = spark.createDataFrame(
        pa.table({"tokens": tokens, "posterior": posterior.tolist()})
    )
    memberships_df = materialize(memberships_df)
    target_tokens = np.array([0.3, 0.4, 0.3]) * 200_000
    config = MixConfig({"any": 1}, max_rate=2.0, total_tokens=200_000)
    result = (
        memberships_df.withColumn(
            "rate", fit_rates(memberships_df, target_tokens, config)
        )
        .toArrow()
        .to_pandas()
    )
    actual_tokens = (result.rate * result.tokens).to_numpy() @ np.stack(
        result.posterior
    )
    assert actual_tokens == pytest.approx(target_tokens, rel=0.005)
    assert result.rate.between(0, 2).all()


def test_edge_case_rows_get_valid_rates_and_duplicates_get_equal_rates(spark):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, lang="de"), "de") for n in range(10)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    labels = docs.select("doc_id", F.col("lang").alias("domain"))
    result = compute_mixing_rates(docs, labels, MixConfig({"en": 1, "de": 1})).collect()
    assert len(result) == len(rows)
    assert all(0 <= row.rate <= 1 and row.copies in (0, 1) for row in result)
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in result)
    assert {row.tokens for row in result if row.doc_id in (-1, -2, -3)} == {0}
    assert len({(row.rate, row.copies) for row in result if row.doc_id == -5}) == 1


def test_keeps_all_rows_when_labels_are_empty(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert collect_sorted_rows(
        mix_domains(docs, make_labels_df(docs).limit(0), MixConfig({"en": 1}))
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize("weights", [{}, {"en": 0}, {"en": 2, "de": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
