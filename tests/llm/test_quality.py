"""Tests for text statistics against hand-computed values, and robust fitting with injected outliers."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.quality import BASE_STATISTICS, drop_low_quality, evaluate_quality
from tripflow.llm.robust import chi_square_quantile, fit_mcd
from tripflow.scratch import materialize


def test_base_statistics_and_thresholds(spark):
    eight_words = "a b c d e f g h"
    expected_by_text = {
        None: (0, 0, 0, 0, 0, True),
        "é🙂 #a<b>\n \n \nx\nx\nx\r\nx ": (6, 11, 3, 1, 0, True),
        "la " * 9: (9, 18, 0, 0, 9, True),
        "la " * 8: (8, 16, 0, 0, 0, True),
        " ".join("abcdefghijklmnopqrs"): (19, 19, 0, 0, 0, True),
        " ".join("abcdefghijklmnopqrst"): (20, 20, 0, 0, 0, False),
        " ".join([eight_words, "i", *map(str, range(10, 52)), eight_words, "i"]): (
            60,
            102,
            0,
            0,
            18,
            False,
        ),
        " ".join([eight_words, "i", *map(str, range(10, 51)), eight_words, "i"]): (
            59,
            100,
            0,
            0,
            18,
            True,
        ),
    }
    result = evaluate_quality(make_documents_df(spark, enumerate(expected_by_text)))
    actual = collect_sorted_rows(result, "doc_id", *BASE_STATISTICS, "base_failed")
    assert [row[1:] for row in actual] == list(expected_by_text.values())


def test_mcd_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 9]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    points_by_cohort = {
        "pure": inliers,
        "mixed": np.vstack([inliers, rng.normal(-9, 4, (2000, 3))]),
    }
    table = pa.Table.from_pylist(
        [
            {"cohort": cohort, "point": point}
            for cohort, points in points_by_cohort.items()
            for point in points.tolist()
        ]
    )
    models_df = fit_mcd(
        materialize(spark.createDataFrame(table)), [0.01] * 3, materialize
    )
    models = {model.cohort: model for model in models_df.collect()}
    scatter = np.linalg.inv(np.reshape(models["pure"].precision, (3, 3)))
    assert np.allclose([model.center for model in models.values()], [1, 2, 3], atol=0.2)
    assert np.allclose(scatter, covariance, rtol=0.25, atol=0.3)
    assert models["pure"].log_determinant == pytest.approx(
        np.linalg.slogdet(scatter)[1]
    )
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.32, rel=0.02)


def test_outlier_filtering_depends_on_source(spark):
    # The corrupted texts are synthetic test data.
    def generate_table_text(seed):
        return generate_text(seed).replace(" ", " | ")

    clean_rows = [
        (doc_id, generate_text(doc_id, 30 + 5 * doc_id)) for doc_id in range(90)
    ]
    clean_rows += [
        (doc_id, generate_table_text(doc_id), "en", "tables")
        for doc_id in range(100, 155)
    ]
    clean_rows += [
        (160, generate_text(160), "en", "tiny"),
        (161, generate_text(161, lang="fr"), "fr", "tiny"),
    ]
    low_quality_rows = [
        (200, generate_table_text(200)),
        (201, generate_text(201).upper().replace(" ", "!! ")),
        (202, generate_text(202).replace(" ", "$$$ "), "en", "tiny"),
        (203, generate_text(203), "en", "tables"),
        (204, "".join(f"{word} " * 5 for word in generate_text(204).split())),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + low_quality_rows + make_edge_case_rows())
    )
    filtered_df = materialize(drop_low_quality(docs))
    assert filtered_df.columns == docs.columns and filtered_df.exceptAll(docs).isEmpty()
    expected_ids = [None, -6, -6, -5, -5, *(row[0] for row in clean_rows), 2**62]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
    ] == expected_ids
