"""Filter low-quality documents without Python UDFs.

Combines two fixed rules with outlier detection per language and source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.documents import (
    KEY_COLUMNS,
    WHITE_SPACE,
    WORD_PATTERN,
    build_identity_columns,
    index_range,
    let,
    text_or_empty,
    exclude_by_key,
    split_words,
)
from tripflow.llm.robust import chi_square_quantile, fit_mcd, with_mahalanobis_distance
from tripflow.scratch import Materializer, materialize, workspace

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_REPEAT_WINDOW = 8

# Feature expressions, each with a minimum scale that applies even if a cohort has zero variance.
# Square roots and logs stabilise the variance of proportions and ratios. Document length is omitted
# because it does not indicate low quality.
_FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_non_letters / word_chars)": 0.12,
    "sqrt(n_dup_lines / n_lines)": 0.25,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_stutters / n_words)": 0.12,
    "log1p(n_distinct_words) / log1p(n_words)": 0.06,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `confidence` is the fraction of a normally distributed cohort to keep."""

    min_words: int = 20
    max_repeat_percent: int = 30
    confidence: float = 0.999
    min_cohort: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `BASE_STATISTICS`, `base_failed`, `kept` and the squared `distance` per row.

    `docs` must also have `lang` and `source`. A text fails the base rules if it has too few words
    (including null and empty texts) or too many words in repeated 8-grams. All remaining rows,
    including duplicates, are used to fit a robust model per language and source, and are kept
    unless their Mahalanobis distance marks them as outliers. A source with fewer than `min_cohort`
    such rows falls back to its language's model, and a language below that size falls back to the
    corpus-wide model. A null language or source is treated as its own value. `distance` is null for
    rows that fail the base rules.
    """
    return _apply_quality_rules(docs, rules).drop(*KEY_COLUMNS)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop rows rejected by `evaluate_quality`, along with any rows that have the same id and text."""
    return exclude_by_key(
        docs, _apply_quality_rules(docs, rules).filter(~F.col("kept"))
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, computed per row in O(n log n)."""

    def count_characters(character_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, character_class, ""))

    def build_statistics(words: Column, lines: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, index: word == F.get(words, index - 1)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_characters("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_stutters": F.size(consecutive_repeats),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_characters(r"\p{Lu}"),
            "n_non_letters": count_characters(rf"[^\p{{L}}\p{{M}}{WHITE_SPACE}]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(
            non_blank_lines, lambda lines: build_statistics(words, lines)
        ),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. N-grams are compared by 64-bit hash."""

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous_hash, next_hash = (
                F.get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == previous_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        starts = let(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    hashes = F.transform(
        index_range(F.size(words) - _REPEAT_WINDOW + 1),
        lambda start: F.xxhash64(F.slice(words, start + 1, _REPEAT_WINDOW)),
    )
    return let(hashes, count_from_hashes)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    # Cohort keys from most to least specific. JSON encoding keeps nulls distinct from any string.
    cohorts = F.array(
        F.to_json(F.struct("lang", "source")), F.to_json(F.array("lang")), F.lit("")
    )
    fails_base_rules = (F.col("n_words") < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    with workspace(docs.sparkSession, "quality") as store:
        doc_stats = store(
            docs.select(
                *build_identity_columns(),
                cohorts.alias("cohorts"),
                F.inline(F.array(compute_text_statistics(text_or_empty()))),
            ).withColumns(
                {
                    "base_failed": fails_base_rules,
                    "point": F.when(
                        ~fails_base_rules, F.array(*map(F.expr, _FEATURES))
                    ),
                }
            )
        )
        models = _fit_models_by_source(
            doc_stats.filter(~F.col("base_failed")), rules.min_cohort, store
        )
        scored_docs = with_mahalanobis_distance(
            doc_stats.withColumn("cohort", F.col("cohorts")[0]), models, len(_FEATURES)
        )
        is_inlier = F.col("distance") <= chi_square_quantile(
            rules.confidence, len(_FEATURES)
        )
        passes_quality = (~F.col("base_failed") & is_inlier).alias("kept")
        return materialize(
            scored_docs.select(
                "doc_id",
                *KEY_COLUMNS,
                *BASE_STATISTICS,
                "base_failed",
                passes_quality,
                "distance",
            ),
            "quality",
        )


def _fit_models_by_source(
    points: DataFrame, min_cohort_size: int, store: Materializer
) -> DataFrame:
    """Fit a model for each language and source on its most specific cohort with enough rows."""
    source_counts = points.groupBy("cohorts").count()
    memberships = store(
        source_counts.select(
            F.col("cohorts")[0].alias("own"),
            "count",
            F.posexplode("cohorts").alias("level", "cohort"),
        )
    )
    cohort_sizes = memberships.groupBy("cohort").agg(F.sum("count").alias("size"))
    eligible_cohorts = store(
        cohort_sizes.filter(
            (F.col("size") >= min_cohort_size) | (F.col("cohort") == "")
        )
    )
    selected_cohorts = store(
        memberships.join(eligible_cohorts, "cohort")
        .groupBy("own", "count")
        .agg(F.min_by("cohort", "level").alias("cohort"))
    )
    training_points = points.select("point", F.explode("cohorts").alias("cohort"))
    training_points = store(
        training_points.join(selected_cohorts, "cohort", "left_semi")
    )
    models = fit_mcd(training_points, list(_FEATURES.values()), store)
    return selected_cohorts.join(models, "cohort").select(
        F.col("own").alias("cohort"),
        F.col("count").alias("size"),
        "center",
        "precision",
    )
