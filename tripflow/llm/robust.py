"""Minimum covariance determinant (MCD) estimation per cohort, using only DataFrame functions.

MCD estimates the mean and covariance from the most concentrated subset of a cohort's points, so
outliers cannot mask themselves by inflating the covariance. It is fitted with concentration steps
(Rousseeuw and Van Driessen, 1999): select the points closest to the current estimate, refit, and
repeat while the determinant decreases. Each step is one aggregation over all points. Matrices are
stored as row-major arrays.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.documents import index_range
from tripflow.operators.lookup import join_lookup
from tripflow.operators.percentiles import exact_percentiles
from tripflow.scratch import Materializer

_MAX_BROADCAST_COHORTS = 20_000
_BINS_PER_FLOOR = 4
_BINS_PER_LOG_UNIT = 32
_LOG_DETERMINANT_TOLERANCE = 0.02


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5).cdf((value / dof) ** (1 / 3))


def fit_mcd(
    points: DataFrame,
    std_floors: Sequence[float],
    store: Materializer,
    support_fraction: float = 0.6,
    max_steps: int = 20,
) -> DataFrame:
    """Fit an MCD model to the `point` arrays of each `cohort`.

    Returns each cohort's `size`, `center`, `precision` and `log_determinant`. `support_fraction` is
    the fraction of points used for the estimate. `std_floors` must be positive; their squares are
    added to the variances to keep the matrix invertible when most points are identical. Fitting
    starts from the medians and runs for at most `max_steps` iterations.
    """
    dims = range(len(std_floors))
    initial = _estimate_medians(points, std_floors)
    scatter = F.lit([std_floors[i] ** 2 * (i == j) for i in dims for j in dims])
    models = store(
        _invert_scatter(initial.withColumn("scatter", scatter), len(std_floors))
    )
    for step in range(max_steps):
        previous = models.select("cohort", F.col("log_determinant").alias("before"))
        models = store(
            _run_concentration_step(
                with_mahalanobis_distance(points, models, len(std_floors)),
                std_floors,
                support_fraction,
            )
        )
        improvement = F.col("before") - F.col("log_determinant")
        if (
            step
            and models.join(previous, "cohort")
            .filter(improvement > _LOG_DETERMINANT_TOLERANCE)
            .isEmpty()
        ):
            break
    return models


def with_mahalanobis_distance(
    points: DataFrame, models: DataFrame, num_dims: int
) -> DataFrame:
    """Add the squared Mahalanobis `distance`, which is null for cohorts without a model."""
    offsets = [f"(point[{i}] - center[{i}])" for i in range(num_dims)]
    terms = (
        f"{1 + (i != j)} * precision[{i * num_dims + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    joined = join_lookup(
        points, models, "cohort", "size", "left", _MAX_BROADCAST_COHORTS
    )
    return joined.select(
        *points.columns, F.abs(F.expr(" + ".join(terms))).alias("distance")
    )


def _estimate_medians(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Return each cohort's `size` and median `center`, using bins narrower than `std_floors`."""
    bin_width = F.lit(list(std_floors))[F.col("dimension")] / _BINS_PER_FLOOR
    counts = (
        points.select("cohort", F.posexplode("point").alias("dimension", "value"))
        .groupBy(
            "cohort",
            "dimension",
            (F.rint(F.col("value") / bin_width) * bin_width).alias("value"),
        )
        .count()
    )
    medians = exact_percentiles(
        counts, ["cohort", "dimension"], "value", "count", {"median": 50}
    )
    ordered_medians = F.sort_array(F.collect_list(F.struct("dimension", "median")))
    return medians.groupBy("cohort").agg(
        F.max("count").alias("size"), ordered_medians["median"].alias("center")
    )


def _run_concentration_step(
    points: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Refit each cohort's model on the closest `support_fraction` of its points.

    Moments are pre-aggregated into narrow distance bins before the shuffle, which avoids sorting a
    cohort's points. The bin that straddles the cutoff gets a fractional weight.
    """
    dims = range(len(std_floors))
    moments = {f"m{i}": f"point[{i}]" for i in dims} | {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(dims, 2)
    }
    distance_bin = F.floor(F.log1p("distance") * _BINS_PER_LOG_UNIT).alias("shell")
    binned_moments = points.groupBy("cohort", distance_bin).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) {name}") for name, term in moments.items()),
    )
    cohort_window = Window.partitionBy("cohort")
    preceding_count = F.sum("n").over(cohort_window.orderBy("shell")) - F.col("n")
    bin_weight = (
        support_fraction * F.sum("n").over(cohort_window) - preceding_count
    ) / F.col("n")
    means = (
        binned_moments.withColumn(
            "share", F.greatest(F.least(bin_weight, F.lit(1.0)), F.lit(0.0))
        )
        .groupBy("cohort")
        .agg(
            F.sum("n").alias("size"),
            *(
                F.expr(f"sum(share * {name}) / sum(share * n) {name}")
                for name in moments
            ),
        )
    )

    # Truncating a normal sample underestimates its covariance, so apply the consistency factor.
    cutoff = chi_square_quantile(support_fraction, len(std_floors))
    consistency_factor = support_fraction / _chi_square_cdf(cutoff, len(std_floors) + 2)
    scatter = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {std_floors[i] ** 2 * (i == j)}D"
        for i in dims
        for j in dims
    )
    center = F.array(*(f"m{i}" for i in dims))
    estimates = means.withColumns(
        {"center": center, "scatter": F.array(*map(F.expr, scatter))}
    )
    return _invert_scatter(estimates, len(std_floors))


def _invert_scatter(estimates: DataFrame, num_dims: int) -> DataFrame:
    """Replace `scatter` with its inverse and log determinant using Gauss-Jordan elimination."""

    def build_state(matrix: Column, log_determinant: Column) -> Column:
        return F.struct(
            matrix.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate(acc: Column, k: Column) -> Column:
        matrix = acc["precision"]
        pivot = matrix[k * num_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / num_dims).cast("int")
            column = index % num_dims
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value
                    - matrix[row * num_dims + k] * matrix[k * num_dims + column] / pivot
                )
            )

        return build_state(
            F.transform(matrix, update_entry), acc["log_determinant"] + F.log(pivot)
        )

    solved = F.aggregate(
        index_range(F.lit(num_dims)),
        build_state(F.col("scatter"), F.lit(0.0)),
        eliminate,
    )
    return estimates.select("cohort", "size", "center", F.inline(F.array(solved)))
