"""Cosine nearest neighbor search using an inverted file (IVF) index with a proven error bound.

Each candidate is assigned to the cell of its nearest trained pivot. The number of pivots grows with
the square root of the candidate count. A query first searches its own cell to establish a
similarity threshold, then probes only the cells whose geometric upper bound exceeds that threshold
by more than the tolerance.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripflow.operators.ranking import top_per_group
from tripflow.schemas import build_schema
from tripflow.scratch import materialize
from tripflow.shipping import ship_library

_SAMPLE_PER_CELL = 16
_TRAINING_ITERATIONS = 8
_SCORES_PER_BLOCK = 500_000


def _id_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "vector"]


def _make_matcher(
    query_id_cols: list[str], match_id_cols: list[str], limit: int
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a cogroup function that finds each query's top `limit` matches above its `to_beat`."""

    def iter_top_scores(
        scores: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        rows = np.arange(len(scores))
        for _ in range(limit):
            columns = scores.argmax(axis=1)
            max_scores = scores[np.arange(len(rows)), columns]
            is_match = max_scores > thresholds[rows]
            rows = rows[is_match]
            columns = columns[is_match]
            scores = scores[is_match]
            scores[np.arange(len(rows)), columns] = -np.inf
            yield rows, columns, max_scores[is_match]

    def find_top_matches(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        query_matrix = np.stack(queries["vector"])
        thresholds = queries["to_beat"].to_numpy()
        candidate_matrix = np.stack(candidates["vector"]).T
        step = max(1, _SCORES_PER_BLOCK // len(candidates))
        matches = [
            (start + rows, columns, scores)
            for start in range(0, len(queries), step)
            for rows, columns, scores in iter_top_scores(
                query_matrix[start:][:step] @ candidate_matrix, thresholds[start:]
            )
        ]
        rows, columns, scores = map(np.concatenate, zip(*matches, strict=True))
        pairs = {name: queries[name].to_numpy()[rows] for name in query_id_cols}
        pairs |= {name: candidates[name].to_numpy()[columns] for name in match_id_cols}
        return pd.DataFrame({**pairs, "similarity": scores})

    return find_top_matches


def _block_slices(num_rows: int, pivots: np.ndarray) -> Iterator[slice]:
    step = max(1, _SCORES_PER_BLOCK // len(pivots))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    blocks = _block_slices(len(vectors), pivots)
    return np.concatenate(
        [(vectors[block] @ pivots.T).argmax(axis=1) for block in blocks]
    )


def _train_pivots(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Train pivots with spherical k-means. Compact cells let a query prune most of the index."""
    pivots = np.unique(sample[:num_cells], axis=0)
    for _ in range(_TRAINING_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, _nearest_pivots(sample, pivots), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.divide(sums, norms, out=pivots, where=norms > 0)
    return np.unique(pivots, axis=0)


class _CellIndex:
    """Inverted index of candidates by cell, with each cell's size and angular radius."""

    def __init__(self, candidates: DataFrame, num_cells: int, task_rows: int):
        self._ids = _id_columns(candidates)
        self._task_rows = task_rows
        shuffled = candidates.orderBy(F.xxhash64(*self._ids)).select("vector")
        sample = np.array(
            [row.vector for row in shuffled.take(_SAMPLE_PER_CELL * num_cells)]
        )
        self._pivots = _train_pivots(sample, num_cells)
        ship_library(candidates.sparkSession)
        self._rows = materialize(self.with_own_cell(candidates), "cells")
        self._sizes = np.zeros(len(self._pivots), dtype=np.int64)
        self._radii = np.zeros(len(self._pivots))
        cell_stats = self._rows.groupBy("cell").agg(F.count("*"), F.max("angle"))
        for cell, size, radius in cell_stats.collect():
            self._sizes[cell], self._radii[cell] = size, radius

    def with_own_cell(self, df: DataFrame) -> DataFrame:
        """Add the `cell` of each vector's nearest pivot and its `angle` to that pivot."""
        pivots = self._pivots

        @F.pandas_udf("cell int, angle double")
        def nearest_pivot_udf(vectors: pd.Series) -> pd.DataFrame:
            points = np.stack(vectors)
            cells = _nearest_pivots(points, pivots)
            cosines = np.clip((points * pivots[cells]).sum(axis=1), -1, 1)
            return pd.DataFrame({"cell": cells, "angle": np.arccos(cosines)})

        return df.withColumn("own", nearest_pivot_udf("vector")).select(
            *df.columns, "own.*"
        )

    def promising_cells(
        self, vector: Column, query_cell: Column, threshold: Column
    ) -> Column:
        """Return the cells other than `query_cell` that could contain a match above `threshold`.

        A cell's members lie within its radius of its pivot, and on its side of the hyperplane
        halfway to any other pivot. Each constraint gives a lower bound on the angle to the query.
        """
        pivots = self._pivots
        radii = self._radii
        is_nonempty = self._sizes > 0

        def compute_probe_mask(
            vectors: np.ndarray, query_cells: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            rows = np.arange(len(vectors))
            cosines = np.clip(vectors @ pivots.T, -1, 1)
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[query_cells] @ pivots.T, 1e-12)
            )
            plane_distances = (
                cosines[rows, query_cells][:, None] - cosines
            ) / pivot_distances
            min_angles = np.maximum(
                np.arccos(cosines) - radii, np.arcsin(plane_distances.clip(0, 1))
            )
            is_other_cell = np.arange(len(pivots)) != query_cells[:, None]
            return (
                (np.cos(min_angles) > thresholds[:, None]) & is_nonempty & is_other_cell
            )

        @F.pandas_udf("array<int>")
        def probe_cells_udf(
            vectors: pd.Series, query_cells: pd.Series, thresholds: pd.Series
        ) -> pd.Series:
            columns = np.stack(vectors), query_cells.to_numpy(), thresholds.to_numpy()
            blocks = (
                [c[row_slice] for c in columns]
                for row_slice in _block_slices(len(vectors), pivots)
            )
            return pd.Series(
                [
                    np.flatnonzero(row)
                    for block in blocks
                    for row in compute_probe_mask(*block)
                ]
            )

        return probe_cells_udf(vector, query_cell, threshold)

    def search(
        self, probes: DataFrame, query_id_cols: list[str], limit: int
    ) -> DataFrame:
        """Return each probe's top matches within its `cell`.

        Large cells and query sets are sharded so that a task holds at most about `task_rows` rows
        of each. A cell is replicated only as many times as its own probe count requires.
        """
        match_id_cols = self._ids
        probes = materialize(probes, "probes")
        shard_counts = np.zeros_like(self._sizes)
        for cell, count in probes.groupBy("cell").count().collect():
            shard_counts[cell] = math.ceil(count / self._task_rows)
        num_query_shards = F.get(F.lit(shard_counts), F.col("cell"))
        num_cell_shards = F.get(
            F.lit(self._sizes // self._task_rows + 1), F.col("cell")
        )
        group_cols = ["cell", "cell_shard", "query_shard"]
        queries = probes.select(
            *query_id_cols,
            "vector",
            "to_beat",
            "cell",
            F.explode(F.sequence(F.lit(0), num_cell_shards - 1)).alias("cell_shard"),
            F.pmod(F.hash(*query_id_cols), num_query_shards).alias("query_shard"),
        )
        candidates = self._rows.where(num_query_shards > 0).select(
            *match_id_cols,
            "vector",
            "cell",
            F.pmod(F.hash(*match_id_cols), num_cell_shards).alias("cell_shard"),
            F.explode(F.sequence(F.lit(0), num_query_shards - 1)).alias("query_shard"),
        )
        matcher = _make_matcher(query_id_cols, match_id_cols, limit)
        schema = build_schema(
            queries[query_id_cols].schema,
            candidates[match_id_cols].schema,
            similarity=DoubleType(),
        )
        return (
            queries.groupBy(group_cols)
            .cogroup(candidates.groupBy(group_cols))
            .applyInPandas(matcher, schema)
        )


def nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    limit: int,
    tolerance: float = 0.0,
    task_rows: int = 50_000,
) -> DataFrame:
    """Return each query's top `limit` candidates with their exact `similarity` and `sort_position`.

    Both inputs need a unit-length `vector`; their other columns identify a row and must not share
    names. At every rank, the similarity is within `tolerance` of an exhaustive search's. Pivots are
    trained on a sample of 16 candidates per cell, but every candidate is indexed.
    """
    query_id_cols = _id_columns(queries)
    order = [F.desc("similarity"), *_id_columns(candidates)]
    num_candidates = candidates.count()
    if not num_candidates:
        empty_df = queries.limit(0).unionByName(candidates, allowMissingColumns=True)
        matches = empty_df.drop("vector").withColumn("similarity", F.lit(0.0))
        return top_per_group(
            matches, query_id_cols, order, limit, position="sort_position"
        )

    index = _CellIndex(candidates, math.ceil(math.sqrt(num_candidates)), task_rows)
    # Materialize so that a query equidistant from two pivots keeps the same cell in both searches.
    assigned_queries = materialize(index.with_own_cell(queries), "queries")
    no_threshold = F.lit(-math.inf)
    initial_probes = assigned_queries.withColumn("to_beat", no_threshold)
    initial_matches = materialize(
        index.search(initial_probes, query_id_cols, limit), "nearby"
    )

    ranked = top_per_group(
        initial_matches, query_id_cols, order, limit, position="place"
    )
    thresholds = ranked.where(F.col("place") == limit).select(
        *query_id_cols, "similarity"
    )
    cells_to_probe = index.promising_cells(
        F.col("vector"), F.col("cell"), F.col("to_beat") + tolerance
    )
    probes = (
        assigned_queries.join(thresholds, query_id_cols, "left")
        .withColumn("to_beat", F.coalesce("similarity", no_threshold))
        .withColumn("cell", F.explode(cells_to_probe))
    )
    matches = initial_matches.unionByName(index.search(probes, query_id_cols, limit))
    return top_per_group(matches, query_id_cols, order, limit, position="sort_position")
