"""Bin packing of documents into shards balanced by byte, token and row count.

Each group of identical texts is a vector of those three loads, normalized by the target load per
shard. It is assigned to the shard whose remaining capacity has the highest dot product with it
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). The heuristic is sequential, so
groups of similar size are hash-partitioned into parallel lanes, each of which fills its own slice
of the capacity. Larger size tiers are packed first.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import Columns, changes, map_groups
from tripflow.llm.documents import WORD_PATTERN, text_or_empty
from tripflow.scratch import Materializer, materialize, workspace

ID_BYTES = 8

_LOAD_COLUMNS = ["bytes", "tokens", "rows"]
# Salt groups into cells for counting and numbering, so a skewed group never lands in one task.
_CELL_KEY = ["text_hash", "salt"]
_CELLS_PER_GROUP = 2**14
_TIER_RATIO = 16


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + ID_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    columns: Sequence[Column | str] = ("*",),
    lane_depth: int = 128,
) -> DataFrame:
    """Return each row's `columns` with a `shard` and a consecutive `slot` in it, both zero-based.

    Identical texts, including null and empty ones, get adjacent slots in the same shard. A group is
    split only if it exceeds a shard's target for some load. Tokens are counted as words. Duplicate
    rows and rows with null ids each get their own slot. Texts are never split, so a very long text
    can overfill its shard, and small inputs leave shards empty. Existing `shard` and `slot` columns
    are replaced. Each lane holds about `lane_depth` groups per shard; higher values improve balance
    but take longer.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    salted_key = [
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.pmod(F.hash("doc_id"), F.lit(_CELLS_PER_GROUP)).alias("salt"),
    ]
    with workspace(docs.sparkSession, "shards") as store:
        cells = store(
            docs.groupBy(*salted_key).agg(
                F.sum(document_size()).alias("bytes"),
                F.sum(F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))).alias(
                    "tokens"
                ),
                F.count("*").alias("rows"),
            )
        )
        totals = cells.agg(*map(F.sum, _LOAD_COLUMNS)).first()
        share = np.array([total or 1 for total in totals]) / num_shards
        assignments = _pack_cells(
            store(_with_size_tiers(cells, share, store)),
            share,
            num_shards,
            lane_depth,
            store,
        )
        slot_offsets = materialize(
            _with_slot_offsets(assignments, store), "shard-places"
        )

    cell_window = Window.partitionBy(_CELL_KEY).orderBy("doc_id")
    slot = F.col("first_slot") + F.row_number().over(cell_window) - 1
    keyed_docs = docs.drop("shard", "slot").select(
        *salted_key, "doc_id", F.struct(*columns).alias("row")
    )
    return keyed_docs.join(slot_offsets, _CELL_KEY).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with files in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_size_tiers(
    cells: DataFrame, share: np.ndarray, store: Materializer
) -> DataFrame:
    """Add each cell's packing `group` and that group's size `tier`."""

    def max_normalized_load(loads: list[Column]) -> Column:
        return F.greatest(
            *(load / target for load, target in zip(loads, share.tolist()))
        )

    sizes = cells.groupBy("text_hash").agg(
        max_normalized_load([*map(F.sum, _LOAD_COLUMNS)]).alias("size")
    )
    fits_in_shard = F.col("size") <= 1
    size = F.when(fits_in_shard, F.col("size")).otherwise(
        max_normalized_load([*map(F.col, _LOAD_COLUMNS)])
    )
    size_in_avg_rows = F.greatest(size * float(share[-1]), F.lit(1.0))
    return cells.join(store(sizes), "text_hash").select(
        *cells.columns,
        F.when(fits_in_shard, F.col("text_hash"))
        .otherwise(F.xxhash64(*_CELL_KEY))
        .alias("group"),
        F.floor(F.log(float(_TIER_RATIO), size_in_avg_rows)).alias("tier"),
    )


def _pack_cells(
    cells: DataFrame,
    share: np.ndarray,
    num_shards: int,
    lane_depth: int,
    store: Materializer,
) -> DataFrame:
    """Assign each cell a `shard`, a `lane` and a row offset within that shard and lane."""
    group_counts = dict(
        cells.groupBy("tier").agg(F.count_distinct("group")).collect()
    ) or {0: 1}
    capacity = np.ones((num_shards, len(_LOAD_COLUMNS)))
    assignments = []
    first_lane = 0
    for tier, num_groups in sorted(group_counts.items(), reverse=True):
        num_lanes = -(-num_groups // (lane_depth * num_shards))
        lane = first_lane + F.pmod("group", F.lit(num_lanes))
        packed = map_groups(
            cells.filter(F.col("tier") == tier).withColumn("lane", lane),
            "lane",
            partial(_pack_lane, capacity / num_lanes, share),
            "text_hash long, salt int, bytes long, tokens long, rows long, lane long,"
            " shard int, rows_before long",
            chunk_rows=1,
        )
        assignments.append(store(packed))
        for shard, *loads in (
            assignments[-1].groupBy("shard").sum(*_LOAD_COLUMNS).collect()
        ):
            capacity[shard] -= loads / share
        first_lane += num_lanes
    return reduce(lambda acc, df: acc.unionByName(df), assignments)


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each demand to the bin whose remaining capacity maximizes their dot product.

    Rows of `demands` are processed in descending order of peak load. Ties go to the lowest index.
    """
    capacity = capacity.copy()
    bins = np.zeros(len(demands), np.int32)
    for item in np.argsort(-demands.max(axis=1), kind="stable"):
        bins[item] = (capacity @ demands[item]).argmax()
        capacity[bins[item]] -= demands[item]
    return bins


def _pack_lane(
    capacity: np.ndarray, share: np.ndarray, cells: pa.RecordBatch
) -> Columns:
    groups, group_indices = np.unique(cells["group"].to_numpy(), return_inverse=True)
    loads = [
        np.bincount(group_indices, cells[name].to_numpy(), len(groups))
        for name in _LOAD_COLUMNS
    ]
    shard_ids = place_by_dot_product(np.column_stack(loads) / share, capacity)[
        group_indices
    ]

    order = np.lexsort([cells["salt"].to_numpy(), group_indices, shard_ids])
    cells, shard_ids = cells.take(order), shard_ids[order]
    row_offsets = np.cumsum(cells["rows"].to_numpy()) - cells["rows"].to_numpy()
    row_offsets -= np.maximum.accumulate(row_offsets * changes(shard_ids))
    return [
        *cells.select([*_CELL_KEY, *_LOAD_COLUMNS, "lane"]).columns,
        shard_ids,
        row_offsets,
    ]


def _with_slot_offsets(assignments: DataFrame, store: Materializer) -> DataFrame:
    """Compute each cell's `first_slot` in its shard, sorting only the per-lane row counts."""
    counts = assignments.groupBy("shard", "lane").agg(F.sum("rows").alias("n"))
    preceding_count = F.sum("n").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("n")
    lane_offsets = store(
        counts.select("shard", "lane", preceding_count.alias("earlier"))
    )
    first_slot = (F.col("earlier") + F.col("rows_before")).alias("first_slot")
    return assignments.join(lane_offsets, ["shard", "lane"]).select(
        *_CELL_KEY, "shard", first_slot
    )
