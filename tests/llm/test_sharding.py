"""Tests for shard balancing, duplicate co-location and slot assignment."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tripflow.scratch import materialize


def assert_contiguous_slots(result):
    for _, slots in result.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_placement_matches_demand_to_remaining_capacity():
    demands = np.array([[0.1, 0.6], [0.9, 0.1], [0.1, 0.7], [0.8, 0.1]])
    assert place_by_dot_product(demands, np.ones((2, 2))).tolist() == [0, 0, 1, 1]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark):
    texts = [
        f"{n} " + ("x" * (n % 97 * 9) if n % 3 else "y " * (n % 150))
        for n in range(3000)
    ]
    texts += [generate_text(n) for n in range(30) for _ in range(2 + n * n // 10)]
    docs_df = make_documents_df(spark, enumerate(texts))
    result = assign_shards(docs_df, 6, lane_depth=100).toArrow().to_pandas()

    loads = result.assign(
        bytes=result.text.str.len() + 8, tokens=result.text.str.split().str.len()
    )
    totals = loads.assign(rows=1).groupby("shard")[["bytes", "tokens", "rows"]].sum()
    assert len(totals) == 6 and (totals.max() / totals.min() < 1.03).all()
    groups = result.groupby("text")
    assert (groups.shard.nunique() == 1).all()
    assert (groups.slot.max() - groups.slot.min() + 1 == groups.size()).all()
    assert_contiguous_slots(result)
    repartitioned_result = assign_shards(docs_df.repartition(5), 6, lane_depth=100)
    assert collect_sorted_rows(repartitioned_result) == sorted(
        result.itertuples(index=False, name=None)
    )


def test_splits_oversized_duplicate_group_across_shards(spark):
    texts = [
        generate_text(n) if n % 3 else generate_text("everywhere") for n in range(1200)
    ]
    result = (
        assign_shards(make_documents_df(spark, enumerate(texts)), 8)
        .toArrow()
        .to_pandas()
    )
    shard_sizes = result.text.str.len().groupby(result.shard).sum()
    assert len(shard_sizes) == 8 and shard_sizes.max() < 1.03 * shard_sizes.min()
    assert_contiguous_slots(result)


@pytest.mark.parametrize("shards", [1, 24])
def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, shards):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    sharded_df = materialize(
        assign_shards(docs_df.withColumn("slot", F.lit("earlier")), shards)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df
    )
    assert_contiguous_slots(stored_df.toArrow().to_pandas())
