"""Tests for the queries and pipeline on a recorded corpus, edge-case rows and empty tables."""

import hashlib
import html
import re
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm import definitions, queries, recipe
from tripflow.llm.tables import read_table
from tripflow.scratch import materialize

TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES = [
    queries.benchmark_leaks,
    queries.balanced_shards,
    queries.simhash_groups,
    queries.secret_scan,
    queries.page_main_text,
    queries.toxicity_scores,
    queries.suffix_array_dedup,
    queries.quality_outliers,
    queries.substring_dedup,
    queries.domain_mix,
]


@pytest.fixture(scope="module")
def recorded(data_dir):
    return {table: pd.read_parquet(f"{data_dir}/{table}.parquet") for table in TABLES}


@pytest.fixture
def run(spark, data_dir, recorded):
    """Run a query, assert one row per document, and join the result to documents and labels."""

    def run_query(query):
        result = query(spark, data_dir).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(recorded["documents"].doc_id)
        return result.merge(recorded["documents"]).merge(recorded["labels"], how="left")

    return run_query


def contains_benchmark_item(texts, benchmark):
    return texts.str.lower().map(
        lambda text: any(item.lower() in text for item in benchmark.text)
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.suffix_array_dedup, definitions.BYTES_OUTSIDE_REPEATS),
        (queries.substring_dedup, definitions.WORDS_NEW_TO_THE_CORPUS),
        (queries.quality_outliers, definitions.TEXT_STATISTICS),
    ],
    ids=["bytes", "words", "statistics"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    dataset_dir = str(data_root / "sf0.001")
    expected = run_sql(statement, dataset_dir)
    assert_same_rows(query(spark, dataset_dir).select(expected.column_names), expected)


def test_benchmark_leaks_flags_exactly_the_contaminated_documents(run, recorded):
    result = run(queries.benchmark_leaks)
    assert result.contaminated.any()
    assert result.contaminated.equals(
        contains_benchmark_item(result.text, recorded["benchmark"])
    )


def test_shard_size_skew_is_bounded_by_largest_duplicate_group(run):
    result = run(queries.balanced_shards)
    encoded = result.text.str.encode("utf-8")
    shard_sizes = result.groupby("shard")["size"].sum()
    assert result["size"].equals(encoded.map(len) + 8)
    assert result.text_crc32.equals(encoded.map(zlib.crc32))
    assert list(shard_sizes.index) == list(range(recipe.NUM_SHARDS))
    assert (
        shard_sizes.max() - shard_sizes.min()
        <= result.groupby("text")["size"].sum().max()
    )


def test_simhash_groups_duplicates_and_returns_hex_fingerprints(run):
    result = run(queries.simhash_groups)
    assert result.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (result.groupby("text").component_id.nunique() == 1).all()
    assert result.component_id.equals(
        result.groupby("component_id").doc_id.transform("min")
    )


def test_secret_scan_digest_covers_pattern_matched_spans(run):
    result = run(queries.secret_scan)
    assert result.n_novel.any()
    for row in result.itertuples():
        base_spans = [
            span for span in row.spans.split(",") if not span.startswith("novel")
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_hex == sum(
            len(digits) >= 24 for digits in re.findall("[0-9a-f]+", row.text)
        )


def test_page_main_text_extracts_article_element(spark, data_dir, recorded):
    def extract_article_text(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<.*?>", "", block)
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    result = (
        queries.page_main_text(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(recorded["pages"])
    )
    assert len(result) == len(recorded["pages"])
    assert list(result.text) == list(result.html.map(extract_article_text))
    assert result.n_chars.equals(result.text.str.len())


def test_detects_held_out_toxic_documents(run):
    result = run(queries.toxicity_scores)
    assert result.held_out.equals(
        result.doc_id.map(lambda n: zlib.crc32(b"%d" % n) % 5 == 0)
    )
    flagged_rate = result[result.held_out].groupby("toxic").predicted.mean()
    assert flagged_rate[0] <= 0.02 and flagged_rate[1] >= 0.8


def test_quality_filter_agrees_with_labels(run):
    result = run(queries.quality_outliers)
    pass_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert (
        pass_rate[0] <= 0.05
        and pass_rate[1] >= 0.99
        and not result[result.base_failed].kept.any()
    )


def test_expected_token_shares_match_mix_weights(run):
    result = run(queries.domain_mix)
    tokens = result.rate * result.tokens
    shares = {
        name: tokens @ result[f"p_{name}"] / tokens.sum()
        for name in recipe.MIX_CONFIG.weights
    }
    assert shares == pytest.approx(recipe.MIX_CONFIG.weights, abs=0.01)


def test_each_pipeline_stage_takes_effect(spark, data_dir, recorded):
    docs_df = read_table(spark, data_dir, "documents")
    results = [recorded["documents"]]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.toArrow().to_pandas())
    _, filtered, deduplicated, decontaminated, mixed, sharded = results
    for before, after in zip(results, results[1:-1]):
        assert list(after) == list(before) and len(after.merge(before)) == len(
            after
        ) < len(before)
    assert filtered.text.str.split().str.len().min() >= 20
    assert deduplicated.text.is_unique
    is_contaminated = contains_benchmark_item(deduplicated.text, recorded["benchmark"])
    assert set(decontaminated.doc_id) == set(deduplicated[~is_contaminated].doc_id)
    tokens = mixed.text.str.split().str.len().groupby(mixed.lang).sum()
    assert (
        tokens / tokens.sum() - pd.Series(recipe.MIX_CONFIG.weights)
    ).abs().max() < 0.05
    assert sorted(sharded.doc_id) == sorted(mixed.doc_id)
    assert sharded.shard.nunique() == recipe.NUM_SHARDS


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (1, generate_text("leaked"))])
    )
    tables = {
        "documents": docs_df,
        "labels": docs_df.select("doc_id", F.lit(1).alias("quality")),
        "benchmark": spark.createDataFrame(
            [(None, generate_text("leaked"))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs_df.columns, "shard", "slot"]
    assert result.drop("shard", "slot").exceptAll(docs_df).isEmpty()
    assert [row.doc_id for row in result.orderBy("doc_id").collect()] == [
        None,
        -6,
        -6,
        -5,
        2**62,
    ]


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        read_table(spark, data_dir, table).limit(0).write.parquet(
            f"{dataset_dir}/{table}.parquet"
        )
    return str(dataset_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_result(spark, empty_dir, query):
    assert materialize(query(spark, empty_dir)).isEmpty()
