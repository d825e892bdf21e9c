"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. The
last stage adds `shard` and `slot`; the others return a subset of their input rows unchanged. The
first stage drops null and empty texts, and the second drops duplicate rows. Extra columns are
preserved regardless of their names, and empty input produces empty output. See each operator for
how it handles other edge cases.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import recipe
from tripflow.llm.decontamination import drop_contaminated
from tripflow.llm.mixing import mix_domains
from tripflow.llm.quality import drop_low_quality
from tripflow.llm.sharding import assign_shards, write_shards
from tripflow.llm.simhash import drop_near_duplicates
from tripflow.llm.tables import read_table, read_texts
from tripflow.scratch import materialize, workspace
from tripflow.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement so that each domain reaches its target token share."""
    labels = recipe.build_domain_labels(docs, read_table(spark, sf_dir, "labels"))
    return mix_domains(docs, labels, recipe.MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, which `write_shards` uses to write the files."""
    return assign_shards(docs, recipe.NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_texts(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark, "corpus") as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
