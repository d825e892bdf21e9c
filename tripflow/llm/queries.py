"""Queries that run each operator on a stored corpus with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import recipe
from tripflow.llm.decontamination import find_leaks
from tripflow.llm.documents import text_bytes
from tripflow.llm.html_extraction import extract_main_text
from tripflow.llm.mixing import compute_mixing_rates
from tripflow.llm.quality import evaluate_quality
from tripflow.llm.secret_scan import BASE_KINDS, scan_secrets
from tripflow.llm.sharding import assign_shards, document_size
from tripflow.llm.simhash import near_duplicate_groups
from tripflow.llm.substring_dedup import remove_repeated_passages
from tripflow.llm.suffix_dedup import remove_repeated_bytes
from tripflow.llm.tables import read_table, read_texts
from tripflow.llm.toxicity import score_toxicity


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    leaks = find_leaks(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.array_contains("leaks.reparameterised", True).alias("reparameterised"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shards have roughly equal byte sizes."""
    output_cols = [
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    ]
    return assign_shards(
        read_texts(spark, data_dir), recipe.NUM_SHARDS, columns=output_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_texts(spark, data_dir), shingle=4, distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a hash of the regex-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        F.size(filter_spans("novel")).cast("long").alias("n_novel"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_main_text(read_texts(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out about 20% of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_toxicity(read_texts(spark, data_dir), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return counts and a hash of each remaining text."""
    return remove_repeated_bytes(read_texts(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule and outlier checks."""
    return evaluate_quality(read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents and hash the remaining text."""
    result = remove_repeated_passages(
        read_texts(spark, data_dir), window=13, keep_layout=False
    )
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of sampled copies."""
    labels = recipe.build_domain_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    posteriors = (
        F.coalesce(F.try_element_at("posteriors", F.lit(domain)), F.lit(0.0)).alias(
            f"p_{domain}"
        )
        for domain in recipe.MIX_CONFIG.weights
    )
    rates = compute_mixing_rates(read_texts(spark, data_dir), labels, recipe.MIX_CONFIG)
    return rates.select("doc_id", "tokens", *posteriors, "rate", "copies")
