"""Settings shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.mixing import MixConfig

NUM_SHARDS = 24
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

LOW_QUALITY = "low_quality"
MIX_CONFIG = MixConfig(
    {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.0}
)


def build_domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive each labelled document's `domain`: `LOW_QUALITY` for quality 0, its language for 1."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    return labelled.select("doc_id", domain.alias("domain"))
