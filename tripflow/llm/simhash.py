"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripflow.llm.batches import Columns, map_chunks
from tripflow.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    build_identity_columns,
    text_bytes,
    with_key,
)
from tripflow.llm.pigeonhole import find_hamming_edges, to_bits
from tripflow.operators.graphs import connected_components
from tripflow.scratch import materialize, workspace

_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    A shingle is `shingle` consecutive words, ASCII-lowercased and joined by spaces. A shorter text
    forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    majority = 2 * to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes)
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, tile_rows: int = 2048
) -> DataFrame:
    """Return each row's `fingerprint` and the smallest `doc_id` in its group as `component_id`.

    Groups are connected components of the graph linking fingerprints whose Hamming distance is at
    most `distance`. Only distinct fingerprints are compared, so exact duplicates add no search cost.

    Null and empty texts have fingerprint zero. Duplicate rows are preserved. Null ids sort last, so
    `component_id` is null only if every id in the group is null. Long texts are not truncated.
    Buckets larger than `tile_rows` are split, which affects performance but not the result.
    """
    groups = _assign_duplicate_groups(docs, shingle, distance, tile_rows)
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, tile_rows: int = 2048
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by `near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text hash. Exact duplicates are
    reduced to one row.
    """
    representatives = _assign_duplicate_groups(
        docs, shingle, distance, tile_rows
    ).filter(
        (F.col("id") == F.col("leader.id"))
        & (F.col("version") == F.col("leader.version"))
    )
    return (
        with_key(docs)
        .dropDuplicates(KEY_COLUMNS)
        .join(representatives, KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def _fingerprint_chunk(shingle: int, chunk: pa.RecordBatch) -> Columns:
    fingerprints = [fingerprint(text, shingle) for text in chunk["text"].to_pylist()]
    return [*chunk.select(["doc_id", *KEY_COLUMNS]).columns, fingerprints]


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's key and `fingerprint`, with its group representative's key as `leader`."""
    if shingle < 1 or not 0 <= distance < 64:
        raise ValueError("shingle must be positive and distance between 0 and 63")
    fingerprints = materialize(
        map_chunks(
            docs.select(*build_identity_columns(), text_bytes()),
            partial(_fingerprint_chunk, shingle),
            f"doc_id long, {KEY_SCHEMA}, fingerprint long",
        ),
        "fingerprints",
    )
    with workspace(docs.sparkSession, "simhash") as store:
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(
                F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
            )
        )
        values = distinct_fingerprints.select(F.col("fingerprint").alias("value"))
        components = connected_components(
            find_hamming_edges(values, distance, tile_rows, store)
        )
        distinct_fingerprints = store(
            distinct_fingerprints.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            ).withColumn("component", F.coalesce("component", "fingerprint"))
        )
        representatives = store(
            distinct_fingerprints.groupBy("component").agg(
                F.min("first").alias("leader")
            )
        )
        representative_lookup = materialize(
            distinct_fingerprints.join(representatives, "component").select(
                "fingerprint", "leader"
            ),
            "leaders",
        )
    return fingerprints.join(representative_lookup, "fingerprint")
