"""Exact substring deduplication: remove long repeated byte strings using suffix sorting.

A suffix array of the whole corpus would take eight times its size. Instead, the text is partitioned
into overlapping segments so that equal substrings always land in the same task. Each task sorts the
suffixes of its segments by bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm
for fast suffix array construction", 2007).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.anchors import (
    AnchorScheme,
    AnchorRuns,
    EncodedTexts,
    find_anchor_runs,
    byte_symbols,
)
from tripflow.llm.batches import (
    Columns,
    changes,
    cut_out,
    extract_byte_ranges,
    map_chunks,
    map_groups,
    merge_spans,
)
from tripflow.llm.documents import KEY_COLUMNS, build_identity_columns, text_bytes
from tripflow.scratch import Materializer, materialize, workspace

_Q = 7
# A segment's `KEY_COLUMNS` identify its parent: a document or a longer segment.
_SEGMENT_SCHEMA = (
    "id long, version long, copies long, start int, anchor long, text binary"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_segments_per_anchor: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept`
    bytes, which may end mid-character. All occurrences are removed, including the first. Matches
    are exact and may overlap or lie within one document, but never cross document boundaries.

    Ids do not affect matching, so null and duplicate ids are allowed, and duplicate rows count as
    repeats. Null, empty and short texts have nothing removed. Task memory is proportional to the
    task's longest text. `max_segments_per_anchor` only affects performance: anchors with more
    distinct segments have those segments split and repartitioned.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(*build_identity_columns(), text_bytes())
    gram, *longer_grams = sorted({max(length // 3, 1), length - length // 16, length})
    with workspace(docs.sparkSession, "suffixes") as store:
        scheme = AnchorScheme(byte_symbols, length, gram)
        candidates = scheme.with_shared_runs(texts, store)
        segments = store(
            map_chunks(
                candidates, partial(_extract_shared_segments, scheme), _SEGMENT_SCHEMA
            )
        )
        repeats = _find_repeated_spans(
            segments, length, longer_grams, max_segments_per_anchor, store
        )
        by_document = repeats.repartition(*KEY_COLUMNS).groupBy(KEY_COLUMNS)
        spans = materialize(
            by_document.agg(F.collect_set(F.struct("from", "to")).alias("spans")),
            "repeated-bytes",
        )
    return map_chunks(
        texts.join(spans, KEY_COLUMNS, "left"), _remove_spans, _RESULT_SCHEMA
    )


def compute_bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start index of each suffix's bucket in a suffix array sorted to `depth` bytes.

    `suffix_lengths` gives each suffix's length in bytes. Suffixes are first bucketed by their
    leading q bytes. Buckets with multiple members are then sorted by the pointers of the suffixes
    at a later offset. Those pointers were just refined too, so each round doubles the sorted depth.
    """
    sorted_depth = min(_Q, depth)
    pointers = np.zeros(len(data) + 1, np.int64)
    suffixes = np.arange(len(data))
    keys = _encode_prefixes(data, np.minimum(suffix_lengths, sorted_depth))
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_boundary = changes(keys[order])
        positions = np.arange(len(keys))
        old_starts = np.maximum.accumulate(positions * changes(pointers[suffixes]))
        pointers[suffixes] += (
            np.maximum.accumulate(positions * is_boundary) - old_starts
        )

        is_singleton = is_boundary & np.append(is_boundary[1:], True)
        suffixes = suffixes[~is_singleton & (suffix_lengths[suffixes] >= sorted_depth)]
        offset = min(sorted_depth, depth - sorted_depth)
        if not offset or not len(suffixes):
            return pointers[:-1]
        next_ranks = np.where(
            suffix_lengths[suffixes] > offset, pointers[suffixes + offset] + 1, 0
        )
        keys = pointers[suffixes] << 32 | next_ranks
        sorted_depth = sorted_depth + offset


def _encode_prefixes(data: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
    """Encode the `prefix_lengths` bytes (at most 7) at each position as an integer sort key."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed = np.ndarray(len(data), ">u8", padded, strides=(1,))
    prefix_lengths = prefix_lengths.astype(np.uint64)
    unused_bits = 64 - 8 * prefix_lengths
    return packed >> unused_bits << unused_bits | prefix_lengths


def _build_segments(
    parents: pa.RecordBatch, symbols: EncodedTexts, runs: AnchorRuns, length: int
) -> Columns:
    """Build one segment per anchor run from the bytes covered by the run's windows."""
    starts = symbols.offsets[runs.row] + runs.start
    texts = extract_byte_ranges(
        symbols.values, starts, starts + runs.count + length - 1
    )
    return [*parents.take(runs.row).columns, runs.start, runs.anchor, texts]


def _extract_shared_segments(
    scheme: AnchorScheme, documents: pa.RecordBatch
) -> Columns:
    parents = documents.select(KEY_COLUMNS).append_column(
        "copies", pa.repeat(1, len(documents))
    )
    return _build_segments(parents, *scheme.shared_runs(documents), scheme.window)


def _split_segments(length: int, gram: int, segments: pa.RecordBatch) -> Columns:
    symbols = byte_symbols(segments["text"])
    parents = segments.select(["anchor", "digest", "copies"])
    return _build_segments(
        parents, symbols, find_anchor_runs(symbols, length, gram), length
    )


def _find_repeated_spans(
    segments: DataFrame,
    length: int,
    longer_grams: list[int],
    max_segments: int,
    store: Materializer,
) -> DataFrame:
    """Return the repeated spans (`from`, `to`) in each segment's parent, keyed by `KEY_COLUMNS`.

    `segments` should already be materialized. Identical segments are counted and sorted only once.
    An anchor with more than `max_segments` distinct segments, e.g. around a common line, is skewed.
    Its segments are split again using a longer anchor, which redistributes them by their
    surrounding context. The longest anchor is a full window.
    """
    segments = segments.withColumn("digest", F.xxhash64("text"))
    copies = F.sum("copies").alias("copies")
    distinct_segments = store(segments.groupBy("anchor", "digest", "text").agg(copies))
    skewed = store(
        distinct_segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_segments)
    )
    if longer_grams and not skewed.isEmpty():
        split = partial(_split_segments, length, longer_grams[0])
        subsegments = store(
            map_chunks(
                distinct_segments.join(skewed, "anchor", "left_semi"),
                split,
                _SEGMENT_SCHEMA,
            )
        )
        # Spans that start within `length` bytes of each other overlap, so they can be merged.
        subsegment_repeats = (
            _find_repeated_spans(
                subsegments, length, longer_grams[1:], max_segments, store
            )
            .groupBy(*KEY_COLUMNS, F.floor(F.col("from") / length).alias("block"))
            .agg(F.min("from"), F.max("to"))
            .drop("block")
        )
        repeats = _find_repeats_by_anchor(
            distinct_segments.join(skewed, "anchor", "left_anti"), length
        )
        repeats = repeats.union(subsegment_repeats)
    else:
        repeats = _find_repeats_by_anchor(distinct_segments, length)
    span_columns = (
        (F.col("start") + F.col(bound)).alias(bound) for bound in ("from", "to")
    )
    return segments.join(store(repeats), ["anchor", "digest"]).select(
        *KEY_COLUMNS, *span_columns
    )


def _find_repeats_by_anchor(distinct_segments: DataFrame, length: int) -> DataFrame:
    schema = "anchor long, digest long, from int, to int"
    return map_groups(
        distinct_segments,
        "anchor",
        partial(_find_repeats, length),
        schema,
        chunk_rows=256,
    )


def _find_repeats(length: int, batch: pa.RecordBatch) -> Columns:
    symbols = byte_symbols(batch["text"])
    data, offsets = symbols
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    copies = np.repeat(batch["copies"].to_numpy(), np.diff(offsets))
    windows = np.flatnonzero(suffix_lengths >= length)
    buckets = compute_bucket_pointers(data, suffix_lengths, length)[windows]
    rows, starts = symbols.locate(
        windows[np.bincount(buckets, copies[windows])[buckets] > 1]
    )

    run_offsets = np.flatnonzero(
        changes(rows) | changes(starts - np.arange(len(starts)))
    )
    ends = starts[run_offsets] + np.diff(run_offsets, append=len(starts)) + length - 1
    return [
        *batch.select(["anchor", "digest"]).take(rows[run_offsets]).columns,
        starts[run_offsets],
        ends,
    ]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    spans = [
        merge_spans((span["from"], span["to"]) for span in doc_spans or ())
        for doc_spans in batch["spans"].to_pylist()
    ]
    return [
        batch["doc_id"],
        list(map(len, texts)),
        spans,
        list(map(cut_out, texts, spans)),
    ]
