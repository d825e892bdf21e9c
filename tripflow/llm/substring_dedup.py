"""Cross-document passage deduplication using a compacted de Bruijn graph.

Each k-word window is an edge from its first k - 1 words to its last k - 1, and each text is a walk
along these edges. Two edges belong to the same non-branching path if every walk through the first
continues to the second and no other walk enters the second. A repeated path produces one row per
visit, and matches are verified by re-reading the words at each visit's position.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh128_digest

from tripflow.llm.anchors import AnchorScheme, word_symbols
from tripflow.llm.batches import (
    Columns,
    changes,
    cut_out,
    extract_byte_ranges,
    expand_ranges,
    flatten_to_bytes,
    map_chunks,
    map_groups,
    merge_spans,
    find_word_bounds,
)
from tripflow.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    build_identity_columns,
    text_bytes,
)
from tripflow.scratch import Materializer, materialize, workspace

# Walks are split by edge hash (content-defined chunking), so near-duplicates share most walks.
_MEAN_WALK_EDGES = 24
_SPAN_COLUMNS = ["start", "end", "source_id", "source_start"]
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " spans array<struct<start: int, end: int, source_id: long, source_start: int>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `kept` text, and the removed
    word `spans` with the document and position of their first occurrence. Spans may overlap. Words
    are split on ASCII whitespace and compared without normalization. Removing a word also removes
    its trailing whitespace. If `keep_layout` is false, remaining words are joined by single spaces.

    Rows with the same id, including duplicate rows, are not deduplicated against each other. Null
    ids sort last. No words are removed from null, empty or short texts. Task memory usage is
    proportional to the task's longest text.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.select(*build_identity_columns(), text_bytes())
    with workspace(docs.sparkSession, "passages") as store:
        # Edges without a shared anchor are unique, so skipping them only splits the walks there.
        anchor_scheme = AnchorScheme(word_symbols, window, max(2 * window // 5, 1))
        occurrences = store(
            map_chunks(
                anchor_scheme.with_shared_runs(texts, store),
                partial(_extract_walks, anchor_scheme),
                f"{KEY_SCHEMA}, offset int, wording binary, text binary",
            )
        )
        walks = store(_deduplicate_walks(occurrences))
        visits = store(_find_path_visits(walks, window, store))
        spans = _spans_by_document(
            occurrences, walks, store(_resolve_span_sources(visits, window, store))
        )
        spans = materialize(spans, "repeated-passages")
    remove_spans = partial(_remove_spans, keep_layout)
    result = map_chunks(
        texts.join(spans, KEY_COLUMNS, "left"), remove_spans, _RESULT_SCHEMA
    )
    return result.withColumn("kept", F.col("kept").cast("string"))


def _extract_walks(anchor_scheme: AnchorScheme, chunk: pa.RecordBatch) -> Columns:
    """Split shared runs into walks, each with its word `offset`, text hash (`wording`) and text."""
    symbols, runs = anchor_scheme.shared_runs(chunk)
    steps = expand_ranges(symbols.offsets[runs.row] + runs.start, runs.count)
    is_hash_boundary = (
        symbols.gram_hashes(anchor_scheme.window)[steps] >> 32
    ) % _MEAN_WALK_EDGES == 0
    follows_gap = changes(steps - np.arange(len(steps))) | changes(
        runs.row.repeat(runs.count)
    )
    walk_starts = np.flatnonzero(is_hash_boundary | follows_gap)
    last_words = (
        steps[walk_starts]
        + np.diff(walk_starts, append=len(steps))
        + anchor_scheme.window
        - 2
    )

    data, offsets = flatten_to_bytes(chunk["text"])
    word_starts, word_ends = find_word_bounds(data, offsets)
    texts = extract_byte_ranges(
        data, word_starts[steps[walk_starts]], word_ends[last_words]
    )
    rows, positions = symbols.locate(steps[walk_starts])
    return [
        *chunk.select(KEY_COLUMNS).take(rows).columns,
        positions,
        [*map(xxh128_digest, texts)],
        texts,
    ]


def _deduplicate_walks(occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct walk, with its first occurrence and its count as `copies`."""
    first_occurrence = F.min(F.struct("id", "offset", "text")).alias("first")
    return (
        occurrences.groupBy("wording")
        .agg(first_occurrence, F.count("*").alias("copies"))
        .select(
            "wording",
            "first.*",
            "copies",
            F.monotonically_increasing_id().alias("walk"),
        )
    )


def _explode_walk_steps(window: int, walks: pa.RecordBatch) -> Columns:
    """Return one row per walk step, with its edge and the previous edge (0 for the first step)."""
    symbols = word_symbols(walks["text"])
    starts = symbols.window_starts(window)
    edges = symbols.gram_hashes(window)[starts].view(np.int64)
    rows, steps = symbols.locate(starts)
    previous_edges = np.where(steps > 0, np.roll(edges, 1), 0)
    return [
        *walks.select(["walk", "copies"]).take(rows).columns,
        steps,
        edges,
        previous_edges,
    ]


def find_path_heads(steps: DataFrame, store: Materializer) -> DataFrame:
    """Return the first `edge` of each maximal non-branching path and whether it is `repeated`.

    An edge continues a path if it always follows the same edge and both occur equally often.
    """
    has_single_predecessor = (F.min("previous") == F.max("previous")) & (
        F.min("previous") != 0
    )
    traversal_count = F.sum("copies")
    predecessor = F.when(has_single_predecessor, F.min("previous"))
    with workspace(steps.sparkSession, "edges") as temp_store:
        edges = temp_store(
            steps.groupBy("edge").agg(
                traversal_count.alias("uses"), predecessor.alias("previous")
            )
        )
        predecessor_counts = edges.select(F.col("edge").alias("previous"), "uses")
        branch_heads = edges.dropna().join(
            predecessor_counts, ["previous", "uses"], "left_anti"
        )
        heads = edges.filter(F.col("previous").isNull()).unionByName(branch_heads)
        return store(heads.select("edge", (F.col("uses") > 1).alias("repeated")))


def _find_path_visits(walks: DataFrame, window: int, store: Materializer) -> DataFrame:
    """Split walks at path heads and hash the words of each visit to a repeated path."""
    steps = map_chunks(
        walks.select("walk", "copies", "text"),
        partial(_explode_walk_steps, window),
        "walk long, copies long, step int, edge long, previous long",
    )
    split_points = (
        steps.join(find_path_heads(steps, store), "edge")
        .repartition("walk")
        .groupBy("walk")
        .agg(
            F.collect_list("step").alias("cuts"),
            F.collect_list(F.when(F.col("repeated"), F.col("step"))).alias("repeated"),
        )
    )
    return map_chunks(
        walks.select("walk", "id", "offset", "text").join(split_points, "walk"),
        partial(_hash_visits, window),
        "walk long, id long, offset int, start int, end int, digest binary",
    )


def _hash_visits(window: int, walks: pa.RecordBatch) -> Columns:
    visits, digests = [], []
    columns = (walks[name].to_pylist() for name in ("text", "cuts", "repeated"))
    for row, (text, split_points, repeated_starts) in enumerate(zip(*columns)):
        words = text.split()
        next_split = dict(pairwise([*sorted(split_points), len(words) - window + 1]))
        for start in repeated_starts:
            end = next_split[start] + window - 1
            visits.append((row, start, end))
            digests.append(xxh128_digest(b" ".join(words[start:end])))
    rows, starts, ends = np.array(visits, np.int64).reshape(-1, 3).T
    return [
        *walks.select(["walk", "id", "offset"]).take(rows).columns,
        starts,
        ends,
        digests,
    ]


def _resolve_span_sources(
    visits: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Return each walk's spans with the location where the same words first occur in the corpus.

    The 64-bit edge hashes can collide in a large corpus. Matching on the 128-bit digest of the
    words eliminates those false positives.
    """
    position = F.col("offset") + F.col("start")
    first_occurrence = F.min(
        F.struct(F.col("id").alias("source_id"), position.alias("source_start"))
    )
    sources = store(
        visits.groupBy("digest")
        .agg(first_occurrence.alias("first"))
        .select("digest", "first.*")
    )
    return map_groups(
        visits.join(sources, "digest").select("walk", *_SPAN_COLUMNS),
        "walk",
        partial(_merge_adjacent_visits, window),
        "walk long, start int, end int, source_id long, source_start int",
        chunk_rows=2**13,
    )


def _merge_adjacent_visits(window: int, visits: pa.RecordBatch) -> Columns:
    """Merge visits that are consecutive in both their walk and their source into one span."""
    sorted_visits = visits.sort_by([("walk", "ascending"), ("start", "ascending")])
    walk, start, end, source_id, source_start = (
        column.to_numpy() for column in sorted_visits.columns
    )
    is_boundary = changes(walk) | changes(source_id) | changes(source_start - start)
    first_idx = np.flatnonzero(is_boundary | (start != np.roll(end, 1) - window + 1))
    ends = np.maximum.reduceat(end, first_idx)
    return [
        walk[first_idx],
        start[first_idx],
        ends,
        source_id[first_idx],
        source_start[first_idx],
    ]


def _spans_by_document(
    occurrences: DataFrame, walks: DataFrame, spans: DataFrame
) -> DataFrame:
    def to_doc_offset(col_name: str) -> Column:
        return (F.col("offset") + F.col(col_name)).alias(col_name)

    span = F.struct(
        to_doc_offset("start"), to_doc_offset("end"), "source_id", "source_start"
    )
    return (
        occurrences.join(spans.join(walks.select("walk", "wording"), "walk"), "wording")
        .filter(F.col("id") > F.col("source_id"))
        .repartition(*KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(F.collect_set(span).alias("spans"))
    )


def _merge_adjacent_spans(doc_spans: list[dict]) -> list[tuple[int, int, int, int]]:
    """Merge a document's spans that were split only by a walk boundary."""
    merged: list[tuple[int, int, int, int]] = []
    for start, end, source_id, source_start in sorted(
        tuple(span.values()) for span in doc_spans
    ):
        if merged and start <= merged[-1][1]:
            previous_start = merged[-1][0]
            if merged[-1][2:] == (source_id, source_start - start + previous_start):
                start = previous_start
                source_start = merged.pop()[3]
        merged.append((start, end, source_id, source_start))
    return merged


def _remove_spans(keep_layout: bool, chunk: pa.RecordBatch) -> Columns:
    data, offsets = flatten_to_bytes(chunk["text"])
    word_starts, _ = find_word_bounds(data, offsets)
    first_words = np.searchsorted(word_starts, offsets)
    spans = [
        _merge_adjacent_spans(doc_spans or [])
        for doc_spans in chunk["spans"].to_pylist()
    ]
    texts, removed_counts = chunk["text"].to_pylist(), [0] * len(chunk)
    for row, doc_spans in enumerate(spans):
        if merged := merge_spans(span[:2] for span in doc_spans):
            doc_word_starts = word_starts[first_words[row] : first_words[row + 1]]
            byte_offsets = np.append(doc_word_starts, offsets[row + 1]) - offsets[row]
            texts[row] = cut_out(texts[row], byte_offsets[np.array(merged)].tolist())
            removed_counts[row] = sum(end - start for start, end in merged)
    if not keep_layout:
        texts = [b" ".join(text.split()) for text in texts]
    return [chunk["doc_id"], np.diff(first_words), removed_counts, spans, texts]
