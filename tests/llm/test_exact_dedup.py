"""Tests for byte-level and passage-level deduplication against brute-force implementations."""

from bisect import bisect_left
from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.anchors import find_anchor_runs, byte_symbols, word_symbols
from tripflow.llm.batches import flatten_to_bytes, make_group_chunker, find_word_bounds
from tripflow.llm.substring_dedup import find_path_heads, remove_repeated_passages
from tripflow.llm.suffix_dedup import compute_bucket_pointers, remove_repeated_bytes
from tripflow.scratch import materialize

SMALL_ALPHABET_TEXTS = st.lists(
    st.text("ab\0 \n", max_size=40).map(str.encode), max_size=6
)


def make_overlapping_rows():
    """Return texts sharing exact and edited passages of varying length, about half with a common line."""
    rng = Random(1)
    source_words = generate_text("shared", 400).split()
    rows = [(n, generate_text("copy", 50)) for n in range(200, 230)]
    for n in range(120):
        start = rng.randrange(300)
        passage = source_words[start : start + rng.choice([5, 12, 13, 14, 30, 100])]
        passage[rng.randrange(len(passage))] += rng.choice(["", "", "x"])
        common_line = generate_text("line", 16) * (n % 2)
        parts = [
            generate_text(n, 9),
            *passage,
            generate_text(-n, 3),
            common_line,
            generate_text((n,), 4),
        ]
        rows.append((119 - n, rng.choice([" ", " ", "\n", "\t "]).join(parts)))
    # In the long edge-case document, these words cross the first processing block boundary.
    rows.append((301, " ".join(generate_text("long", 50_000).split()[43_000:45_000])))
    return rows + [(300, "ab" * 300), (None, generate_text("copy", 50))]


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS, st.integers(1, 30))
def test_bucket_pointers_match_suffix_array_ranks(texts, depth):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    sorted_prefixes = sorted(suffix[:depth] for suffix in suffixes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    suffix_lengths = np.array([*map(len, suffixes)], int)
    pointers = compute_bucket_pointers(data, suffix_lengths, depth)
    assert pointers.tolist() == [
        bisect_left(sorted_prefixes, suffix[:depth]) for suffix in suffixes
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS, st.integers(1, 6), st.integers(0, 8), st.integers(1, 50))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size, extra_length, block_size
):
    window_size = ngram_size + extra_length
    anchors = {}
    covered = []
    with patch("tripflow.llm.anchors._WORK_BLOCK", block_size):
        runs = find_anchor_runs(
            byte_symbols(pa.array(texts, pa.binary())), window_size, ngram_size
        )
    for row, run_start, count, anchor, _ in zip(*runs):
        for start in range(run_start, run_start + count):
            covered.append((row, start))
            assert (
                anchors.setdefault(texts[row][start : start + window_size], anchor)
                == anchor
            )
    assert covered == [
        (row, n) for row, t in enumerate(texts) for n in range(len(t) - window_size + 1)
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS)
def test_words_do_not_cross_document_boundaries(texts):
    data, offsets = flatten_to_bytes(pa.array([b"skipped", *texts], pa.binary())[1:])
    words = [
        data[start:end].tobytes()
        for start, end in zip(*find_word_bounds(data, offsets))
    ]
    assert words == [word for text in texts for word in text.split()]
    with patch("tripflow.llm.anchors._WORK_BLOCK", 7):
        hashes = word_symbols(pa.array(texts, pa.binary())).values
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_chunker_keeps_groups_intact_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4, 4, 5])
    ]
    chunks = [
        chunk["key"].to_pylist()
        for chunk in make_group_chunker("key", 2)(iter(batches))
    ]
    assert sum(chunks, []) == [1, 1, 2, 2, 2, 2, 3, 4, 4, 5]
    assert len(chunks) > 2 and sum(len(set(chunk)) for chunk in chunks) == 5


@pytest.mark.parametrize("length, bucket_pieces", [(200, 512), (48, 2)])
def test_repeated_bytes_match_brute_force(spark, length, bucket_pieces):
    rows = make_overlapping_rows() + make_edge_case_rows()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        t[n : n + length] for _, t in texts for n in range(len(t) - length + 1)
    )
    expected = Counter()
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), int)
        for start in range(len(text) - length + 1):
            removal_mask[start : start + length] |= (
                window_counts[text[start : start + length]] > 1
            )
        span_bounds = np.flatnonzero(
            np.diff(removal_mask, prepend=0, append=0)
        ).tolist()
        expected[
            doc_id,
            len(text),
            np.frombuffer(text, np.uint8)[removal_mask == 0].tobytes(),
            *span_bounds,
        ] += 1

    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = remove_repeated_bytes(docs, length, bucket_pieces).collect()
    actual = (
        (r.doc_id, r.n_bytes, bytes(r.kept), *(n for s in r.spans for n in s))
        for r in result
    )
    assert Counter(actual) == expected


@pytest.mark.parametrize("window", [13, 3])
def test_repeated_passages_match_brute_force_and_reference_their_sources(spark, window):
    rows = make_overlapping_rows() + make_edge_case_rows()
    texts = [
        (2**63 if row[0] is None else row[0], (row[1] or "").encode()) for row in rows
    ]
    first_id_by_window, expected = {}, Counter()
    for doc_id, text in sorted(texts):
        words = text.split()
        removal_mask = np.zeros(len(words), bool)
        for start in range(len(words) - window + 1):
            first_id = first_id_by_window.setdefault(
                tuple(words[start : start + window]), doc_id
            )
            removal_mask[start : start + window] |= first_id < doc_id
        retained_words = (
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        expected[
            None if doc_id == 2**63 else doc_id,
            len(words),
            removal_mask.sum(),
            *retained_words,
        ] += 1

    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = remove_repeated_passages(docs, window).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_removed, *r.kept.encode().split()) for r in result
    )
    assert Counter(actual) == expected
    words = {doc_id: text.split() for doc_id, text in texts if 0 <= doc_id < 2**63}
    for row in (row for row in result if row.doc_id in words):
        for start, end, source_id, source_start in (
            span for span in row.spans if span.source_id in words
        ):
            assert (
                words[row.doc_id][start:end]
                == words[source_id][source_start : source_start + end - start]
            )


def test_removes_long_passage_as_one_span_and_preserves_surrounding_whitespace(spark):
    passage = generate_text("passage", 500)
    docs = make_documents_df(
        spark, [(1, f"one two {passage}"), (2, f"Title\n\n{passage}\n the\tend ")]
    )
    second_doc = remove_repeated_passages(docs).filter("doc_id = 2").first()
    assert (second_doc.spans, second_doc.kept) == (
        [(1, 501, 1, 2)],
        "Title\n\nthe\tend ",
    )


def test_paths_begin_only_where_walks_start_branch_or_merge(spark):
    walks = [[1, 2, 3, 4, 5], [1, 2, 3, 6, 7], [8, 9, 7]]
    transitions = [
        (edge, previous, 1)
        for walk in walks
        for previous, edge in zip([0, *walk], walk)
    ]
    graph = spark.createDataFrame(transitions, "edge long, previous long, copies long")
    assert collect_sorted_rows(find_path_heads(graph, materialize)) == [
        (1, True),
        (4, False),
        (6, False),
        (7, True),
        (8, False),
    ]
