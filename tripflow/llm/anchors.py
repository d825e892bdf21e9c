"""Find candidate duplicate windows in a corpus without emitting a row for every window.

A window's anchor is its minimizer, the n-gram with the smallest hash (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). Identical windows have the same
anchor, so a window whose anchor occurs only once cannot be a duplicate. Adjacent windows usually
share an anchor, so each run of such windows is stored as a single row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import (
    Columns,
    changes,
    expand_ranges,
    flatten_to_bytes,
    map_chunks,
    get_parent_indices,
    find_word_bounds,
)
from tripflow.llm.documents import KEY_COLUMNS, KEY_SCHEMA
from tripflow.scratch import Materializer, workspace

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)
_RUN_BLOCK_SIZE = 1024
# Longer texts are hashed in blocks of this many bytes or symbols to bound memory usage.
_WORK_BLOCK = 2**18


class EncodedTexts(NamedTuple):
    """Integer-encoded texts in one flat array, with their start offsets and a final end offset."""

    values: np.ndarray
    offsets: np.ndarray

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start of every window of `length` symbols that fits within one text."""
        return expand_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat positions to row indices and offsets within each row's text."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return rows, positions - self.offsets[rows]

    def gram_hashes(self, length: int) -> np.ndarray:
        """Return the rolling hash of every n-gram of `length` symbols in the flat array."""
        return _hash_ranges(self.values, slice(-length), slice(length, None))


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Each run spans `count` windows from `start` in text `row`. `sightings` is the number of distinct
    positions at which its windows select the `anchor`.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


@lru_cache(maxsize=2)
def _compute_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)


def _hash_ranges(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each range from prefix sums, then mix its bits."""
    tables = _compute_base_powers(max(len(values).bit_length(), 19))
    powers, inverses = (table[: len(values) + 1] for table in tables)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[1:], out=prefix_sums[1:])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_HASH_BASE)


def byte_symbols(texts: pa.Array) -> EncodedTexts:
    return EncodedTexts(*flatten_to_bytes(texts))


def word_symbols(texts: pa.Array) -> EncodedTexts:
    data, offsets = flatten_to_bytes(texts)
    starts, ends = find_word_bounds(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    for first, end in pairwise(
        [*np.flatnonzero(changes(starts // _WORK_BLOCK)), len(starts)]
    ):
        base = starts[first]
        word_slice = slice(first, end)
        block = data[base : ends[end - 1]]
        hashes[word_slice] = _hash_ranges(
            block, starts[word_slice] - base, ends[word_slice] - base
        )
    return EncodedTexts(hashes, np.searchsorted(starts, offsets))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def find_anchor_runs(
    symbols: EncodedTexts, window_size: int, ngram_size: int
) -> AnchorRuns:
    """Group windows into runs that share an anchor. Long runs, as in periodic text, are split."""
    values, offsets = symbols
    long_texts = np.flatnonzero(np.diff(offsets) > _WORK_BLOCK)
    splits = [
        split
        for row in long_texts
        for split in range(*offsets[row : row + 2], _WORK_BLOCK)
    ]
    block_runs = []
    for start, end in pairwise([0, *splits, len(values)]):
        block = values[start : end + window_size - 1]
        runs = _find_block_runs(
            EncodedTexts(block, (offsets - start).clip(0, len(block))),
            window_size,
            ngram_size,
        )
        block_runs.append(
            runs._replace(start=runs.start + (start - offsets[runs.row]).clip(0))
        )
    return AnchorRuns(*map(np.concatenate, zip(*block_runs)))


def _find_block_runs(
    symbols: EncodedTexts, window_size: int, ngram_size: int
) -> AnchorRuns:
    starts = symbols.window_starts(window_size)
    hashes = symbols.gram_hashes(ngram_size)
    anchor_indices = _sliding_argmin(hashes, window_size - ngram_size + 1)[starts]
    change_points = np.flatnonzero(changes(anchor_indices))
    anchors, (rows, positions) = hashes[anchor_indices[change_points]], symbols.locate(
        starts[change_points]
    )
    run_starts = np.flatnonzero(
        changes(anchors) | changes(rows) | changes(positions // _RUN_BLOCK_SIZE)
    )
    return AnchorRuns(
        row=rows[run_starts],
        start=positions[run_starts],
        count=np.diff(change_points[run_starts], append=len(starts)),
        anchor=anchors[run_starts].view(np.int64),
        sightings=np.diff(run_starts, append=len(change_points)),
    )


@dataclass(frozen=True)
class AnchorScheme:
    """A minimizer scheme with windows of `window` symbols and n-grams of `gram` symbols."""

    to_symbols: Callable[[pa.Array], EncodedTexts]
    window: int
    gram: int

    def with_shared_runs(
        self, texts: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return texts with runs whose anchor repeats in the corpus, listed in `run_starts`.

        These runs cover every occurrence of every duplicate window. Anchor counts are
        pre-aggregated before the shuffle, and both sides of the join are materialized so that Spark
        can split skewed partitions.
        """
        schema = f"{KEY_SCHEMA}, start int, anchor long"
        with workspace(texts.sparkSession, "anchors") as materialize_temp:
            runs = materialize_temp(
                map_chunks(texts.select(*KEY_COLUMNS, "text"), self._list_runs, schema)
            )
            anchor_counts = runs.groupBy("anchor").count()
            shared_anchors = materialize_temp(
                anchor_counts.filter(F.col("count") > 1).select("anchor")
            )
            runs_by_doc = (
                runs.join(shared_anchors, "anchor", "left_semi")
                .repartition(*KEY_COLUMNS)
                .groupBy(KEY_COLUMNS)
            )
            run_starts = materialize(
                runs_by_doc.agg(F.collect_set("start").alias("run_starts"))
            )
        return texts.select(*KEY_COLUMNS, "text").join(run_starts, KEY_COLUMNS)

    def shared_runs(self, chunk: pa.RecordBatch) -> tuple[EncodedTexts, AnchorRuns]:
        """Return the encoded texts and shared runs for a chunk of `with_shared_runs` output."""
        symbols = self.to_symbols(chunk["text"])
        run_starts = chunk["run_starts"]
        runs = find_anchor_runs(symbols, self.window, self.gram)
        is_shared_start = np.zeros(len(symbols.values), bool)
        is_shared_start[
            symbols.offsets[get_parent_indices(run_starts)]
            + run_starts.flatten().to_numpy()
        ] = True
        shared_mask = is_shared_start[symbols.offsets[runs.row] + runs.start]
        return symbols, AnchorRuns(*(field[shared_mask] for field in runs))

    def _list_runs(self, chunk: pa.RecordBatch) -> Columns:
        """Emit one row per run, or two if the anchor repeats within the run itself."""
        runs = find_anchor_runs(self.to_symbols(chunk["text"]), self.window, self.gram)
        run_indices = np.arange(len(runs.row)).repeat(np.minimum(runs.sightings, 2))
        keys = chunk.select(KEY_COLUMNS).take(runs.row[run_indices])
        return [*keys.columns, runs.start[run_indices], runs.anchor[run_indices]]
