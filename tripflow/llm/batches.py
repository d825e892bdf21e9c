"""Running NumPy over the Arrow batches of a task, a small chunk at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[object]

_CHUNK_BYTES = 2**18


def changes(values: np.ndarray) -> np.ndarray:
    """True at the first value, and at each that differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """For each element of the flattened `lists`, the row that it belongs to."""
    return np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, as maximal spans in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def cut_out(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """`text` without the given ascending, disjoint spans."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    whole = data.tobytes()
    return [whole[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `texts` end to end, and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of `flat_bytes` start and end. No word spans two texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(in_word & ~joined[:-1]),
        np.flatnonzero(in_word & ~joined[1:]) + 1,
    )


def text_chunks(batches: Batches) -> Batches:
    """Cut batches so that each holds little `text`. A long text stays whole."""
    for batch in batches:
        _, offsets = flatten_to_bytes(batch["text"])
        firsts = np.flatnonzero(changes(offsets[:-1] // _CHUNK_BYTES))
        for start, end in pairwise([*firsts, batch.num_rows]):
            yield batch.slice(start, end - start)


def make_group_chunker(key: str, rows: int) -> Callable[[Batches], Batches]:
    """Cut batches that are sorted by a numeric `key` to about `rows`, never within one key."""

    def chunks(batches: Batches) -> Batches:
        rest = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*rest, batch])
            firsts = np.flatnonzero(changes(batch[key].to_numpy()))
            cuts = firsts[changes(firsts // rows)]
            for start, end in pairwise(cuts):
                yield batch.slice(start, end - start)
            rest = [batch.slice(cuts[-1])]
        yield from rest

    return chunks


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunks: Callable[[Batches], Batches] = text_chunks,
) -> DataFrame:
    """Turn each chunk of `rows` into columns, given as arrays or lists in the order of `schema`."""
    ship_library(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            columns = zip(compute(chunk), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.record_batch(arrays, schema=fields)

    return rows.mapInArrow(run, struct)


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Like `map_chunks`, where a chunk is several whole groups of `key`, each of bounded size."""
    grouped = rows.repartition(key).sortWithinPartitions(key)
    return map_chunks(grouped, compute, schema, make_group_chunker(key, chunk_rows))
