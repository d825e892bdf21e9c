"""Credential detection using regex patterns and compression-based novelty scores.

Identifiers and placeholders consist of words that also appear nearby or in other code, so they
compress well once the compressor has seen those words. Random keys cannot be compressed below their
entropy regardless of context, which makes it possible to detect formats that no pattern covers.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import Columns, map_chunks
from tripflow.llm.documents import text_bytes

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

# Common identifier and placeholder words, included in the dictionary regardless of the corpus.
_CODE_WORDS = """access account admin application args authentication authorization backend bearer
    cache change client cloud config configuration connection context create credentials current
    data database default development dummy encryption environ environment example factory field
    file from generate getenv google handler hash header here insert instance internal load local
    login manager master model name object options params password path placeholder private
    process production properties provider public random read redacted refresh replace request
    resolve response sample secret secure self server service session settings signing storage
    store string system test this token update user username validate value variable with your"""

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

_LONG_KEYWORDS = (
    "password|passwd|passphrase|secret|token|credential|apikey|authorization|bearer"
)
_SHORT_KEYWORDS = "key|pwd|auth"
_SENSITIVE_WORD_PATTERN = re.compile(
    rf"(?i:{_LONG_KEYWORDS}) | (?: (?<![A-Za-z]) | (?=[A-Z][a-z]) ) (?i:{_SHORT_KEYWORDS}) (?![a-z])",
    re.ASCII | re.VERBOSE,
)
_LONG_STRING_PATTERN = re.compile(r"(?<![\w+/.-])[\w+/.-]{16,}+={0,2}", re.ASCII)
# A statement continues after one of these suffixes, then through lines matching the block pattern.
_CONTINUATION_SUFFIXES = (*":=,([{|>+-\\", '"""', "'''")
_BLOCK_LINE_PATTERN = re.compile(
    r"""[\t\x20] | \r?$ | [-"'] | [\w+/.-]++={0,2}\r?$ | (?:Proc-Type|DEK-Info|Version|Comment):""",
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_PREFILTER_PATTERN = f"(?i:{_LONG_KEYWORDS}|{_SHORT_KEYWORDS})|{_ACCESS_KEY_PATTERN.pattern}|{_HEX_PATTERN.pattern}"

# Stripped before compression so that separators do not inflate the novelty score.
_IDENTIFIER_SEPARATORS = b"_.-"
# Pad the input because the compressor does not search its last bytes for matches.
_TRAILING_PADDING = b"\n" * 16


@dataclass(frozen=True)
class NoveltyRules:
    """Settings for novelty scoring.

    `min_novelty` is the reporting threshold, as a fraction of a random string's compressed size.
    """

    min_novelty: float = 0.95
    context_chars: int = 512
    dictionary_words: int = 2000


def scan_secrets(docs: DataFrame, rules: NoveltyRules = NoveltyRules()) -> DataFrame:
    """Return each row's `doc_id` and the `spans` (`kind`, `start`, `end`) of detected secrets.

    Spans are sorted by start, then in `KINDS` order. Offsets are in code points and ends are
    exclusive. Spans of different kinds may overlap:

    - `assign`: a full assignment of six or more characters to a sensitive name.
    - `access`: a cloud access key id.
    - `hex`: 24 or more lowercase hex digits.
    - `novel`: a string of 16 or more characters that follows a sensitive keyword, on the same line
      or in the block that line opens, and that zstandard cannot compress given the surrounding
      text and an identifier dictionary.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are scanned
    individually, so null and duplicate ids are allowed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    dictionary = build_identifier_dictionary(texts, rules)
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_chunks(texts, partial(_scan_chunk, dictionary, rules), schema)


def build_identifier_dictionary(texts: DataFrame, rules: NoveltyRules) -> bytes:
    """Build a compression dictionary from frequent candidate-context words and common code words.

    Each word is included in upper, lower and title case.
    """

    def extract_contexts(chunk: pa.RecordBatch) -> Columns:
        candidates_per_doc = (
            _find_candidates(text, rules.context_chars)
            for text in _prefilter_texts(chunk)
        )
        return [
            [context for candidates in candidates_per_doc for _, context in candidates]
        ]

    tokens = F.regexp_extract_all(
        "context", F.lit("[A-Za-z][a-z]{3,23}|[A-Z]{4,24}"), 0
    )
    top_words = (
        map_chunks(texts, extract_contexts, "context string")
        .distinct()
        .select(F.explode(F.array_distinct(F.transform(tokens, F.lower))).alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "word")
        .take(rules.dictionary_words)
    )
    # Put the most common words last, where back-references are cheapest to encode.
    words = [row["word"] for row in reversed(top_words)] + _CODE_WORDS.split()
    return "".join(word.upper() + word + word.title() for word in words).encode()


def score_novelty(value: str, context: str, dictionary: bytes) -> float:
    """Return the bits `value` adds to the compressed context, relative to a random equivalent."""

    def compressed_size(text: str) -> int:
        normalized = text.encode().translate(None, _IDENTIFIER_SEPARATORS)
        return len(
            _build_compressor(dictionary).compress(normalized + _TRAILING_PADDING)
        )

    bits_per_character = 4 if re.fullmatch("[0-9A-Fa-f-]+", value) else 6
    return (
        8
        * (compressed_size(context + value) - compressed_size(context))
        / (bits_per_character * len(value))
    )


@lru_cache(maxsize=1)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        9,
        source_size=1024,
        dict_size=len(dictionary),
        min_match=4,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


def _prefilter_texts(chunk: pa.RecordBatch) -> list[str]:
    """Decode the texts, replacing those that no pattern can match with empty strings."""
    may_match = pc.match_substring_regex(chunk["text"], _PREFILTER_PATTERN)
    texts = pc.if_else(may_match, chunk["text"], b"").to_pylist()
    return [text.decode(errors="replace") for text in texts]


def _find_sensitive_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans from each sensitive keyword to the end of its line or of the block it opens.

    A block is a list, an indented value or the body of a key. Spans do not overlap.
    """

    def find_line_end(pos: int) -> int:
        return text.find("\n", pos) + 1 or len(text)

    end = 0
    while match := _SENSITIVE_WORD_PATTERN.search(text, end):
        start = match.end()
        end = find_line_end(match.end())
        in_block = False
        while end < len(text) and (
            text[start:end].rstrip().endswith(_CONTINUATION_SUFFIXES)
            or (in_block and _BLOCK_LINE_PATTERN.match(text, end))
        ):
            start = end
            end = find_line_end(end)
            in_block = True
        yield match.end(), end


def _find_candidates(
    text: str, context_chars: int
) -> Iterator[tuple[tuple[int, int], str]]:
    """Yield the span and surrounding context of each candidate secret.

    Candidates and their quoted copies are removed from the context. Otherwise, a key that appears
    twice would compress against its duplicate and go undetected.
    """
    sensitive_spans = _find_sensitive_spans(text)
    spans = [
        match.span()
        for bounds in sensitive_spans
        for match in _LONG_STRING_PATTERN.finditer(text, *bounds)
    ]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    removed_chars = 0
    for start, end in spans:
        value = text[start:end]
        pos = start - removed_chars
        context = remaining_text[max(pos - context_chars, 0) : pos + context_chars]
        yield (start, end), context.replace(f'"{value}', "").replace(f"'{value}", "")
        removed_chars += end - start


def _find_secret_spans(
    text: str, dictionary: bytes, rules: NoveltyRules
) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span()
    yield from (
        ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (("hex", *match.span()) for match in _HEX_PATTERN.finditer(text))
    for (start, end), context in _find_candidates(text, rules.context_chars):
        if score_novelty(text[start:end], context, dictionary) >= rules.min_novelty:
            yield "novel", start, end


def _scan_chunk(
    dictionary: bytes, rules: NoveltyRules, chunk: pa.RecordBatch
) -> Columns:
    spans_per_doc = (
        _find_secret_spans(text, dictionary, rules) for text in _prefilter_texts(chunk)
    )
    return [
        chunk["doc_id"],
        [sorted(spans, key=lambda span: span[1]) for spans in spans_per_doc],
    ]
