"""Restore words obfuscated with leetspeak, spacing or repeated characters.

The observed text is modeled as the output of a noisy channel. Each character has a few candidate
decodings with associated costs, which together form a lattice. The Viterbi algorithm finds the most
likely path given those costs and a character language model trained on the corpus.

The model keeps every n-gram in the corpus. Its 29-symbol alphabet limits it to 22 million n-grams,
or 255 MB, regardless of corpus size.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched
from math import inf, log
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import Batches, Columns, map_chunks, text_chunks
from tripflow.llm.documents import text_bytes, text_or_empty

NGRAM_ORDER = 5

# Substitutions only produce the letters a to z, so the model needs just one symbol for all accented
# Latin letters and one for all other scripts.
_ACCENTED, _FOREIGN = "^", "?"
_ALPHABET = f" {ascii_lowercase}{_ACCENTED}{_FOREIGN}"
_CHAR_FOLDING_RULES = {
    "[\u00df-\u024f\u1e00-\u1eff]": _ACCENTED,
    f"[^{_ALPHABET}]": _FOREIGN,
}
# N-grams are encoded as integers with one digit per symbol. Zero is unused, so n-grams of different
# lengths cannot collide.
_BASE = len(_ALPHABET) + 1
_DIGITS = (digits + ascii_lowercase)[1:_BASE]

# Digits, symbols and Cyrillic homoglyphs, mapped to the letters they can represent.
_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# Characters inserted between letters, including invisible ones.
_SEPARATORS = "_.*-\u00ad\u200b\u200c\u200d"

# Channel costs, as negative natural log probabilities.
_SUBSTITUTION_COST = 2.0
_SUBSTITUTION_AS_BREAK_COST = 5.0
_SEPARATOR_COST = 1.0
_REPEAT_COST = 1.0
# Double letters are treated as normal spelling unless their model cost exceeds this threshold.
_UNUSUAL_DOUBLE_COST = 6.0

_SPACED_LETTERS = re.compile(r"[\s\"'(][\w$@!](?: {1,2}[\w$@!](?![\w$@])){2,}")
_OUTER_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
_LETTERS = re.compile(r"[^\W\d_]+")
_DOUBLE_CHAR = re.compile(r"(.)\1")
_LONG_RUN = re.compile(r"(.)\1{2,}")
_AMBIGUOUS_CHARS = re.compile(
    rf"[{re.escape(''.join(_SUBSTITUTIONS) + _SEPARATORS)}]|(.)\1\1"
)
_LATIN = re.compile("[a-z]")
_CACHE_SIZE = 2**18
_CHUNKS_PER_AGGREGATION = 32


def _normalize_and_pad(word: Column) -> Column:
    """Map a word to the model's alphabet and pad it with spaces. ASCII words are only lowercased."""
    folded = lowered = F.lower(word)
    for pattern, symbol in _CHAR_FOLDING_RULES.items():
        folded = F.regexp_replace(folded, pattern, symbol)
    is_ascii = F.length(word) == F.octet_length(word)
    return F.concat(F.lit(" "), F.when(is_ascii, lowered).otherwise(folded), F.lit(" "))


def _preaggregate_token_counts(docs: DataFrame) -> DataFrame:
    """Count space-delimited tokens per chunk of about 8 MB, without a shuffle.

    Returns `text` and `count` columns. Frequent words make up most of a text, and pre-aggregating
    means they are split into n-grams only once per chunk.
    """

    def iter_chunks(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(
                pa.concat_batches,
                batched(text_chunks([batch]), _CHUNKS_PER_AGGREGATION),
            )

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        return pc.split_pattern(chunk["text"], " ").flatten().value_counts().flatten()

    return map_chunks(
        docs.select(text_bytes()), count_tokens, "text binary, count long", iter_chunks
    )


def _count_windows(docs: DataFrame) -> DataFrame:
    """Count each `gram` of exactly `NGRAM_ORDER` symbols. Shorter padded words are kept whole."""
    words = F.regexp_extract_all(text_or_empty(), F.lit(r"\p{L}+"), 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("word") - NGRAM_ORDER + 1, F.lit(1))
    )
    # Each symbol is one byte, so slice as binary. String slicing would rescan the word per window.
    return (
        _preaggregate_token_counts(docs)
        .select(F.explode(words).alias("word"), "count")
        .withColumn("word", _normalize_and_pad(F.col("word")).cast("binary"))
        .withColumn("start", F.explode(starts))
        .withColumn(
            "gram", F.substring("word", F.col("start"), NGRAM_ORDER).cast("string")
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def count_character_ngrams(docs: DataFrame) -> DataFrame:
    """Count each `gram` of up to `NGRAM_ORDER` symbols across all space-padded words.

    Only window counts, which are bounded by the alphabet, are shuffled, never the vocabulary. Every
    n-gram is a prefix of either a window or a suffix of a word's last window.
    """
    suffixes = F.regexp_extract_all("gram", F.lit("(?=(.{2,}))."), 1)
    expanded_windows = F.when(F.col("gram").endswith(" "), suffixes).otherwise(
        F.array("gram")
    )
    prefixes = F.array_distinct(
        F.array(*(F.left("gram", F.lit(n + 1)) for n in range(NGRAM_ORDER)))
    )
    ngram_counts = _count_windows(docs)
    for ngrams in (expanded_windows, prefixes):
        ngram_counts = ngram_counts.select(F.explode(ngrams).alias("gram"), "count")
    return ngram_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def train_restorer(docs: DataFrame) -> "Restorer":
    """Train a `Restorer` on all character n-grams in `docs`, without sampling or pruning."""
    code = (
        F.conv(F.translate("gram", _ALPHABET, _DIGITS), _BASE, 10)
        .cast("int")
        .alias("code")
    )
    ngrams = (
        count_character_ngrams(docs).select(code, "count").toArrow().sort_by("code")
    )
    codes = ngrams["code"].to_numpy()
    counts = ngrams["count"].to_numpy()
    return Restorer(
        np.insert(codes, 0, 0), np.insert(counts, 0, counts[codes < _BASE].sum())
    )


@lru_cache(maxsize=2**12)
def _encode_char(char: str) -> int:
    for pattern, symbol in _CHAR_FOLDING_RULES.items():
        char = re.sub(pattern, symbol, char)
    return _ALPHABET.index(char) + 1


@lru_cache(maxsize=2**12)
def readings(char: str, repeats_previous: bool) -> list[tuple[str, float]]:
    """Return a character's candidate decodings (letter, word break or deletion) and their costs."""
    letters = _SUBSTITUTIONS.get(char, "")
    candidates = [
        (letter, _SUBSTITUTION_COST + log(len(letters))) for letter in letters
    ]
    if char.isalpha():
        candidates.append((char, 0.0))
    elif char in _SEPARATORS:
        candidates += [(" ", 0.0), ("", _SEPARATOR_COST)]
    else:
        candidates.append((" ", _SUBSTITUTION_AS_BREAK_COST if letters else 0.0))
    return candidates + [("", _REPEAT_COST)] * repeats_previous


@dataclass(frozen=True, eq=False)
class Restorer:
    """A Viterbi decoder backed by an interpolated character n-gram model.

    `codes` holds the n-gram codes in ascending order, starting with the empty n-gram, and `counts`
    holds their frequencies. `trust` is the interpolation weight given to each higher order.
    """

    codes: np.ndarray
    counts: np.ndarray
    trust: float = 0.85

    def restore(self, text: str) -> str:
        """Return the most likely original words, lowercased and joined by single spaces."""
        text = " " + unicodedata.normalize("NFKC", text).lower()
        text = _SPACED_LETTERS.sub(
            lambda match: " " + match[0][1:].replace(" ", "_"), text
        )
        return " ".join(filter(None, map(self._restore_cached, text.split())))

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the last character given the preceding ones."""
        probability, code = 1e-4, 0
        for position, char in enumerate(reversed(ngram)):
            code += _encode_char(char) * _BASE**position
            if not (history_count := self._count_cached(code // _BASE)):
                break
            relative_freq = self._count_cached(code) / history_count
            probability = self.trust * relative_freq + (1 - self.trust) * probability
        return -log(probability)

    def decode(self, token: str) -> str:
        """Decode `token` along the lowest-cost lattice path.

        Each Viterbi state is the n-gram history within the current word.
        """
        paths: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        for prev_char, char in zip("\n" + token, token + " "):
            next_paths: dict[str, tuple[float, tuple | None]] = {}
            for history, (cost, backpointer) in paths.items():
                for candidate, channel_cost in readings(char, char == prev_char):
                    state = history
                    total_cost = cost + channel_cost
                    next_backpointer = backpointer
                    if candidate and history + candidate != "  ":
                        total_cost += self._cost_cached(history + candidate)
                        state = (
                            " "
                            if candidate == " "
                            else (history + candidate)[1 - NGRAM_ORDER :]
                        )
                        next_backpointer = (backpointer, candidate)
                    if total_cost < next_paths.get(state, (inf,))[0]:
                        next_paths[state] = (total_cost, next_backpointer)
            paths = next_paths
        chars, backpointer = [], paths[" "][1]
        while backpointer:
            backpointer, char = backpointer
            chars.append(char)
        return "".join(reversed(chars)).rstrip()

    def _count(self, code: int) -> int:
        codes = self.codes.data
        index = bisect_left(codes, code, hi=len(codes) - 1)
        return int(self.counts[index]) if codes[index] == code else 0

    def _restore_token(self, token: str) -> str:
        """Restore a single token. Most tokens are unambiguous and skip the Viterbi search."""
        token = token.strip(_OUTER_PUNCTUATION)
        if (
            _AMBIGUOUS_CHARS.search(token) or self._has_odd_double(token)
        ) and _LATIN.search(token):
            return self.decode(_LONG_RUN.sub(r"\1\1\1", token))
        return token if token.isalpha() else " ".join(_LETTERS.findall(token))

    def _has_odd_double(self, token: str) -> bool:
        padded = f" {token}"
        for match in _DOUBLE_CHAR.finditer(padded):
            ngram = padded[max(match.end() - NGRAM_ORDER, 0) : match.end()]
            if self._cost_cached(ngram) > _UNUSUAL_DOUBLE_COST:
                return True
        return False

    @cached_property
    def _restore_cached(self) -> Callable[[str], str]:
        return lru_cache(_CACHE_SIZE)(self._restore_token)

    @cached_property
    def _cost_cached(self) -> Callable[[str], float]:
        return lru_cache(_CACHE_SIZE)(self.cost)

    @cached_property
    def _count_cached(self) -> Callable[[int], int]:
        return lru_cache(_CACHE_SIZE)(self._count)

    def __reduce__(self) -> tuple:
        return Restorer, (self.codes, self.counts, self.trust)
