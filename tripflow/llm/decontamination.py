"""Detect benchmark contamination, including copies with different numbers, names or units.

Texts are normalized to templates: "Ann walks 3 miles" and "Bob walks 12 km" both become
"<name> walks <number> <unit>". Corpus and benchmark windows are joined on their template hashes.
Matches with the same relative offset form an alignment, which counts only if it fills the item's
slots consistently. Windows are also joined on their lowercased tokens, so verbatim copies are found
regardless of their slots. No Python UDFs are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.documents import (
    KEY_COLUMNS,
    build_identity_columns,
    index_range,
    build_key_columns,
    let,
    text_or_empty,
    exclude_by_key,
)
from tripflow.scratch import materialize

# English words that map to the number and unit slots.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNITS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons pint pints cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees celsius fahrenheit""".split()
# Common English sentence openers, which are not treated as names when capitalized.
SENTENCE_OPENERS = (
    """a after an and as at but each find for he how i if in it on she that the then
    there they this to we what when where which who why you""".split()
)

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"
_NAME = "<name>"
_NUMBER = "<number>"
_UNIT = "<unit>"
_ITEM_COLUMNS = ["item_id", "form", "item_tokens"]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying an overlap as a leak.

    Matching windows of `window` tokens must cover at least `min_share` of an item or
    `enough_tokens` of its tokens. A shorter item is treated as a single window. Windows with fewer
    than `min_literals` non-slot tokens are only matched verbatim, since their templates would match
    anything. `min_consistency` is the minimum ratio of distinct slot values to distinct (item,
    document) value pairs; 1 requires each value to always have the same replacement.
    """

    window: int = 8
    min_literals: int = 3
    min_share: float = 0.7
    enough_tokens: int = 13
    min_consistency: float = 0.9
    broadcast_windows: int = 5_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the detected `leaks` for each row.

    `benchmark` must have `item_id` and `text` columns. `leaks` lists each matched item with its
    `coverage` and a `reparameterised` flag, set if it matched with different slot values. Case,
    punctuation and whitespace are ignored. Null and empty texts on either side never match, and an
    empty benchmark flags no rows. Duplicate rows and rows with null IDs are preserved; duplicate
    items count once. Texts are never truncated.
    """
    leaks = _compute_leaks(docs, benchmark, rules)
    docs_with_leaks = docs.select(build_identity_columns()).join(
        leaks, KEY_COLUMNS, "left"
    )
    return docs_with_leaks.select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags and return the rest unchanged."""
    return exclude_by_key(docs, _compute_leaks(docs, benchmark, rules))


def build_template(text: Column) -> Column:
    """Build a struct of lowercased `tokens` and their `shapes` (the token or a slot placeholder)."""

    def get_shape(raw_token: Column, token: Column) -> Column:
        # Tokens are either numeric or alphabetic, and digits sort before all letters.
        is_number = (token < "a") | token.isin(NUMBER_WORDS)
        is_name = (
            (raw_token != token)
            & (raw_token != F.upper(raw_token))
            & ~token.isin(SENTENCE_OPENERS)
        )
        return (
            F.when(is_number, _NUMBER)
            .when(token.isin(UNITS), _UNIT)
            .when(is_name, _NAME)
            .otherwise(token)
        )

    def build_struct(raw_tokens: Column, tokens: Column) -> Column:
        return F.struct(
            tokens.alias("tokens"),
            F.zip_with(raw_tokens, tokens, get_shape).alias("shapes"),
        )

    return let(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        lambda raw_tokens: let(
            F.transform(raw_tokens, F.lower),
            lambda tokens: build_struct(raw_tokens, tokens),
        ),
    )


def _with_window_hashes(windows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Add the hashes `of_tokens` and `of_shapes`, which are equal for a window without slots."""

    def hash_window(column: str, width: int) -> Column:
        values = (F.get(column, F.col("start") + offset) for offset in range(width))
        return F.when(F.col("width") == width, F.xxhash64(*values))

    return windows.withColumns(
        {
            f"of_{column}": F.coalesce(
                *(hash_window(column, width) for width in widths)
            )
            for column in ("tokens", "shapes")
        }
    )


def _explode_hashes() -> Column:
    """Explode a window's two hashes into rows, nulling the shape hash if they are equal."""
    token_hash = F.col("of_tokens")
    shape_hash = F.col("of_shapes")
    return F.explode(F.array(token_hash, F.when(shape_hash != token_hash, shape_hash)))


def _slice_window(column: str, width: Column | int) -> Column:
    return F.slice(column, F.col("start") + 1, width)


def _build_item_windows(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Build the hashed windows for each benchmark item.

    A variant without name slots is included, since names cannot be detected in an all-lowercase or
    all-uppercase copy.
    """
    text = text_or_empty()
    templates = benchmark.select(
        "item_id",
        F.inline(
            F.array_distinct(
                F.array(build_template(text), build_template(F.lower(text)))
            )
        ),
    ).distinct()
    width = F.least(F.size("tokens"), F.lit(rules.window))
    windows = templates.select(
        "*",
        width.alias("width"),
        F.explode(index_range(F.size("tokens") - width + 1)).alias("start"),
    ).filter(F.col("width") > 0)
    literals = F.filter(
        _slice_window("shapes", F.col("width")), lambda shape: ~shape.startswith("<")
    )
    hashed_windows = (
        _with_window_hashes(windows, range(1, rules.window + 1))
        .withColumn(
            "of_shapes",
            F.when(F.size(literals) >= rules.min_literals, F.col("of_shapes")),
        )
        .withColumn("window", _explode_hashes())
        .filter(F.col("window").isNotNull())
    )
    return hashed_windows.select(
        "item_id",
        F.xxhash64("tokens", "shapes").alias("form"),
        F.size("tokens").alias("item_tokens"),
        "width",
        "window",
        F.col("start").alias("item_start"),
        _slice_window("tokens", F.col("width")).alias("asked"),
        _slice_window("shapes", F.col("width")).alias("item_shapes"),
    )


def _find_matching_windows(
    docs: DataFrame, item_windows: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the document windows that match a benchmark item, with their tokens in `given`.

    The item hashes are counted and, if few enough, broadcast to avoid shuffling the corpus.
    """
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    widths = sorted(counts_by_width) or [rules.window]
    item_hashes = item_windows.select("window").distinct()
    if sum(counts_by_width.values()) <= rules.broadcast_windows:
        item_hashes = F.broadcast(item_hashes)
    doc_windows = (
        docs.select(
            *build_key_columns(), F.inline(F.array(build_template(text_or_empty())))
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "start", F.explode(index_range(F.size("tokens") - F.col("width") + 1))
        )
    )
    return (
        _with_window_hashes(doc_windows, widths)
        .withColumn("window", _explode_hashes())
        .select(
            *KEY_COLUMNS,
            "start",
            "window",
            _slice_window("tokens", F.col("width")).alias("given"),
        )
        .join(item_hashes, "window", "left_semi")
    )


def _score_slot_consistency(tokens: Column) -> Column:
    """Score slot consistency: 1 if each value has one replacement and names stay distinct."""

    def score_mapping(pairs: Column, key_field: str) -> Column:
        distinct_pairs = F.array_distinct(F.arrays_zip(pairs["asked"], pairs["given"]))
        return F.try_divide(
            F.size(F.array_distinct(pairs[key_field])), F.size(distinct_pairs)
        )

    slots = F.filter(tokens, lambda token: token["shape"].startswith("<"))
    names = F.filter(tokens, lambda token: token["shape"] == _NAME)
    return F.least(
        score_mapping(slots, "asked"), score_mapping(names, "given"), F.lit(1.0)
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return `KEY_COLUMNS` and `leaks` for each contaminated document."""
    item_windows = materialize(_build_item_windows(benchmark, rules), "item-windows")
    matches = materialize(
        _find_matching_windows(docs, item_windows, rules), "matches"
    ).join(item_windows, "window")
    aligned_token = F.struct(
        (F.col("item_start") + F.col("place")).alias("position"),
        "shape",
        F.get("asked", F.col("place")).alias("asked"),
        F.get("given", F.col("place")).alias("given"),
    )
    verbatim_position = F.when(
        F.col("asked") == F.col("given"), aligned_token["position"]
    )
    alignments = (
        matches.select("*", F.posexplode("item_shapes").alias("place", "shape"))
        .groupBy(*KEY_COLUMNS, *_ITEM_COLUMNS, F.col("start") - F.col("item_start"))
        .agg(
            F.collect_set(aligned_token).alias("aligned"),
            F.collect_set(verbatim_position).alias("verbatim"),
        )
    )

    # Verbatim matches count even if the rest of the alignment is inconsistent.
    is_consistent = _score_slot_consistency(F.col("aligned")) >= rules.min_consistency
    is_altered = F.exists("aligned", lambda token: token["asked"] != token["given"])
    positions = F.when(is_consistent, F.col("aligned.position")).otherwise(
        F.col("verbatim")
    )
    overlaps = (
        alignments.select(
            *KEY_COLUMNS,
            *_ITEM_COLUMNS,
            (is_consistent & is_altered).alias("altered"),
            positions.alias("positions"),
        )
        .withColumn("position", F.explode("positions"))
        .groupBy(*KEY_COLUMNS, *_ITEM_COLUMNS)
        .agg(
            F.size(F.collect_set("position")).alias("covered"),
            F.max("altered").alias("altered"),
        )
        .withColumn("coverage", F.col("covered") / F.col("item_tokens"))
    )
    is_leak = (F.col("coverage") >= rules.min_share) | (
        F.col("covered") >= rules.enough_tokens
    )
    leak = F.struct("item_id", "coverage", "reparameterised")
    return materialize(
        overlaps.filter(is_leak)
        .groupBy(*KEY_COLUMNS, "item_id")
        .agg(
            F.max("coverage").alias("coverage"),
            F.max("altered").alias("reparameterised"),
        )
        .groupBy(KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks")),
        "leaks",
    )
