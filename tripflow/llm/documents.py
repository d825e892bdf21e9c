"""Column expressions for documents, including a composite key for null or duplicate IDs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

KEY_COLUMNS = ["id", "version"]
KEY_SCHEMA = "id long, version int"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, keeping the column name."""
    return text_or_empty(column).cast("binary").alias(column)


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate the expression for each element in a higher-order function
    that references it, which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def build_key_columns() -> list[Column]:
    """Build the expressions for the two `KEY_COLUMNS`, which are never null.

    `id` orders the documents, with null IDs last. `version` distinguishes different texts that
    share an ID. Rows with the same ID and text share a key and therefore get the same result.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.hash(doc_id, text_or_empty()).alias("version"),
    ]


def build_identity_columns() -> list[Column]:
    """Build the expressions for `doc_id` and `KEY_COLUMNS`."""
    return [F.col("doc_id").cast("long"), *build_key_columns()]


def with_key(docs: DataFrame) -> DataFrame:
    """Add `KEY_COLUMNS`, nesting the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*build_key_columns(), F.struct("*").alias("row"))


def exclude_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with `keys` on `KEY_COLUMNS`, returning the remaining rows unchanged."""
    return (
        with_key(docs)
        .join(keys.select(KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
