"""Text descriptions and embeddings of metric windows for natural-language search.

The embedding has two parts. A sparse unit vector of hashed tokens encodes location and time without
a fitted vocabulary. Three `levels` hold the z-scores of demand, fare and duration relative to all
windows embedded in the same batch. Questions are embedded similarly: tokens are weighted by inverse
document frequency (IDF), and terms meaning high or low set a direction for each level.
"""

import math
from collections.abc import Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StringType

from tripflow import schemas
from tripflow.functions.amounts import finite_or_null
from tripflow.functions.times import (
    DAY,
    MINUTE,
    format_minute_of_day,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from tripflow.models.wording import parse_intent
from tripflow.operators.lookup import join_lookup
from tripflow.operators.ranking import top_of_few_groups
from tripflow.sources.keyed import KeyedTable, TableSpec

DIMENSIONS = 2**24
QUESTION_BATCH_SIZE = 1000

EMBEDDING_LAYOUT = TableSpec(
    schemas.build_schema(
        schemas.METRICS_SCHEMA[: len(schemas.METRICS_KEY_COLUMNS)],
        description=StringType(),
        embedding_indices=ArrayType(IntegerType()),
        embedding_values=ArrayType(FloatType()),
        levels=ArrayType(FloatType()),
    ),
    schemas.METRICS_KEY_COLUMNS,
    time="window_start",
)

_EMBEDDED_QUESTION_SCHEMA = schemas.build_schema(
    schemas.QUESTION_SCHEMA,
    vector=schemas.build_schema(
        directions=ArrayType(IntegerType()),
        words=ArrayType(IntegerType()),
        rarities=ArrayType(DoubleType()),
    ),
)

_WORD_DELIMITER_PATTERN = r"[\s,;?!$]"
_STOP_WORDS = ["", "at", "of", "on", "with", "rides", "fares", "trips", "minutes"]
_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
_DAY_PARTS = ["night", "morning", "afternoon", "evening"]
_UNUSUAL_RATIO = 1.4
# Columns corresponding to `wording.MEASURES`.
_MEASURE_COLUMNS = ("rate", "avg_fare", "avg_duration_sec")
# Weight of a window's deviation from its city mean in each level; just enough to break ties.
_LOCAL_WEIGHT = 1e-4
_COMMON_WORD_RATIO = 0.9
_ANY_WINDOW = -1
_RANKING_ORDER = {
    "score": "descending",
    "window_start": "descending",
    "city": "ascending",
    "window_end": "ascending",
}


def _comparison_label(
    measure: str, low_label: str, normal_label: str, high_label: str
) -> Column:
    """Label a measure as low, normal or high relative to its city's mean."""
    ratio = F.try_divide(measure, f"usual_{measure}")
    label = F.when(ratio >= _UNUSUAL_RATIO, high_label).when(
        ratio <= 1 / _UNUSUAL_RATIO, low_label
    )
    return label.otherwise(normal_label)


def _concat_phrase(*parts: Column | str) -> Column:
    """Concatenate the parts as strings, returning null if any part is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def describe_windows(metrics: DataFrame) -> DataFrame:
    """Return each window's `levels` and a `description` comparing it with its city's averages."""
    minutes = seconds_between("window_start", "window_end") / 60
    with_rate = metrics.withColumn("rate", F.try_divide("events", minutes))
    with_rate = with_rate.withColumns(
        {name: finite_or_null(F.col(name)) for name in _MEASURE_COLUMNS}
    )
    global_stats = with_rate.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _MEASURE_COLUMNS)
    ).first()
    levels = (
        (F.col(name) - mean) / (stddev or 1.0)
        + _LOCAL_WEIGHT
        * F.tanh((F.col(name) - F.col(f"usual_{name}")) / (stddev or 1.0))
        for name, (mean, stddev) in zip(_MEASURE_COLUMNS, global_stats, strict=True)
    )
    city_stats = with_rate.groupBy("city").agg(
        F.count("*").alias("windows"),
        *(F.avg(name).alias(f"usual_{name}") for name in _MEASURE_COLUMNS),
    )
    day = utc_date("window_start")
    minute = F.pmod(time_bucket_index("window_start", MINUTE), F.lit(DAY // MINUTE))
    weekday = F.get(F.lit(_WEEKDAYS), F.weekday(day))
    day_part = F.get(F.lit(_DAY_PARTS), (minute / 360).cast("int"))
    demand_label = _comparison_label("rate", "quiet", "steady", "busy")
    fare_label = _comparison_label("avg_fare", "cheap", "ordinary", "expensive")
    duration_label = _comparison_label("avg_duration_sec", "short", "typical", "long")
    description = F.concat_ws(
        ", ",
        _concat_phrase(F.col("city"), " on ", weekday, " ", day_part),
        _concat_phrase(day, " at ", format_minute_of_day(minute)),
        _concat_phrase(demand_label, " with ", F.col("events"), " rides"),
        _concat_phrase(
            fare_label, " fares of $", F.col("avg_fare").try_cast("decimal(18,2)")
        ),
        _concat_phrase(
            duration_label,
            " trips of ",
            F.rint(F.col("avg_duration_sec") / 6) / 10,
            " minutes",
        ),
    )
    with_city_stats = join_lookup(with_rate, city_stats, "city", weight="windows")
    return with_city_stats.select(
        *schemas.METRICS_KEY_COLUMNS,
        description.alias("description"),
        F.array(*levels).alias("levels"),
    )


def _tokenize(text: Column | str) -> Column:
    return F.array_except(
        F.split(F.lower(text), _WORD_DELIMITER_PATTERN), F.lit(_STOP_WORDS)
    )


def _hash_words(tokens: Column) -> Column:
    hashed = F.transform(tokens, lambda token: F.pmod(F.hash(token), F.lit(DIMENSIONS)))
    return F.sort_array(F.array_distinct(hashed))


def index_windows(metrics: DataFrame, table: KeyedTable) -> int:
    """Describe and embed the windows, then upsert them into a table with `EMBEDDING_LAYOUT`."""
    num_tokens = F.size("embedding_indices")
    return table.upsert(
        describe_windows(metrics)
        .withColumn("embedding_indices", _hash_words(_tokenize("description")))
        .withColumn(
            "embedding_values",
            F.array_repeat(F.pow(num_tokens, -0.5).cast("float"), num_tokens),
        )
    )


def _embed_questions(
    index: DataFrame, questions: Mapping[int, str | None]
) -> DataFrame:
    """Embed each question as `directions`, hashed keywords (`words`) and IDFs (`rarities`)."""
    spark = index.sparkSession
    intents = {qid: parse_intent(text) for qid, text in questions.items()}
    texts = F.explode(
        F.lit([intent.rest for intent in intents.values()]).cast("array<string>")
    )
    texts_df = spark.range(1).select(texts.alias("text"))
    hashed_tokens = _hash_words(_tokenize(F.rtrim("text", F.lit(". "))))
    tokens_by_text = dict(texts_df.select("text", hashed_tokens).collect())

    query_tokens = F.lit(sorted({_ANY_WINDOW}.union(*tokens_by_text.values())))
    doc_counts = dict(
        index.select(_explode_matching_words(query_tokens))
        .groupBy("word")
        .count()
        .collect()
    )
    num_windows = doc_counts.pop(_ANY_WINDOW, 0)
    doc_freqs = {token: count / num_windows for token, count in doc_counts.items()}
    idf = {
        token: -math.log(freq)
        for token, freq in doc_freqs.items()
        if freq < _COMMON_WORD_RATIO
    }

    def embed_question(qid: int) -> dict:
        keywords = [
            token for token in tokens_by_text[intents[qid].rest] if token in idf
        ]
        vector = intents[qid].directions, keywords, [idf[token] for token in keywords]
        return {"question_id": qid, "question": questions[qid], "vector": vector}

    arrow_table = pa.Table.from_pylist(
        [*map(embed_question, questions)], to_arrow_schema(_EMBEDDED_QUESTION_SCHEMA)
    )
    return spark.createDataFrame(arrow_table, _EMBEDDED_QUESTION_SCHEMA)


def _explode_matching_words(query_tokens: Column) -> Column:
    window_tokens = F.array_append("embedding_indices", _ANY_WINDOW)
    return F.explode(F.array_intersect(window_tokens, query_tokens)).alias("word")


def search_windows(
    index: DataFrame, questions: Mapping[int, str | None], limit: int = 5
) -> DataFrame:
    """Return the top `limit` windows per question ID, breaking ties by most recent window.

    Windows are ranked by IDF-weighted keyword overlap, refined by their levels. A question with
    neither a direction nor an informative keyword returns no rows. Questions with identical
    embeddings are searched once, and keywords restrict the search to windows containing one.
    """
    if len(questions) > QUESTION_BATCH_SIZE:
        raise ValueError(f"Ask at most {QUESTION_BATCH_SIZE} questions at once")
    queries = _embed_questions(index, questions)
    query_tokens = F.col("vector.words")
    directions = F.col("vector.directions")
    has_direction = F.exists(directions, lambda direction: direction != 0)
    join_keys = F.when(F.size(query_tokens) > 0, query_tokens).when(
        has_direction, F.lit([_ANY_WINDOW])
    )
    probes = (
        queries.select("vector").distinct().withColumn("word", F.explode(join_keys))
    )

    def score_token(token: Column, idf: Column) -> Column:
        return F.when(F.array_contains("embedding_indices", token), 2 + idf).otherwise(
            0.0
        )

    token_scores = F.zip_with(query_tokens, "vector.rarities", score_token)
    keyword_score = F.aggregate(token_scores, F.lit(0.0), lambda acc, x: acc + x)
    level_score = sum(
        F.when(directions[i] == 0, 0.0).otherwise(directions[i] * F.col("levels")[i])
        for i in range(len(_MEASURE_COLUMNS))
    )
    output_cols = [*schemas.METRICS_KEY_COLUMNS, "description"]
    hits = (
        index.select(
            "*", _explode_matching_words(probes.agg(F.collect_set("word")).scalar())
        )
        .join(F.broadcast(probes), "word")
        .where(F.col("word") == _first_shared_word(query_tokens))
        .select(
            "vector",
            *output_cols,
            (keyword_score + level_score / (1 + F.abs(level_score))).alias("score"),
        )
        .where(F.col("score") > 0)
    )
    vector_hash = F.xxhash64("vector").alias("meaning")
    scored = hits.select(vector_hash, *output_cols, "score")
    top_hits = top_of_few_groups(
        scored, "meaning", _RANKING_ORDER, limit, position="sort_position"
    )
    return top_hits.join(
        queries.select(vector_hash, "question_id", "question"), "meaning"
    ).select("question_id", "question", "sort_position", *output_cols, "score")


def _first_shared_word(query_tokens: Column) -> Column:
    """Return the smallest shared token hash, to deduplicate pairs joined once per shared token."""
    shared_tokens = F.array_intersect("embedding_indices", query_tokens)
    return F.coalesce(F.array_min(shared_tokens), F.lit(_ANY_WINDOW))


def answer_questions(
    index: DataFrame, questions: DataFrame, limit: int = 5
) -> DataFrame:
    """Run `search_windows` in batches over a DataFrame with `schemas.QUESTION_SCHEMA`."""
    rows = questions.select("question_id", "question").toLocalIterator()
    batches = map(dict, batched(rows, QUESTION_BATCH_SIZE))
    answers = search_windows(index, next(batches, {}), limit)
    for batch in batches:
        answers = answers.union(search_windows(index, batch, limit))
    return answers
