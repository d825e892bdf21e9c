"""Skew-aware join between a large fact table and a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.scratch import materialize

MAX_BROADCAST_ROWS = 200_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    weight: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or left-join `facts` (batch or streaming) to a `lookup` with one row per key.

    The lookup is materialized and counted. If it has at most `max_broadcast_rows` rows, it is
    broadcast to avoid shuffling the facts. Otherwise, only the top `max_broadcast_rows` keys by
    `weight` (expected fact count) are broadcast, and the remaining keys use a shuffle join. Facts
    with a null key also go through the broadcast join.
    """
    lookup = materialize(lookup, "lookup")
    if lookup.count() <= max_broadcast_rows:
        return facts.join(F.broadcast(lookup), join_key, how)

    hot_keys = materialize(
        lookup.orderBy(F.desc(weight), join_key).limit(max_broadcast_rows), "heavy-keys"
    )
    flagged = facts.join(
        F.broadcast(hot_keys.select(join_key, F.lit(True).alias("_heavy"))),
        join_key,
        "left",
    )
    use_broadcast = F.col("_heavy").isNotNull() | F.col(join_key).isNull()
    broadcast_joined = flagged.filter(use_broadcast).join(
        F.broadcast(hot_keys), join_key, how
    )
    shuffle_joined = flagged.filter(~use_broadcast).join(lookup, join_key, how)
    return broadcast_joined.unionByName(shuffle_joined).drop("_heavy")
