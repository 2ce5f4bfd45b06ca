"""Equi-joins that keep partitions balanced when join keys are skewed."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    from_json,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rxgap.session import get_shuffle_partitions

# A hot key is split into salt buckets, sized so that this many fill one partition. Buckets are hash-partitioned,
# which balances better when they are small. A key must occur often enough in the sample to reliably count as hot.
SHARES_PER_PARTITION = 4
SAMPLE_FRACTION = 0.01
MIN_SIGHTINGS = 10

_SALT = "_salt"
_SHARES = "_shares"
_KEY_HASH = "_key_hash"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small enough, and otherwise splits the skewed
    partitions of ``rows``. It can only do so when no other operator relies on the join's shuffles: if an
    aggregate on the same keys shared the partitioning, before or after the join, a hot key would stay in one
    task. A null-safe comparison gives the join its own partitioning, so it is used even when null keys should
    not match.

    The result has the columns of ``rows``, followed by the non-key columns of ``table``.
    """
    keys = _as_list(keys)
    if not match_nulls:
        for key in keys:
            table = table.filter(isnotnull(key))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    *,
    row_id: str,
    many_to_many: bool = False,
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted, for unaggregated ``rows`` that are cheap to scan twice.

    AQE detects skew from compressed partition sizes. The rows of a hot key can be so similar that they compress
    a hundred times better than others, so AQE creates far too few splits. Instead, hot keys are detected in a
    sample and salted by ``row_id``, with a bucket count proportional to their row count. The matching ``table``
    rows are replicated to each bucket.

    Set ``many_to_many`` if ``table`` can also have many rows per key. Both sides are then counted, and skew is
    measured by the number of joined pairs per key.

    If the sources of ``table`` together fit the session's broadcast threshold, it is broadcast instead.
    """
    keys = _as_list(keys)
    if fits_broadcast(table):
        return lookup_join(rows, broadcast(table), keys, how, match_nulls)
    salt_counts = _compute_salt_counts(
        _count_join_pairs(rows, table, keys)
        if many_to_many
        else _sample_key_counts(rows, keys)
    )
    if not salt_counts:
        return lookup_join(rows, table, keys, how, match_nulls)
    salted = _with_salt_counts(rows, keys, salt_counts).withColumn(
        _SALT, pmod(F.hash(row_id), _SHARES)
    )
    replicated = _with_salt_counts(table, keys, salt_counts).withColumn(
        _SALT, explode(sequence(lit(0), col(_SHARES) - 1))
    )
    return lookup_join(
        salted.drop(_SHARES), replicated.drop(_SHARES), [*keys, _SALT], how, match_nulls
    ).drop(_SALT)


def null_safe_semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``table`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    If ``keys`` is materialized and fits the broadcast threshold, it is broadcast to avoid shuffling ``table``.
    """
    keys_df = broadcast(keys) if fits_broadcast(keys) else keys
    return lookup_join(table, keys_df, keys.columns, "left_semi", match_nulls=True)


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the total size of the sources of ``table`` is within the broadcast threshold.

    Source sizes are used because Spark estimates the size of a join as the product of its inputs.
    """
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return size_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _sample_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(xxhash64(*keys).alias("key"), lit(1).alias("load")).sample(
        SAMPLE_FRACTION, seed=0
    )


def _count_join_pairs(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    left_counts, right_counts = (
        side.groupBy(xxhash64(*keys).alias("key")).count() for side in (rows, table)
    )
    pair_count = col("count").cast("double") * coalesce("partners", lit(1))
    return left_counts.join(right_counts.toDF("key", "partners"), "key", "left").select(
        "key", pair_count.alias("load")
    )


def _compute_salt_counts(key_loads: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count. There are always fewer hot keys than total buckets."""
    total_buckets = SHARES_PER_PARTITION * get_shuffle_partitions(
        key_loads.sparkSession
    )
    totals = key_loads.rollup("key").agg(F.sum("load").alias("total"))
    top_loads = dict(totals.orderBy(desc("total")).take(total_buckets + 1))
    # The rollup's null-key row holds the grand total.
    bucket_size = (top_loads.pop(None, 0) or 0) / total_buckets
    hot_keys = {
        key: load
        for key, load in top_loads.items()
        if load > bucket_size and load >= MIN_SIGHTINGS
    }
    return {key: math.ceil(load / bucket_size) for key, load in hot_keys.items()}


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int]
) -> DataFrame:
    entries = explode(
        from_json(lit(json.dumps(salt_counts)), "map<string, int>").cast(
            "map<bigint, int>"
        )
    )
    hot_keys = broadcast(
        df.sparkSession.range(0, 1, 1, 1).select(entries.alias(_KEY_HASH, _SHARES))
    )
    return (
        df.join(hot_keys, xxhash64(*keys) == col(_KEY_HASH), "left")
        .drop(_KEY_HASH)
        .fillna(1, _SHARES)
    )
