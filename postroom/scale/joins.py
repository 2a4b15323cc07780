"""Join helpers that handle key skew and reduce shuffling when one side is small."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.scale.scratch import cached
from postroom.scale.sizes import get_broadcast_threshold, fits_broadcast
from postroom.scale.skew import find_hot_keys, get_shuffle_partitions

_SALT_COL = "_salt"
_SLOT_COL = "_slot"
_BITS_COL = "_bits"
_MAY_MATCH_COL = "_may_match"
# Spark's size estimate for a row of two longs.
_SLOT_BYTES = 24


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: str,
    keys_from: DataFrame | None = None,
    count: str | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise, hot keys are salted by
    hashing the `spread_by` column, and their lookup rows are replicated for each salt value.
    Detecting hot keys takes an extra scan of the key column in `df`, or in `keys_from` if given as
    a cheaper source of the same keys. For pre-aggregated keys, `count` names the row count column.
    `how` can be any join type that drops unmatched lookup rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread")
    if df.schema[on].dataType != lookup.schema[on].dataType:
        raise TypeError(f"{on} must have the same type on both sides")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, [on], count)
    if hot_keys is None:
        return df.join(lookup, on, how)
    num_buckets = F.when(hot_keys.holds, hot_keys.slices).otherwise(1)
    return salted_join(df, lookup, on, how, spread_by=spread_by, slices=num_buckets)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: str,
    how: str,
    *,
    spread_by: str,
    slices: Column,
) -> DataFrame:
    """Join on a salted key, replicating `other` for each salt bucket.

    `slices` is the bucket count. It is evaluated on both sides and must agree for the same key.
    """
    # A nullable salt would make Spark add a not-null filter that recomputes the key.
    salted = df.withColumn(
        _SALT_COL, F.zeroifnull(F.pmod(F.xxhash64(spread_by), slices).cast("int"))
    )
    replicated = other.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), slices.cast("int") - 1))
    )
    # Spark cannot estimate the replication or output size, so prevent broadcasting and coalescing.
    repartitioned = salted.repartition(
        get_shuffle_partitions(df.sparkSession), on, _SALT_COL
    )
    return repartitioned.join(replicated.hint("merge"), [on, _SALT_COL], how).drop(
        _SALT_COL
    )


def with_group_aggregates(
    df: DataFrame, key: str, *agg_exprs: Column, spread_by: str
) -> DataFrame:
    """Join per-key aggregates back to the rows with non-null keys.

    Reads `df` several times to avoid a window, which would process each group in a single task.
    """
    return skew_aware_join(
        df, df.groupBy(key).agg(*agg_exprs), key, spread_by=spread_by
    )


def _null_safe_key_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    def build_condition(name: str) -> str:
        # Prefer plain equality where it is safe, since `<=>` cannot reuse partitioning by the key.
        both_nullable = df.schema[name].nullable and other.schema[name].nullable
        return f"`{name}` {'<=>' if both_nullable else '='} `_other_{name}`"

    other_keys = other.select(*key).toDF(*(f"_other_{name}" for name in key))
    return df.join(other_keys, F.expr(" AND ".join(map(build_condition, key))), how)


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `other`, using null-safe equality."""
    return _null_safe_key_join(df, other, key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in `other`, using null-safe equality."""
    return _null_safe_key_join(df, other, key, "left_anti")


def _with_bloom_match_flag(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Add `_may_match`, true for every row whose key is in `other` and for some false positives.

    The keys are hashed into a Bloom filter sized to the broadcast threshold, so more keys only
    raise the false positive rate. Returns None if `other` itself can be broadcast, if broadcasting
    is disabled, or if the key types differ, since equal keys could then hash differently. A
    DataFrame from `screened_once` keeps its existing flag.
    """
    if _MAY_MATCH_COL in df.columns:
        return df
    other_keys = other.select(*key)
    threshold = get_broadcast_threshold(df.sparkSession)
    if (
        threshold < _SLOT_BYTES
        or fits_broadcast(other)
        or other_keys.dtypes != df.select(*key).dtypes
    ):
        return None
    hash_sql = f"xxhash64(`{'`, `'.join(key)}`)"
    slot = F.expr(f"shiftrightunsigned({hash_sql}, 24) % {threshold // _SLOT_BYTES}")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = other_keys.groupBy(slot.alias(_SLOT_COL)).agg(
        F.bit_or(bitmask).alias(_BITS_COL)
    )
    return (
        df.join(F.broadcast(bloom_filter), slot == F.col(_SLOT_COL), "left")
        .withColumn(
            _MAY_MATCH_COL, F.col(_BITS_COL).bitwiseAND(bitmask).eqNullSafe(bitmask)
        )
        .drop(_SLOT_COL, _BITS_COL)
    )


@contextmanager
def screened_once(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Prepare a large table for repeated joins against the incoming keys or a subset of them.

    Candidate matches are flagged and cached. Given the result, `bloom_prefilter` and
    `bloom_semi_join` read only the cache, and `bloom_anti_join` scans the table once. `incoming`
    is read twice and its keys must be deterministic. Cache and count it first so its size is known.
    """
    flagged = _with_bloom_match_flag(stored, incoming.select(*key), key)
    if flagged is None:
        candidates = semi_join(stored, incoming, key)
        unmatched = anti_join(stored, incoming, key)
    else:
        candidates = flagged.filter(_MAY_MATCH_COL)
        unmatched = flagged.filter(~F.col(_MAY_MATCH_COL))
    with cached(candidates):
        flagged_candidates = candidates.withColumn(_MAY_MATCH_COL, F.lit(True))
        yield flagged_candidates.union(
            unmatched.withColumn(_MAY_MATCH_COL, F.lit(False))
        )


def bloom_prefilter(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop most non-matching rows from a large table so a later join shuffles less data.

    All rows with an incoming key are kept (null-safe). Takes an extra scan of `incoming`.
    """
    flagged = _with_bloom_match_flag(stored, incoming, key)
    return (
        stored
        if flagged is None
        else flagged.filter(_MAY_MATCH_COL).drop(_MAY_MATCH_COL)
    )


def bloom_semi_join(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run `semi_join` on a large table, shuffling only rows that may match an incoming key."""
    return semi_join(bloom_prefilter(stored, incoming.select(*key), key), incoming, key)


def bloom_anti_join(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run `anti_join` on a large table, shuffling only rows that may match an incoming key.

    Both sides are read twice.
    """
    flagged = _with_bloom_match_flag(stored, incoming.select(*key), key)
    if flagged is None:
        return anti_join(stored, incoming, key)
    false_positives = anti_join(flagged.filter(_MAY_MATCH_COL), incoming, key)
    return (
        flagged.filter(~F.col(_MAY_MATCH_COL))
        .union(false_positives)
        .drop(_MAY_MATCH_COL)
    )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows (assumed unique by key) that are missing from a much larger table.

    A plain anti join would shuffle every stored key. Prefiltering the table to the incoming keys
    avoids shuffling the rest.
    """
    return anti_join(incoming, bloom_semi_join(stored, incoming, key), key)
