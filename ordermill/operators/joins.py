"""Joins for inputs with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.partitioning import repartition_for_fan_out
from ordermill.sources.scratch import materialize

SMALL_KEY_SET_LIMIT = 10_000
MAX_BLOOM_FILTER_WORDS = 1 << 22
TILE_ROWS = 512


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    The null-safe condition also protects against skew. Adaptive execution splits a skewed partition only when both
    sides of a join come directly from a shuffle, which is not the case if ``lookup_df`` was just grouped by the join
    keys. A null-safe join hashes differently and therefore always gets its own shuffles. Spark still broadcasts
    ``lookup_df`` if it is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], rebalance_col: str
) -> DataFrame:
    """Run a left :func:`lookup_join` against a stored table that may be too large to broadcast but matches few rows.

    Only candidate matches are shuffled and then rebalanced by ``rebalance_col``. Other rows keep their order.
    """
    if lookup_df.count() <= SMALL_KEY_SET_LIMIT:
        return lookup_join(df, F.broadcast(lookup_df), keys)
    candidates, unmatched = split_by_bloom_filter(df, lookup_df.select(*keys))
    return (
        lookup_join(candidates, lookup_df, keys)
        .hint("rebalance", rebalance_col)
        .unionByName(unmatched, allowMissingColumns=True)
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of ``df`` that match ``keys_df``, using a null-safe semi join on all ``keys_df`` columns."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def without(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of ``df`` with no match in ``keys_df``, using a null-safe anti join on all ``keys_df`` columns."""
    return lookup_join(df, keys_df, keys_df.columns, "left_anti")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use this to prune a large history table before joining it to a small batch.
    """
    return split_by_bloom_filter(df, keys_df)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys_df``.

    The keys are hashed into a Bloom filter of at most ``MAX_BLOOM_FILTER_WORDS`` 64-bit words, which bounds the
    broadcast size regardless of key count. Beyond tens of millions of keys, only the false positive rate grows.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod({key_hash}, {MAX_BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
    )
    might_contain = F.expr(f"_word = {word_index} AND (_bits | {mask}) = _bits")
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_id: str
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread them across tasks.

    A hot key can dominate the work yet be too small in bytes for adaptive execution to detect. Its ``right`` rows are
    hashed by ``right_id`` into tiles of about ``TILE_ROWS`` rows, and its ``left`` rows are replicated to every tile.
    """
    tile_counts = right.groupBy(*keys).agg(
        F.expr(f"int(ceil(count(*) / {TILE_ROWS})) AS _tiles")
    )
    hot_keys = materialize(tile_counts.filter("_tiles > 1"))
    if not hot_keys.isEmpty():
        left = lookup_join(left, hot_keys, keys).withColumn(
            "_tile", F.expr("explode(sequence(0, nvl(_tiles, 1) - 1))")
        )
        right = lookup_join(right, hot_keys, keys).withColumn(
            "_tile", F.expr(f"pmod(hash({right_id}), nvl(_tiles, 1))")
        )
        keys = [*keys, "_tile"]
    # Spark uses the pre-explode size estimate for an exploded side and might broadcast it without the merge hint.
    return (
        repartition_for_fan_out(left, *keys)
        .join(repartition_for_fan_out(right, *keys).hint("merge"), list(keys))
        .drop("_tile", "_tiles")
    )
