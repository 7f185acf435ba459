"""HyperLogLog sketches for approximate distinct counts that can be stored and merged."""

# 2^14 registers per sketch keep the standard error of an estimate below one percent.
HLL_LG_CONFIG_K = 14


def hll_sketch_sql(column: str) -> str:
    """Return SQL that builds a HyperLogLog sketch of a column's non-null values.

    Values are hashed first, because the sketch would otherwise ignore the empty string.
    """
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K})"
