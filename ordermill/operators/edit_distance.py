"""Find all string pairs within Levenshtein distance two, using blocking to avoid an all-pairs comparison.

Split the shorter string of a pair into five segments. Two edits affect at most two segments, so the other three appear
unchanged in the longer string at known offsets. Strings that match on three segments form a block. Small blocks are
compared directly. An oversized block, such as many names with a long common suffix, is split again on the two omitted
segments until it is small enough or nothing remains to split. Blocking introduces no false negatives.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.operators.partitioning import repartition_for_fan_out
from ordermill.sources.scratch import materialize, result_of

MAX_DISTANCE = 2
NUM_SEGMENTS = 5
BLOCK_LIMIT = 64


def find_close_pairs(texts: DataFrame) -> DataFrame:
    """Find pairs within ``MAX_DISTANCE`` edits in a single column of distinct strings.

    Returns:
        ``text_a``, ``text_b`` (the greater) and their edit ``distance``.
    """
    return result_of(texts.sparkSession, lambda: _find_close_pairs(texts))


def _find_close_pairs(texts: DataFrame) -> DataFrame:
    members = texts.toDF("text").selectExpr(
        "text", "text AS rest", f"explode(sequence(0, {MAX_DISTANCE})) AS surplus"
    )
    members = members.filter("surplus <= length(text)").withColumn(
        "is_anchor", F.col("surplus") == 0
    )
    pair_dfs = []
    while True:
        members = materialize(
            _with_block_size(_split_blocks(repartition_for_fan_out(members, "text")))
        )
        pair_dfs.append(
            _compare_within_blocks(members.filter(F.col("block_size") <= BLOCK_LIMIT))
        )
        oversized = members.filter(F.col("block_size") > BLOCK_LIMIT)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, pair_dfs).distinct()
        oversized = materialize(_strip_common_affixes(oversized))
        within_max_distance = F.expr(f"length(rest) - surplus <= {MAX_DISTANCE}")
        pair_dfs.append(_compare_within_blocks(oversized.filter(within_max_distance)))
        members = oversized.filter(~within_max_distance)


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``rest``, which preserves edit distances.

    Blocks that become identical are merged.
    """

    def common_prefix_length(text_expr: str) -> str:
        """Build SQL for a block's common prefix length, which depends only on its minimum and maximum strings."""
        mismatches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (a, b) -> NOT (a <=> b))"
        return f"int(array_position(array_append({mismatches}, true), true) - 1)"

    affix_lengths = members.groupBy("block").agg(
        F.expr(f"{common_prefix_length('rest')} AS head"),
        F.expr(f"{common_prefix_length('reverse(rest)')} AS tail"),
    )
    stripped_rest = F.expr(
        "substr(rest, head + 1, greatest(length(rest) - head - tail, surplus))"
    )
    columns = ["text", "surplus", "is_anchor", "rest"]
    stripped = lookup_join(members, affix_lengths, ["block"]).withColumn(
        "rest", stripped_rest
    )
    checksums = stripped.groupBy("block").agg(
        F.sum(F.xxhash64(*columns).cast("decimal(28,0)")).alias("content")
    )
    return (
        lookup_join(stripped, checksums, ["block"])
        .select(*columns, F.xxhash64("content").alias("block"))
        .distinct()
    )


def _split_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block per pair of omitted segments; those segments become its new ``rest``.

    An anchor represents the shorter string of a pair. Every member is also treated as the string that is longer by
    ``surplus`` characters, where the first edit offsets the text between the two segments by ``shift``.
    """
    split_structs = ", ".join(
        f"struct({first} AS first, {second} AS second, {shift} AS shift)"
        for (first, second), shift in product(
            combinations(range(NUM_SEGMENTS), 2), (-1, 0, 1)
        )
    )
    parent_block = "block" if "block" in members.columns else "0"
    return (
        members.selectExpr(
            "*", "length(rest) - surplus AS n", f"inline(array({split_structs}))"
        )
        .filter(
            "abs(surplus - shift) <= 1 AND (second > first + 1 OR shift = surplus div 2)"
        )
        .selectExpr(
            "*",
            f"int(first * n div {NUM_SEGMENTS}) AS a",
            f"int((first + 1) * n div {NUM_SEGMENTS}) + shift AS b",
            f"int(second * n div {NUM_SEGMENTS}) + shift AS c",
            f"int((second + 1) * n div {NUM_SEGMENTS}) + surplus AS d",
        )
        .filter("a <= b AND c <= d")
        .selectExpr(
            "text",
            "surplus",
            "is_anchor AND shift = 0 AS is_anchor",
            f"""xxhash64({parent_block}, n, first, second,
                left(rest, a), substr(rest, b + 1, c - b), substr(rest, d + 1)) AS block""",
            "concat(substr(rest, a + 1, b - a), substr(rest, c + 1, d - c)) AS rest",
        )
    )


def _with_block_size(members: DataFrame) -> DataFrame:
    """Add ``block_size``, keeping only blocks with an anchor and at least one other member."""
    blocks = members.groupBy("block").agg(
        F.count("*").alias("block_size"), F.bool_or("is_anchor").alias("anchored")
    )
    return lookup_join(
        members,
        blocks.filter("anchored AND block_size > 1").drop("anchored"),
        ["block"],
        "inner",
    )


def _compare_within_blocks(members: DataFrame) -> DataFrame:
    members = repartition_for_fan_out(members, "block")
    anchors = members.filter("is_anchor").selectExpr("block", "text AS anchor")
    return (
        members.join(anchors, "block")
        .filter("text <> anchor AND (surplus > 0 OR text > anchor)")
        .selectExpr(
            "least(text, anchor) AS text_a",
            "greatest(text, anchor) AS text_b",
            f"levenshtein(text, anchor, {MAX_DISTANCE}) AS distance",
        )
        .filter("distance > 0")
    )
