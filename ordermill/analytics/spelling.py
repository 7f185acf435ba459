"""Detection of missing, rare and misspelled values in text columns."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.scope import grand_total, filter_with_state
from ordermill.functions.text import fold_spelling
from ordermill.operators.components import connected_components
from ordermill.operators.edit_distance import find_close_pairs
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import first_per_group, top_per_group
from ordermill.sources.scratch import materialize

RARE_SHARE_THRESHOLD = Fraction("0.001")


def find_value_anomalies(
    raw: DataFrame,
    columns: Sequence[str] = ("product_name", "shipping_state"),
    rare_threshold: Fraction = RARE_SHARE_THRESHOLD,
    max_examples: int = 5,
) -> DataFrame:
    """Return values that are ``missing``, have spelling ``variants`` or are ``rare``, ignoring case and whitespace."""
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    group_keys = ["column_name", "value"]
    spellings = materialize(
        raw.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, spelling)"
        )
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("value", fold_spelling("spelling"))
    )
    examples = (
        top_per_group(
            spellings.filter("spelling IS NOT NULL"),
            group_keys,
            ["spelling"],
            max_examples,
            "place",
        )
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list("spelling")).alias("examples"))
    )
    issues_sql = f"""if(value = '', array('missing'), array(
        if(spellings > 1, 'variants', NULL),
        if(row_count * {rare_threshold.denominator} < all_rows * {rare_threshold.numerator}, 'rare', NULL)))"""
    anomalies = (
        spellings.groupBy(*group_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("spelling").alias("spellings"),
        )
        .withColumn(
            "all_rows",
            grand_total(
                spellings.filter(F.col("column_name") == columns[0]), "row_count"
            ),
        )
        .withColumn("issue", F.explode(F.expr(issues_sql)))
        .filter("issue IS NOT NULL")
    )
    return anomalies.join(examples, group_keys, "left").selectExpr(
        *group_keys,
        "issue",
        "row_count",
        "spellings",
        "coalesce(examples, array()) AS examples",
    )


def find_misspelled_states(silver: DataFrame) -> DataFrame:
    """Return state values for which most lines have zip prefixes that usually map to a single other state.

    This also catches transpositions such as ``AC`` for ``CA``, which pass the state code length rule. A zip prefix
    is the first three digits, so there are at most 1,000. Lines without a parseable zip are ignored.
    """
    lines_with_zip = filter_with_state(silver).filter(
        F.col("shipping_zip").rlike(r"\A[0-9]{5}")
    )
    prefix_totals = _aggregate_lines(
        lines_with_zip, F.expr("left(shipping_zip, 3) AS area"), "shipping_state"
    )
    likely_states = first_per_group(
        prefix_totals, ["area"], [F.desc("lines"), "shipping_state"]
    )
    return (
        prefix_totals.join(
            F.broadcast(
                likely_states.selectExpr("area", "shipping_state AS likely_state")
            ),
            "area",
        )
        .groupBy("shipping_state", "likely_state")
        .agg(F.expr("sum(lines) AS lines"), F.expr("sum(revenue) AS revenue"))
        .groupBy("shipping_state")
        .agg(
            F.expr("max_by(likely_state, lines) AS likely_state"),
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("max(lines) / sum(lines) AS agreement"),
        )
        .filter("likely_state <> shipping_state AND agreement > 0.5")
    )


def _aggregate_lines(lines: DataFrame, *keys: str | Column) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.expr("count(*) AS lines"), F.expr("sum(revenue) AS revenue")
    )


def _aggregate_by_product_name(lines: DataFrame) -> DataFrame:
    return materialize(_aggregate_lines(lines, "product_name"))


def find_likely_typos(lines: DataFrame) -> DataFrame:
    """Return all pairs of product names at edit distance 1 or 2, with the line count of each name."""
    names = _aggregate_by_product_name(lines).drop("revenue")
    pairs = find_close_pairs(names.select("product_name")).toDF(
        "name_a", "name_b", "distance"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, names.toDF(f"name_{side}", f"lines_{side}"), [f"name_{side}"]
        )
    return pairs


def build_canonical_name_map(lines: DataFrame) -> DataFrame:
    """Map each product name to the most frequent name in its connected component of likely typos."""
    names = _aggregate_by_product_name(lines)
    components = connected_components(
        find_close_pairs(names.select("product_name")).drop("distance")
    )
    members = names.join(
        components.toDF("product_name", "chain"), "product_name", "left"
    ).withColumn("chain", F.coalesce("chain", "product_name"))
    component_stats = members.groupBy("chain").agg(
        F.expr(
            "min(struct(-lines AS scarcity, product_name)).product_name AS canonical_name"
        ),
        F.expr("count(*) AS group_size"),
        F.expr("sum(revenue) AS group_revenue"),
    )
    return lookup_join(members, component_stats, ["chain"]).selectExpr(
        "product_name",
        "canonical_name",
        "lines AS line_count",
        "group_size",
        "group_revenue",
    )
