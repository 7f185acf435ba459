"""Mix sources to target weights using balanced sampling of whole documents.

If a source's target is 1.4 times its size, each document is included once, plus a second time with probability 0.4.
The cube method rounds these probabilities so that each source's word and document counts match their expected totals.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import cube
from ordermill.llm.texts import map_texts
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_row_numbers
from ordermill.sources.scratch import materialize

MAX_EPOCHS = 3
UNITS_PER_FLIGHT = 4096
LANDING_UNITS = 14


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the word count as ``size``, which is 0 for null or empty text."""
    texts = docs.select("doc_id", "source", "text")
    return materialize(
        map_texts(texts, lambda batch: [np.diff(batch.words().bounds)], "size long")
    )


def assign_round_robin_weights(
    sizes: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    ranked_sources = with_row_numbers(
        sizes.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        "place",
        "sources",
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked_sources.select(
        "source",
        weights[((F.col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return the ``documents`` count, ``source_size`` and ``target`` size of each ``source``.

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed until no target exceeds its cap. A null source is treated like
    any other. Duplicate weights for a source are summed; a source with no positive weight gets a target of 0.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("documents"),
        F.sum(F.zeroifnull("size")).alias("source_size"),
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        lookup_join(totals, weights, ["source"]).fillna(0.0, ["weight"])
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        budget, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size") * fraction,
            F.sum(F.when(is_capped & (weight > 0), cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_total) / uncapped_weight <= size_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, cap)
            ).drop("weight")
        size_per_weight = (budget - capped_total) / uncapped_weight


def draw_balanced_sample(
    sizes: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    units_per_flight: int = UNITS_PER_FLIGHT,
) -> DataFrame:
    """Return each row of ``sizes`` with its ``source_size``, ``target`` and sampled number of ``copies``.

    Each source is hash-partitioned into blocks that run the flight phase independently. Unresolved units are regrouped
    into fewer blocks for another round, and the final block runs the landing phase. The result depends on the rows and
    ``seed``, not on row order or partitioning: size ties are broken by ``doc_id``. Duplicate rows and null ids are
    sampled like any others, a source with no words gets no copies, and empty input produces empty output.
    """
    if units_per_flight < 4 * LANDING_UNITS:
        raise ValueError(f"A flight needs at least {4 * LANDING_UNITS} units.")
    epochs_expr = "coalesce(try_divide(target, source_size), 0)"
    units = lookup_join(
        sizes.select("doc_id", "source", "size"), targets, ["source"]
    ).selectExpr(
        "doc_id",
        "source",
        "coalesce(size, 0) AS size",
        "source_size",
        "target",
        f"{epochs_expr} AS copies",
        "documents",
    )
    schema = units.drop("documents").schema

    def sample_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("size", "descending"), ("doc_id", "ascending"), ("copies", "ascending")]
        )
        rng = np.random.default_rng(table["draw"][0].as_py() % 2**64)
        doc_sizes, (probabilities, base_copies) = table["size"].to_numpy(), np.modf(
            table["copies"].to_numpy()
        )
        probabilities = cube.run_flight_phase(
            probabilities, doc_sizes, LANDING_UNITS, rng
        )
        if table["blocks"][0].as_py() == 1:
            probabilities = cube.landing(probabilities, doc_sizes, rng)
        return table.select(schema.names[:-1]).append_column(
            "copies", pa.array(base_copies + probabilities)
        )

    resolved = None
    while True:
        partitioned = (
            units.withColumn(
                "blocks", F.expr(f"ceil(coalesce(documents, 1) / {units_per_flight})")
            )
            .withColumn(
                "block",
                F.pmod(
                    F.xxhash64("doc_id", "size", "copies", "documents", F.lit(seed)),
                    "blocks",
                ),
            )
            .withColumn("draw", F.xxhash64("source", "block", "documents", F.lit(seed)))
        )
        sampled = materialize(
            partitioned.groupBy("source", "block").applyInArrow(sample_block, schema)
        )
        is_resolved = F.col("copies") == F.floor("copies")
        resolved = (
            sampled.filter(is_resolved)
            if resolved is None
            else resolved.union(sampled.filter(is_resolved))
        )
        unresolved = sampled.filter(~is_resolved)
        if unresolved.isEmpty():
            return resolved.withColumn("copies", F.col("copies").cast("int"))
        units = lookup_join(
            unresolved,
            unresolved.groupBy("source").agg(F.count("*").alias("documents")),
            ["source"],
        )


def replicate_sampled_rows(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its sampled copy count, preserving all columns.

    Rows with the same ``doc_id`` and ``source`` share a join key, so each gets their rounded mean copy count.
    """
    copy_counts = (
        sample.groupBy("doc_id", "source")
        .agg(F.expr("int(round(avg(copies))) AS copies"))
        .filter("copies > 0")
    )
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    # The copy counts grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    sampled_rows = lookup_join(
        rows, copy_counts.hint("shuffle_hash"), ["doc_id", "source"], "inner"
    )
    return sampled_rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
