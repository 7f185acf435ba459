"""Build packed training sequences from a directory's ``documents`` table.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the output of the previous one. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most part of one stage. Each checkpoint
is released as soon as the next stage completes.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import mixing, near_duplicates, packing, quality, secrets
from ordermill.llm.queries import read_documents
from ordermill.session import build_session
from ordermill.sources import scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers for their language and source."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% five-word shingle similarity, plus all texts with no words."""
    return near_duplicates.deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and tokens and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with round-robin weights 1, 2, 3 (null last). Documents appear 0 to 3 times, ids unchanged."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes)
    )
    return mixing.replicate_sampled_rows(
        docs, mixing.draw_balanced_sample(sizes, targets)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece and its ``ids`` to a 2048-token sequence."""
    return packing.pack_pieces(packing.tokenize_and_split(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. ``packing.build_sequences`` turns the result into training rows.

    Every stage except the last preserves all input columns, regardless of name. Empty input yields an empty result.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_output = scratch.result_of(spark, partial(stage, spark, docs, sf_dir))
        scratch.release(docs)
        docs = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a documents table into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.build_sequences(run(build_session(), arguments.corpus)).write.parquet(
        arguments.output
    )
