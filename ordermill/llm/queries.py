"""Queries that run each operator with its production parameters on a full table in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
    secrets,
    spans,
    token_counts,
)
from ordermill.llm.pii_examples import generate_labelled_examples
from ordermill.operators.partitioning import ensure_scan_parallelism


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus ``documents`` table, casting text columns to string in case they were stored as untyped nulls."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.withColumns(
        {
            name: F.col(name).cast("string")
            for name in {"text", "lang", "source"} & {*docs.columns}
        }
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the regex matches, plus all spans."""
    findings = pii.find(
        ensure_scan_parallelism(read_documents(spark, folder)),
        pii.train(generate_labelled_examples(spark)),
    )
    return spans.summarise_spans(findings, list(pii.PATTERNS))


def token_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document count, quantile and retention at that context size for each document length in tokens."""
    return token_counts.compute_length_profile(
        token_counts.compute_length_histogram(
            ensure_scan_parallelism(read_documents(spark, folder))
        )
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets in each document, returning counts and a digest of the base rule matches, plus all spans."""
    return spans.summarise_spans(
        secrets.find(read_documents(spark, folder)),
        [rule.kind for rule in secrets.BASE_RULES],
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence findings: fixed-phrase positions, all labels and highest coverage as ``score``."""
    findings = licenses.scan_licenses(read_documents(spark, folder))
    return findings.selectExpr(
        "*", "filter(findings, finding -> finding.phrase) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(findings.label)), ',') AS labels",
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampled word count per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    sizes = mixing.compute_document_sizes(read_documents(spark, folder))
    sample = mixing.draw_balanced_sample(
        sizes,
        mixing.compute_source_targets(sizes, mixing.assign_round_robin_weights(sizes)),
    )
    return sample.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        ensure_scan_parallelism(read_documents(spark, folder))
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, whether it fails the fixed rules, and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.judge(read_documents(spark, folder)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, returning removal counts and a digest of the kept text."""
    return repeats.remove_repeats(
        ensure_scan_parallelism(read_documents(spark, folder))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using a 0.85 Jaccard threshold on five-word shingles."""
    return near_duplicates.find_duplicate_components(
        read_documents(spark, folder), threshold=0.85
    )
