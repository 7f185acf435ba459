"""Apply per-document filtering results to a document table, preserving all of its columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import split_by_bloom_filter, without
from ordermill.sources.scratch import materialize


def drop_documents(docs: DataFrame, docs_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``docs_to_drop``. Rows with a null ``doc_id`` are kept.

    Only rows that match a Bloom filter of the ids to drop are shuffled for the anti join.
    """
    ids_to_drop = materialize(docs_to_drop.select("doc_id").dropna())
    possible_matches, non_matches = split_by_bloom_filter(
        docs.select("doc_id", F.struct("*").alias("row")), ids_to_drop
    )
    return non_matches.union(without(possible_matches, ids_to_drop)).select("row.*")
