"""Small test corpora. All text, personal data and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import snapshot_folder, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row spans kept size length piece start offset ids item bucket block copies n_words vector family component_id "
    "satisfied trigram bytes findings prefix score rank target _word"
).split()
SYLLABLES = "ba re ti mo ul an st er ké ño in th".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` tuples, with extra columns to test name collisions."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return table(spark, DOCUMENT_SCHEMA, full_rows).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra"))
    )


def load_texts(scale: str = "sf0.001") -> dict[int, str | None]:
    documents = pq.read_table(f"{snapshot_folder(scale)}/documents.parquet")
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )
