"""End-to-end tests for the corpus pipeline, from documents to sequences. The credential used here is fake."""

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm.tokens import DEFAULT_TOKENIZER
from ordermill.sources.scratch import materialize
from tests.llm.corpus import corpus, generate_prose
from tests.support import collect_sorted


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, generate_prose(rng, 150), "en", "ab"[doc_id % 2])
        for doc_id in range(60)
    ]
    secret_row = (60, generate_prose(rng, 150) + " password: made-up-value", "en", "b")
    dropped_rows = [
        (61, clean_rows[0][1] + " more", "en", "a"),
        (62, "short", "en", "a"),
        (63, None, None, None),
    ]
    outputs = [corpus(spark, [*clean_rows, secret_row, *dropped_rows])]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    input_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = outputs
    assert all(df.dtypes == input_df.dtypes for df in outputs[:-1])
    assert collect_sorted(filtered_df, "doc_id") == list(zip(range(62)))
    assert collect_sorted(deduplicated_df, "doc_id") == list(zip(range(61)))
    redacted_text = secret_row[1].replace("password: made-up-value", "[REDACTED]")
    assert collect_sorted(
        redacted_df.exceptAll(deduplicated_df), "doc_id", "text", "n_chars"
    ) == [(60, redacted_text, len(redacted_text))]
    source_counts = Counter(source for (source,) in collect_sorted(mixed_df, "source"))
    assert abs(source_counts["a"] - 20) <= 1 and abs(source_counts["b"] - 41) <= 1
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    decoded = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()))
        for row in packed_df.collect()
    ]
    assert sorted(decoded) == collect_sorted(mixed_df, "doc_id", "text")


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    rng = random.Random(2)
    duplicate_row = (1, generate_prose(rng, 30))
    long_text = generate_prose(rng, 60_000)
    docs_df = corpus(
        spark,
        [
            duplicate_row,
            duplicate_row,
            (2, None, None, None),
            (3, ""),
            (None, generate_prose(rng, 30)),
            (4, long_text),
        ],
    )
    outputs = {
        name: stage(spark, docs_df, "").collect()
        for name, stage in corpus_pipeline.STAGES
    }
    row_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert row_counts["quality_rules"] == {1: 2, None: 1, 4: 1}
    assert (
        row_counts["near_duplicates"]
        == row_counts["secret_scan"]
        == {1: 2, 2: 1, 3: 1, None: 1, 4: 1}
    )
    assert row_counts["source_mix"] == {1: 2, 3: 1, None: 1, 4: 1}
    assert row_counts["best_fit_packing"].pop(4) > 50 and row_counts[
        "best_fit_packing"
    ] == {1: 2, 2: 1, 3: 1, None: 1}


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
