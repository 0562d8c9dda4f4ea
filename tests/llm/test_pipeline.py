"""End-to-end tests for the five pipeline stages, using a synthetic corpus with a case for each stage."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from orderloom.storage.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

QUESTION = generate_prose(500, 25)


def write_inputs(spark, input_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(documents(spark, rows).toArrow(), input_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), input_dir / "benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    footer = generate_prose(501, 12)
    cases = {
        100: generate_prose(100).replace(" ", "### "),
        101: generate_prose(1),
        # Same words with different line breaks, so only the SimHash fingerprint detects the duplicate.
        102: generate_prose(2).replace("\n", " "),
        103: f"{generate_prose(103)} {QUESTION}",
        104: f"{generate_prose(104)}\n{footer}",
        105: f"{generate_prose(105)}\n{footer}",
    }
    rows = [
        *((doc_id, generate_prose(doc_id)) for doc_id in range(30)),
        *cases.items(),
        *EDGE_CASE_ROWS,
    ]
    input_dir = write_inputs(spark, tmp_path, rows)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES

    docs_df, removed_ids_by_stage = (
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        {},
    )
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, input_dir))
        assert filtered_df.schema == docs_df.schema
        removed_ids_by_stage[name] = {
            doc_id
            for (doc_id,) in collect_rows(docs_df, "doc_id")
            - collect_rows(filtered_df, "doc_id")
        }
        docs_df = filtered_df
    assert removed_ids_by_stage == {
        "quality_rules": {100, 900, 901, 902, 904, 905, None},
        "line_dedup": {101},
        "near_dedup": {102, 908},
        "decontamination": {103},
    }
    assert collect_rows(docs_df.filter("doc_id = 105"), "text", "n_chars") == {
        (generate_prose(105), len(generate_prose(105))): 1
    }
    assert collect_rows(
        packing_stage(spark, docs_df, input_dir).filter("start = 0"), "doc_id"
    ) == collect_rows(docs_df, "doc_id")


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, [(1, "too short")])
    )
    assert packed_df.isEmpty() and {"sequence_id", "ids"} < set(packed_df.columns)
