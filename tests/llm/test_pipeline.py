"""The offensive language in this module is synthetic test data."""

import random

import pyarrow as pa
from shortlist.llm import __main__ as command
from tests.llm.corpus import make_df, prose

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    make_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_cli_runs_job_and_writes_output(spark, corpus_dir, tmp_path):
    command.main(
        ["source_mixture", corpus_dir, "--epochs", "3", "--out", str(tmp_path)]
    )
    assert 2500 < spark.read.parquet(str(tmp_path)).count() < 3500
