import hashlib

import pyarrow.parquet as pq
import pytest

from shortlist.llm import jobs, statements
from shortlist.llm.digest_index import DigestIndex
from shortlist.llm.tables import text_digest
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_df, edge_case_documents


def add_and_collect_decisions(index: DigestIndex, rows: list[tuple]) -> list[tuple]:
    return collect_sorted_rows(
        index.add(make_df(index.spark, rows)).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )


def test_job_matches_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(statements.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_duplicates(spark, corpus_dir), expected)


def test_incremental_deduplication_keeps_document_from_earliest_batch(spark, tmp_path):
    first_batch = [(1, "a"), (2, "a"), (3, "b")]
    second_batch = [(4, "a"), (5, "c"), (6, "c"), (7, "A")]
    decisions = add_and_collect_decisions(
        DigestIndex(spark, str(tmp_path), buckets=2), first_batch
    )
    assert decisions == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    initial_files = set(tmp_path.glob("*.parquet"))

    for _ in range(2):
        decisions = add_and_collect_decisions(
            DigestIndex(spark, str(tmp_path)), second_batch
        )
        assert decisions == [
            (4, 2, 1, False),
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 7, 1, True),
        ]

    digests_by_file = {
        file: pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("*.parquet")
    }
    assert initial_files < set(digests_by_file) and all(
        digests == sorted(digests) for digests in digests_by_file.values()
    )
    assert sorted(sum(digests_by_file.values(), [])) == sorted(
        hashlib.sha256(text.encode()).digest() for text in "abcA"
    )


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests_df = (
        spark.range(5)
        .selectExpr("string(id) AS text")
        .select(text_digest().alias("digest"))
    )
    with index.table() as table:
        plan = (
            index.unseen(digests_df, table)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_rejects_bucket_count_mismatch_and_non_index_directory(spark, tmp_path):
    DigestIndex(spark, str(tmp_path / "index"), buckets=2)
    with pytest.raises(ValueError, match="has 2 buckets"):
        DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    with pytest.raises(FileExistsError):
        DigestIndex(spark, str(tmp_path))


def test_deduplicate_keeps_one_row_per_text_with_edge_cases_and_skew(
    spark, like_a_cluster
):
    rows = edge_case_documents() + [
        (doc_id, "hot", "en", "web") for doc_id in range(300)
    ]
    docs_df, max_id_by_text = make_df(spark, rows), {}
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        max_id_by_text[text or ""] = doc_id
    deduplicated_df = DigestIndex(spark).deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        ((row.text or "", row.doc_id) for row in deduplicated_df.collect())
    ) == sorted(max_id_by_text.items())


def test_empty_input_returns_no_rows(spark):
    assert add_and_collect_decisions(DigestIndex(spark), []) == []


def test_compaction_writes_one_file_per_bucket_and_preserves_decisions(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/grown", buckets=2)
    for first_id in (0, 40):
        index.add(
            make_df(
                spark,
                [
                    (doc_id, f"text {doc_id % 60}")
                    for doc_id in range(first_id, first_id + 40)
                ],
            )
        )
    for _ in range(2):
        compacted_index = index.compact_into(f"{tmp_path}/compact", buckets=3)
    assert [
        len(list(tmp_path.glob(f"{name}/*.parquet"))) for name in ("grown", "compact")
    ] == [4, 3]

    batch_df = make_df(spark, [(100 + i, f"text {i}") for i in range(30, 70)])
    decisions = sorted(compacted_index.add(batch_df).collect())
    assert decisions == sorted(index.add(batch_df).collect())
    assert [row.keep_id for row in decisions] == [*range(30, 60), *range(160, 170)]
