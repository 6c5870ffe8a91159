import math
from collections import Counter

import pytest

from shortlist.llm import jobs, statements
from shortlist.llm.mixing import mix_sources
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, edge_case_documents


def test_job_repetition_rates_match_reference_sql(spark, corpus_dir, corpus_database):
    mixed_df = jobs.source_mixture(spark, corpus_dir)
    expected = corpus_database.sql(statements.REPETITION_RATES_SQL).to_arrow_table()
    assert_same_rows(
        mixed_df.select("source", "target_weight", "rate").distinct(), expected
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def uneven(spark):
    source_expr = "CASE WHEN id < 2 THEN 'rare' WHEN id < 1000 THEN NULL WHEN id < 1100 THEN 'unwanted' ELSE 'hot' END"
    return spark.range(6000).selectExpr(
        "id AS doc_id", "'some text' AS text", f"{source_expr} AS source"
    )


def test_copy_counts_match_inverse_poisson_cdf_and_target_weights(uneven):
    mixed_rows = mix_sources(
        uneven, {"hot": 2, None: 1, "rare": 1, "absent": 9}, epochs=2, seed=7
    ).collect()

    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"hot": 6000, None: 3000, "rare": 3000}, rel=0.06
    )
    rates = {row.source: row.rate for row in mixed_rows}
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert rates["rare"] == pytest.approx(1500)
    for doc_id, source, row_hash in uneven.selectExpr(
        "doc_id", "source", "xxhash64(7, doc_id, text)"
    ).collect():
        residual = (row_hash % 2**64 >> 11) / 2**53
        count = 0
        rate = rates.get(source)
        while (
            rate
            and (
                residual := residual
                - math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            )
            >= 0
        ):
            count += 1
        assert copy_counts[doc_id] == count
    assert {(row.doc_id, row.copy) for row in mixed_rows} == {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }


def test_shuffle_order_depends_on_seed_not_partitioning(uneven, configure):
    def collect_order(docs_df, seed: int) -> list[tuple]:
        return [
            tuple(row)
            for row in mix_sources(docs_df, seed=seed)
            .select("shuffle_key", "doc_id")
            .collect()
        ]

    baseline = collect_order(uneven, seed=0)
    assert baseline == sorted(baseline) and baseline != collect_order(uneven, seed=1)
    assert sum(
        left[1] < right[1] for left, right in zip(baseline, baseline[1:])
    ) == pytest.approx(len(baseline) / 2, rel=0.05)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_order(uneven.repartition(5), seed=0) == baseline


def test_upsamples_edge_case_rows_and_preserves_extra_columns(spark, like_a_cluster):
    docs_df = make_df(spark, edge_case_documents())
    mixed_df = mix_sources(docs_df, exponent=1, epochs=12)
    assert sorted(mixed_df.columns) == sorted([*docs_df.columns, "target_weight"])
    rows = mixed_df.collect()
    assert {tuple(row)[:4] for row in rows} == set(edge_case_documents())
    assert all(
        row.origin == row.doc == "clash" and row.rate == pytest.approx(12)
        for row in rows
    )


def test_empty_input_unmatched_weights_and_negative_weights(spark, uneven):
    assert (
        mix_sources(make_df(spark, [])).count()
        == mix_sources(uneven, {"absent": 1}).count()
        == 0
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(uneven, {"hot": -1})
