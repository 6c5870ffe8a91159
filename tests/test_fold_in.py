"""Tests for fold-in: serving new users and vacancies from a saved factorization without retraining or reindexing."""

import numpy as np
import pytest
from shortlist.retrieval import jobs
from shortlist.sources.storage import fingerprint


def make_pairs_df(spark, counts: np.ndarray):
    rows = [
        (f"u{user}", f"v{vacancy}", int(counts[user, vacancy]))
        for user, vacancy in zip(*counts.nonzero())
    ]
    return spark.createDataFrame(
        rows, "user_id string, vacancy_id string, n_actions bigint"
    )


def test_empty_tables_yield_no_candidates(spark, empty_dir):
    assert jobs.fresh_factor_retrieval(spark, empty_dir).count() == 0
