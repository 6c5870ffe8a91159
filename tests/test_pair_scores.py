import numpy as np
import pytest

from shortlist.operators.neighbours import TileSize
from shortlist.retrieval import stored
from tests.stages import shuffle_write_bytes, stages_run
from tests.test_neighbours import make_points_df


@pytest.mark.parametrize("size", [TileSize(), TileSize(queries=7, item_values=20_000)])
def test_score_pairs_does_not_shuffle_a_vector_per_pair(spark, like_a_cluster, size):
    rng = np.random.default_rng(0)
    users, vacancies = (
        rng.random((count, 128), np.float32).astype(float) for count in (50, 400)
    )
    pairs_df = spark.range(51 * 401).selectExpr(
        "concat('u', id % 51) AS user_id", "concat('v', id DIV 51) AS vacancy_id"
    )
    with stages_run(spark) as stages:
        scored = stored.score_pairs(
            pairs_df,
            make_points_df(spark, "u", users),
            make_points_df(spark, "v", vacancies),
            size,
        ).collect()
    expected = {
        (f"u{user}", f"v{vacancy}"): score
        for (user, vacancy), score in np.ndenumerate(users @ vacancies.T)
    }
    assert len(scored) == len(expected) and {
        (row.user_id, row.vacancy_id): row.score for row in scored
    } == pytest.approx(expected)
    assert shuffle_write_bytes(stages) < len(expected) * 4 * 128 / 3
