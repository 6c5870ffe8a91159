import numpy as np

from shortlist.operators.distances import DOT
from shortlist.operators.neighbours import TileSize, exact_neighbours
from tests.stages import stages_run
from tests.test_neighbours import make_points_df


def test_items_are_not_replicated_per_query_block(spark):
    rng = np.random.default_rng(0)
    queries = rng.integers(-99, 99, (1000, 8))
    items = rng.integers(-99, 99, (2000, 8))
    with stages_run(spark) as stages:
        results = exact_neighbours(
            make_points_df(spark, "q", queries),
            make_points_df(spark, "i", items),
            3,
            DOT,
            TileSize(10),
        ).collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10 * len(items)
    expected = np.sort(-queries @ items.T)[:, :3].tolist()
    assert {row.id: row.distances for row in results} == {
        f"q{i}": distances for i, distances in enumerate(expected)
    }
