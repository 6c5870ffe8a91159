from collections import Counter

from shortlist.catalogue.popularity import compute_daily_stats
from shortlist.operators.joins import as_of_join, lookup_join


def test_as_of_join_with_lookup_table_matches_separate_joins(spark):
    keys = ["a", "twice", "quiet", "undated", "unlisted", None]
    times = [None, *range(7)]
    df = spark.createDataFrame(
        [(key, time) for key in keys for time in times], "key string, day int"
    )
    changes = [
        ("a", None),
        ("a", 2),
        ("a", 4),
        ("twice", 3),
        ("undated", None),
        ("unlisted", 1),
        (None, 1),
    ]
    versions_df = spark.createDataFrame(
        [(*change, n) for n, change in enumerate(changes)],
        "key string, since int, value int",
    )
    lookup_df = spark.createDataFrame(
        enumerate(["a", "twice", "twice", "quiet", "undated", None]),
        "fact int, key string",
    )
    expected_df = as_of_join(
        lookup_join(df, lookup_df, "key"), versions_df, "key", "day", "since"
    )
    actual_df = as_of_join(df, versions_df, "key", "day", "since", lookup_df)
    assert actual_df.columns == expected_df.columns and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())
