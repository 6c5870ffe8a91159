import random
from itertools import combinations

import pytest

from shortlist.llm import jobs, statements
from shortlist.llm.lsh_forest import (
    ForestSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_df,
    expected_link_classes,
    edge_case_documents,
    prose,
    make_vocabulary,
)

WORDS = make_vocabulary(2000)


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    tokenized = [(row[1] or "").lower().split() for row in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    links = []
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(a & b)
        if 5 * intersection_size >= 4 * (len(a) + len(b) - intersection_size):
            links.append((left, right))
    return expected_link_classes([row[0] for row in rows], links)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def test_join_matches_brute_force_when_oversized_branches_are_tiled(
    spark, like_a_cluster
):
    rng = random.Random(0)
    base_text = prose(rng, WORDS, 120)
    shared_prefix = prose(rng, WORDS, 60)
    sliding_words = prose(rng, WORDS, 200).split()
    texts = [apply_random_edits(rng, base_text, rng.randrange(3)) for _ in range(150)]
    texts += [
        f"{shared_prefix} {prose(rng, WORDS, rng.randrange(1, 30))}" for _ in range(60)
    ]
    texts += [
        " ".join(sliding_words[start : start + 94]) for start in range(0, 100, 10)
    ]
    texts += [prose(rng, WORDS, 40) for _ in range(50)] + [
        base_text.upper().replace(" ", "\n")
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    rows.append(
        (
            None,
            apply_random_edits(rng, max((row[1] or "" for row in rows), key=len), 100),
        )
    )

    classes = cluster_near_duplicates(
        make_df(spark, rows), ForestSettings(block_texts=20)
    ).collect()

    assert sorted((tuple(row)[:3] for row in classes), key=repr) == brute_force_classes(
        rows
    )
    # Two different texts share a doc_id, so their classes share a class_id.
    representatives = [row for row in classes if row.kept]
    assert len(representatives) == len({row.class_id for row in classes}) + 1
    assert all(row.doc_id == row.class_id for row in representatives)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rng = random.Random(0)
    originals = [prose(rng, WORDS, 300) for _ in range(400)]
    docs_df = make_df(
        spark,
        list(
            enumerate(
                originals + [apply_random_edits(rng, text, 1) for text in originals]
            )
        )
        * 2,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == list(range(400))


def test_finds_pairs_at_threshold_alongside_large_near_duplicate_class(spark):
    rng = random.Random(0)
    shared_prefix = prose(rng, WORDS, 100)
    word_lists = [rng.sample(WORDS, 14) for _ in range(2000)]
    # The 12-word prefix of a 14-word text has 8 of its 10 shingles, giving a Jaccard similarity of 0.8.
    texts = [" ".join(words[:length]) for words in word_lists for length in (12, 14)]
    texts += [f"{shared_prefix} {word}" for word in WORDS[:1500]]
    classes = sorted(
        cluster_near_duplicates(make_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.n_links for row in classes] == [1] * 4000 + [1499] * 1500


def test_least_depth_is_largest_depth_meeting_target_recall():
    settings = ForestSettings()
    valid_depths = [
        depth for depth in range(1, 9) if 1 - (1 - 0.8**depth) ** 32 >= settings.recall
    ]
    assert max(valid_depths) == settings.least_depth == 5
    with pytest.raises(ValueError, match="no search"):
        ForestSettings(trees=1)


def test_job_matches_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(statements.NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir), expected)
