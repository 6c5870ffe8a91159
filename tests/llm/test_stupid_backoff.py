import math
import random
from collections import Counter

import pytest
import regex

from shortlist.llm import jobs, statements
from shortlist.llm.stupid_backoff import BackoffSettings, compute_backoff_scores
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, edge_case_documents, prose, make_vocabulary


def words_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - length : end])
                for length in range(min(order, end) + 1)
            )
    return counts


def log_score(
    text: str | None, counts: Counter, held_out_counts: Counter, order: int
) -> float:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(1, counts[()] - held_out_counts[()])
        count = counts[ngram] - held_out_counts[ngram]
        return (
            count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if count
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log(score(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


def test_backoff_matches_worked_example(spark):
    training_df = make_df(spark, [(1, "the cat sat"), (2, "The cat ran, the dog sat.")])
    (row,) = compute_backoff_scores(
        make_df(spark, [(3, "the cat sat dog sat still")]), training_df
    ).collect()
    # the: 3/9; cat: 2/3 given "the"; sat: 1/2 given "the cat"; dog: unigram backoff; sat: bigram backoff to "dog sat".
    word_scores = [3 / 9, 2 / 3, 1 / 2, 0.4**2 / 9, 0.4, 0.4**3 / 9]
    assert tuple(row) == pytest.approx(
        (3, 6, 1, math.log(math.prod(word_scores)), math.prod(word_scores) ** (-1 / 6))
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 2**23), (5, 40_000)])
def test_documents_are_scored_with_leave_one_out_counts(
    spark, like_a_cluster, order, block_bytes
):
    rng, words = random.Random(0), make_vocabulary(12)
    rows = [
        (doc_id, prose(rng, words, rng.randrange(60))) for doc_id in range(200)
    ] + edge_case_documents()
    rows += [(1000 + i, "all work and no play " * 3) for i in range(150)]
    settings = BackoffSettings(order, block_bytes=block_bytes, collision_rate=1e-12)

    scored_rows = compute_backoff_scores(
        make_df(spark, rows), settings=settings
    ).collect()

    counts = count_ngrams([row[1] for row in rows], order)
    expected = sorted(
        (
            repr(doc_id),
            len(words_of(text)),
            log_score(text, counts, count_ngrams([text], order), order),
        )
        for doc_id, text, *_ in rows
    )
    actual = sorted(
        (repr(row.doc_id), row.n_words, row.log_score) for row in scored_rows
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scored_rows)


def test_handles_empty_scoring_or_training_input(spark):
    empty_df = make_df(spark, [])
    single_doc_df = make_df(spark, [(1, "word")])
    assert (
        compute_backoff_scores(empty_df).count()
        == compute_backoff_scores(empty_df, single_doc_df).count()
        == 0
    )
    assert tuple(
        compute_backoff_scores(single_doc_df, empty_df).first()
    ) == pytest.approx((1, 1, 1, math.log(0.4), 2.5))


def test_job_matches_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(statements.FLUENCY_SCORES_SQL).to_arrow_table()
    assert_same_rows(jobs.fluency_scores(spark, corpus_dir), expected)
