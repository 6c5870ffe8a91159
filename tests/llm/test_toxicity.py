"""The insults and their obfuscations in this module are synthetic test data."""

import random
import unicodedata
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shortlist.llm import deobfuscation, jobs, toxicity
from shortlist.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.corpus import make_df, edge_case_documents, prose, make_vocabulary

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
WORDS = make_vocabulary(300) + ["a", "glossy", "stable", "list"]
INSULTS = ["blockhead", "dimwit", "slimeball", "toerag"]

OBFUSCATIONS = [
    lambda word: word.translate(str.maketrans("aeiost", "431057")),
    lambda word: word.translate(str.maketrans("ails", "@!1$")),
    " ".join,
    ". ".join,
    lambda word: "-".join(word.upper()),
    lambda word: "*".join(word),
    lambda word: word[:2] + word[2] * 6 + word[3:],
    lambda word: "".join(letter * 2 for letter in word),
    lambda word: f"{word[:3]}\N{ZERO WIDTH SPACE}{word[3:]}",
    lambda word: "_".join(word.translate(str.maketrans("eio", "310"))),
    lambda word: word.translate(str.maketrans("aceio", "асеіο")),
    lambda word: "".join(
        unicodedata.lookup(f"FULLWIDTH LATIN CAPITAL LETTER {letter}")
        for letter in word
    ),
    lambda word: " ".join(
        unicodedata.lookup(f"MATHEMATICAL BOLD SMALL {letter}") for letter in word
    ),
]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (1, None), (10_001, 0), (10_001, 0)]
    for doc_id in range(600):
        insult = rng.choice(INSULTS) * (doc_id % 4 == 0)
        rows.append(
            (doc_id, f"{prose(rng, WORDS, 20)} {insult} {prose(rng, WORDS, 20)}.")
        )
        labels.append((doc_id, int(bool(insult))))
    # Near-duplicates of one toxic text must not turn its benign words into toxicity features.
    rows += [(1000 + i, f"meadow dimwit brook {rng.choice(WORDS)}") for i in range(40)]
    labels += [(1000 + i, 1) for i in range(40)]
    return ToxicityModel.fit(
        make_df(spark, rows + edge_case_documents()),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def read(spark, model: ToxicityModel, texts: list[str | None]) -> list:
    docs_df = make_df(spark, list(enumerate(texts)))
    return sorted(
        docs_df.select(
            "doc_id", model.restored().alias("text"), model.score().alias("p")
        ).collect()
    )


def test_obfuscated_insults_are_restored_and_detected(spark, model):
    cases = list(product(INSULTS, OBFUSCATIONS))
    results = read(
        spark,
        model,
        [f"{WORDS[0]} {obfuscate(insult)} {WORDS[1]}!!" for insult, obfuscate in cases],
    )
    assert [row.text for row in results] == [
        f"{WORDS[0]} {insult} {WORDS[1]}!!" for insult, _ in cases
    ]
    assert all(row.p >= THRESHOLD for row in results)


def test_insult_is_restored_at_any_offset_in_long_letter_spaced_text(spark, model):
    passages = [" ".join(f"{'kalo' * 20:.{length}}dimwit") for length in range(24, 40)]
    assert all("dimwit" in row.text for row in read(spark, model, passages))


def test_segmented_lattice_decodes_same_as_unsegmented(monkeypatch):
    rng = random.Random(0)
    counts = np.zeros(2**20, np.int64)
    deobfuscation.count_characters(
        pa.array([prose(rng, WORDS + INSULTS * 9, 9000)]), counts
    )
    model = deobfuscation.smooth_counts(counts)
    original_lattices = deobfuscation._lattices
    obfuscated = [
        rng.choice([*OBFUSCATIONS[:6], str, str])(rng.choice(WORDS[:9] + INSULTS))
        for _ in range(600)
    ]
    texts = pa.array(
        [rng.choice(["", " ", "-"]).join(obfuscated[start::30]) for start in range(30)]
    )
    segmented_result = deobfuscation.as_texts(*deobfuscation.deobfuscate(texts, model))

    def build_unsegmented_lattice(*args):
        positions, options, costs, _ = original_lattices(*args)
        return positions, options, costs, np.array([0, len(positions)])

    monkeypatch.setattr(deobfuscation, "_lattices", build_unsegmented_lattice)
    assert (
        deobfuscation.as_texts(*deobfuscation.deobfuscate(texts, model))
        == segmented_result
    )


def test_insult_adjacent_to_symbol_is_detected(spark, model):
    texts = [
        template.format(insult)
        for insult in INSULTS
        for template in ("@{}", "${}$", "({})", "|{}|", "*{}*", "+{}")
    ]
    assert all(row.p >= THRESHOLD for row in read(spark, model, texts))


def test_clean_texts_are_unchanged_and_insult_at_end_of_long_text_is_detected(
    spark, model
):
    long_text = prose(random.Random(1), WORDS, 50_000)
    clean_texts = [
        None,
        "",
        "a glossy list, 2024: 15 + 300 (stable)",
        "meadow brook",
        "北京 😀",
        "сорт! itрынок",
        long_text,
    ]
    *clean_rows, toxic_row = read(spark, model, [*clean_texts, f"{long_text} d1mw1t"])
    assert [row.text for row in clean_rows] == [text or "" for text in clean_texts]
    assert all(0 <= row.p < 0.1 for row in clean_rows) and THRESHOLD <= toxic_row.p <= 1


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    docs_df = make_df(
        spark, [*edge_case_documents(), (1, "what a t0erag"), (2, "x1" * 5000)]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(edge_case_documents()) + 1
    )


def test_rare_insult_is_learned_despite_long_toxic_near_duplicates(spark):
    rng = random.Random(0)
    filler_words = make_vocabulary(5000, syllables="ba de fi go hu ja ke ly")
    rows = [(f"{' '.join(filler_words)} dimwit {word}", 1) for word in WORDS[:30]]
    rows += [
        (f"{prose(rng, WORDS, 20)} {insult}", 1) for insult in ("dimwit", "toerag") * 8
    ]
    rows += [(prose(rng, WORDS, 20), 0) for _ in range(300)]
    texts, labels = (list(enumerate(column)) for column in zip(*rows))
    model = ToxicityModel.fit(
        make_df(spark, texts), make_df(spark, labels, LABELS_SCHEMA)
    )
    rare, common, benign = read(
        spark, model, ["toerag", "dimwit", " ".join(filler_words)]
    )
    assert min(rare.p, common.p) >= THRESHOLD and benign.p < 0.1


def test_every_feature_with_sufficient_support_is_a_candidate(spark):
    long_text = " ".join(make_vocabulary(5000))
    rows = [(long_text, True, 1.0)] * 5 + [("harmless", False, 1.0)] * 100
    examples_df = spark.createDataFrame(
        rows, "text string, toxic boolean, weight double"
    )
    assert len(toxicity._select_candidate_features(examples_df, 0.05)) > 5000


def test_distributed_gradient_aggregation_matches_in_memory(spark):
    rows = [([0, 2], [1, 3], 1.0), ([], [], 0.5), ([2], [2], 0.25)] * 3
    feature_counts_df = spark.createDataFrame(
        rows, "cues array<int>, counts array<int>, weight double"
    )
    in_memory, distributed = (
        toxicity._make_gradient_aggregator(feature_counts_df, collect)(
            np.array([0.5, 0.1, 0.2]), 0.01
        )
        for collect in (True, False)
    )
    assert distributed == pytest.approx(in_memory) and in_memory[0] == pytest.approx(
        3 / (1 - 0.99 * 0.5 * 0.8**3)
    )


def test_viterbi_finds_maximum_likelihood_path():
    rng = np.random.default_rng(0)
    language_model = deobfuscation.smooth_counts(rng.poisson(0.5, 32**4))
    offsets = np.array([0, 1, 7, 10, 16])
    symbols = rng.integers(-1, 4, (16, 3))
    costs = rng.choice([0, 1, 2.5, np.inf], (16, 3)).astype(np.float32)
    costs[:, 0] = 1

    def log_likelihood(rows: range, columns) -> float:
        total, context = -costs[rows, columns].sum(), 0
        for symbol in symbols[rows, columns]:
            if symbol >= 0:
                total += language_model[context * 32 + symbol]
                context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    decoded_path = deobfuscation.viterbi(symbols, costs, offsets, language_model)
    for rows in map(range, offsets, offsets[1:]):
        best_score = max(
            log_likelihood(rows, path) for path in product(range(3), repeat=len(rows))
        )
        assert log_likelihood(rows, decoded_path[rows]) == pytest.approx(
            best_score, abs=1e-4
        )


def test_job_meets_holdout_recall_and_precision_without_label_leakage(
    spark, corpus_dir, corpus_database, tmp_path
):
    labels = dict(corpus_database.sql("SELECT doc_id, toxic FROM labels").fetchall())
    rows = sorted(jobs.toxicity_scores(spark, corpus_dir).collect())
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    true_positives = outcomes.all(axis=1).sum()
    assert (
        true_positives / outcomes[:, 0].sum() > 0.5
        and true_positives / outcomes[:, 1].sum() > 0.8
    )

    flipped_labels = [
        labels[row.doc_id] ^ row.held_out for row in rows if row.doc_id in labels
    ]
    pq.write_table(
        pa.table([sorted(labels), flipped_labels], schema=LABELS_SCHEMA),
        tmp_path / "labels.parquet",
    )
    rerun_rows = sorted(
        jobs.toxicity_scores(spark, f"{tmp_path},{corpus_dir}").collect()
    )
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows]
    )
