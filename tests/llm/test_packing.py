import json
import os
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shortlist.llm import claims, jobs, packing
from shortlist.llm.bm25 import SCORE_UNIT, hash_terms
from shortlist.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_related_documents,
)
from shortlist.llm.tokens import TokenEncoder, Vocabulary
from shortlist.sources.storage import materialize
from tests.llm.corpus import make_df, edge_case_documents, prose, make_vocabulary

VOCABULARY = Vocabulary.read()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = TokenEncoder(VOCABULARY)

FRAGMENTS = [
    *"aZéя1 \n\t.'-!\xa0\x85\u2003北😀\x00\x1f\u0301×",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "\nÖl",
]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def group_by_sequence(pieces: list) -> list[list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert VOCABULARY.ranks and encode_to_lists(ENCODER, texts) == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("memory_bytes", [0, 2000, 2**23])
def test_encoding_is_independent_of_chunk_cache_size(memory_bytes):
    rng = random.Random(0)
    words = make_vocabulary(400) + FRAGMENTS
    encoder = TokenEncoder(VOCABULARY, memory_bytes)
    batches = [
        [prose(rng, words, rng.randrange(40)) for _ in range(5)] for _ in range(20)
    ]
    for texts in [[""], *batches, batches[0], [""]]:
        assert encode_to_lists(encoder, texts) == list(map(ids_of, texts))


def test_rejects_shard_size_that_overflows_row_numbering():
    with pytest.raises(ValueError):
        PackingSettings(shard_bytes=2**30)


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking(tmp_path):
    reordered = json.loads(VOCABULARY.definition)
    reordered["model"]["merges"].reverse()
    (tmp_path / "reordered.json").write_text(json.dumps(reordered))
    texts = ["Hello,  World. It's another year: 1999!", ""]
    for path in (
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        str(tmp_path / "reordered.json"),
    ):
        vocabulary, tokenizer = Vocabulary.read(path), Tokenizer.from_file(path)
        assert not vocabulary.ranks and encode_to_lists(
            TokenEncoder(vocabulary), texts
        ) == [ids_of(text, tokenizer) for text in texts]


def test_term_hash_covers_whole_word_and_is_case_insensitive():
    words = [
        f"{'a' * i}b{'a' * (length - 1 - i)}"
        for length in (7, 9, 17, 25, 41)
        for i in range(length)
    ]
    assert len(set(hash_terms(pa.array([" ".join(words)]))[0].tolist())) == len(words)
    terms, counts = hash_terms(pa.array(["(RED! ЁЛКА", "", "red ёлка"]))
    assert terms[:2].tolist() == terms[2:].tolist() and counts.tolist() == [2, 0, 2]


def test_packs_edge_case_tokens_exactly_once_regardless_of_partitioning(
    spark, like_a_cluster
):
    rng = random.Random(0)
    words = make_vocabulary(200)
    rows = [
        (doc_id, prose(rng, words, rng.randrange(50))) for doc_id in range(200)
    ] + edge_case_documents()
    rows += [(1000 + i, "precisely identical wording " * 4) for i in range(150)] + [
        (7, "wording")
    ] * 1100
    packing_settings = PackingSettings(
        window=128, waves=2, last_rounds=1, shard_bytes=15_000
    )
    pieces = pack_related_documents(
        make_df(spark, rows), settings=packing_settings
    ).collect()

    def explode_tokens(
        doc_id: int | None, token_ids: list[int], doc_tokens: int, start: int = 0
    ) -> list[tuple]:
        return [
            (doc_id, doc_tokens, position, token)
            for position, token in enumerate(token_ids, start)
        ]

    actual = (
        explode_tokens(
            piece.doc_id,
            np.frombuffer(piece.ids, "<u4").tolist(),
            piece.doc_tokens,
            piece.start,
        )
        for piece in pieces
    )
    expected = (
        explode_tokens(doc_id, [*ids_of(text), 1], len(ids_of(text)) + 1)
        for doc_id, text, *_ in rows
    )
    assert Counter(chain(*actual)) == Counter(chain(*expected)) and all(
        4 * piece.length == len(piece.ids) for piece in pieces
    )
    *full_sequences, last_sequence = group_by_sequence(pieces)
    assert {sum(piece.length for piece in sequence) for sequence in full_sequences} == {
        128
    } and last_sequence[0].sequence_id == len(full_sequences)

    sequence_bytes = [
        b"".join(piece.ids for piece in sequence)
        for sequence in (*full_sequences, last_sequence)
    ]
    repacked_df = pack_related_documents(
        make_df(spark, rows[::-1], partitions=1),
        settings=replace(packing_settings, shard_bytes=2**20),
    )
    assert [
        row.ids for row in sorted(assemble_sequences(repacked_df).collect())
    ] == sequence_bytes


def test_sequences_group_by_topic_and_avoid_adjacent_duplicates(spark):
    rng = random.Random(0)
    words = make_vocabulary(1000)
    rows = [
        (doc_id, f"the {prose(rng, words[doc_id % 10 :: 10], 12)} of it")
        for doc_id in range(500)
    ]
    pieces = pack_related_documents(
        make_df(spark, rows * 2), settings=PackingSettings(window=256)
    ).collect()
    pairs = [
        pair
        for sequence in group_by_sequence(pieces)
        for pair in pairwise(piece.doc_id for piece in sequence)
    ]
    assert np.mean([left % 10 == right % 10 for left, right in pairs]) > 0.85
    assert sum(left == right for left, right in pairs) <= 1


def test_terms_unique_to_duplicated_document_do_not_exhaust_query_budget(spark):
    rows = [
        (
            doc_id,
            " ".join(
                [
                    f"pair{doc_id % 10}",
                    *(f"own{doc_id}x{i}" for i in range(20 - doc_id)),
                ]
            ),
        )
        for doc_id in range(20)
    ]
    lengths = [len(ids_of(text)) + 1 for _, text in rows]
    padded_rows = [
        (doc_id, text + " ." * (200 - lengths[doc_id] - lengths[doc_id + 10]))
        for doc_id, text in rows[:10]
    ] + rows[10:]
    packed_df = pack_related_documents(
        make_df(spark, padded_rows * 2),
        settings=PackingSettings(window=200, waves=1, last_rounds=1),
    )
    sequences = group_by_sequence(packed_df.collect())
    assert len(sequences) == 20
    for seed, neighbour in sequences:
        assert neighbour.doc_id - seed.doc_id == 10 and neighbour.similarity > 0


def test_short_documents_unmatched_by_long_documents_become_seeds(spark):
    rng = random.Random(0)
    latin = make_vocabulary(50)
    cyrillic = make_vocabulary(50, syllables="да ми но ру")
    rows = [
        (doc_id, prose(rng, latin, 80) if doc_id < 60 else prose(rng, cyrillic, 4))
        for doc_id in range(460)
    ]
    pieces = pack_related_documents(
        make_df(spark, rows), settings=PackingSettings(256, waves=2, rounds=1)
    ).collect()
    assert (
        len(
            {
                piece.doc_id
                for piece in pieces
                if piece.doc_id >= 60 and piece.similarity > 0
            }
        )
        > 250
    )


def bm25_score_matrix(texts: list[str]) -> np.ndarray:
    """Return pairwise BM25 scores with one row per query text. Weights are quantized as in the index."""
    words = sorted({word for text in texts for word in text.split()})
    term_freqs = np.array(
        [
            [counts[word] for word in words]
            for counts in (Counter(text.split()) for text in texts)
        ]
    )
    doc_freqs = (term_freqs > 0).sum(axis=0)
    doc_lengths = np.array([len(text) + 1 for text in texts])
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * 2.2
        * term_freqs
        / (term_freqs + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean())[:, None])
    )
    return (term_freqs > 0) @ (np.ceil(weights / SCORE_UNIT) * SCORE_UNIT).T


def test_each_seed_retrieves_global_top_k_available_neighbours(spark, monkeypatch):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(600)]
    texts = [
        f"the {prose(rng, words[:20], 3)} {prose(rng, words, rng.randrange(2, 30))}"
        for _ in range(300)
    ]
    scores = bm25_score_matrix(texts)
    lengths = [len(ids_of(text)) + 1 for text in texts]
    rounds = []
    doc_ids = {}
    original_neighbour_lists = claims.neighbour_lists
    original_measured = packing._measured

    def spy_measured(*args):
        docs_df = original_measured(*args)
        doc_ids.update(docs_df.select("row", "doc_id").collect())
        return docs_df

    def spy_neighbour_lists(index, claimed_df, depth, stretch):
        neighbours_df = materialize(
            original_neighbour_lists(index, claimed_df, depth, stretch)
        )
        rounds.append(
            (
                claimed_df.collect(),
                neighbours_df.orderBy("rank").collect(),
                depth,
                stretch,
            )
        )
        return neighbours_df

    monkeypatch.setattr(packing, "_measured", spy_measured)
    monkeypatch.setattr(claims, "neighbour_lists", spy_neighbour_lists)
    packing_settings = PackingSettings(window=128, waves=2, depth=3, shard_bytes=2000)
    pieces = pack_related_documents(
        make_df(spark, list(enumerate(texts))), settings=packing_settings
    ).collect()

    initial_seeds = {doc_ids[row.seed] for row in rounds[0][1]}
    for claimed, neighbours, depth, stretch in rounds:
        seeds = initial_seeds | {
            doc_ids[row.seed] for row in claimed if row.seed == row.row
        }
        remaining = {
            doc_id: lengths[doc_id]
            - sum(row.length for row in claimed if doc_ids[row.row] == doc_id)
            for doc_id in range(300)
        }
        for seed in seeds:
            assigned = {
                doc_ids[row.row]: row.length
                for row in claimed
                if doc_ids[row.seed] == seed != doc_ids[row.row]
            }
            max_length = stretch * (128 - lengths[seed] - sum(assigned.values()))
            candidates = {
                doc_id: scores[seed, doc_id]
                for doc_id in remaining.keys() - seeds - assigned.keys()
                if 0 < remaining[doc_id] <= max_length
            }
            score_pairs = [
                (row.score, candidates[doc_ids[row.row]])
                for row in neighbours
                if doc_ids[row.seed] == seed
            ]
            assert score_pairs == [
                (score, score)
                for score in sorted(candidates.values(), reverse=True)[:depth]
            ]
    for piece in chain(*group_by_sequence(pieces)):
        seed = piece.doc_id if piece.doc_id in seeds else seed
        assert piece.similarity in (0, scores[seed, piece.doc_id])
    assert len(seeds) > 1.5 * len(initial_seeds) > 50 and len(rounds) == 5
    assert (
        len(seeds | {piece.doc_id for piece in pieces if piece.similarity}) > 0.9 * 300
    )


def test_rare_term_document_frequency_is_exact_with_millions_of_postings(spark):
    common_text = " ".join(
        np.base_repr(number, 36) for number in range(36**3, 36**3 + 2**16)
    )
    texts = [f"{common_text} pair{i:02}" for i in range(66)] + [
        f"pair{i:02}" for i in range(66)
    ]
    packing_settings = PackingSettings(
        len(ids_of(texts[0])) + 9, waves=1, last_rounds=1
    )
    packed_df = pack_related_documents(
        make_df(spark, list(enumerate(texts))), settings=packing_settings
    )
    pieces = packed_df.filter("similarity > 0").select("similarity").collect()
    idf = np.log(1 + (132 - 2 + 0.5) / (2 + 0.5))
    mean_length = np.mean([len(text) + 1 for text in texts])
    expected = idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 7 / mean_length))
    assert [piece.similarity for piece in pieces] == pytest.approx(
        [expected] * 66, abs=0.01
    )


def test_job_returns_correct_checksum_for_each_piece(
    spark, corpus_dir, corpus_database
):
    rows = corpus_database.sql("SELECT doc_id, text FROM documents").fetchall()
    token_ids_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in rows
    }
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens and len(
        group_by_sequence(pieces)
    ) == -(-total_tokens // 2048)
