import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import jobs
from shortlist.llm.batches import lengths_to_offsets
from shortlist.llm.packets import pack_arrays, unpack_arrays
from shortlist.llm.sentence_pieces import PieceModel, decoded_text, encode_texts
from shortlist.llm.tables import select_id_and_text
from shortlist.llm.word_table import WordBlocks
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df, edge_case_documents, prose, make_vocabulary

MODEL = PieceModel.read()
REFERENCE_PROCESSOR = MODEL.processor

FRAGMENTS = [
    *"aZéя1 \n\t\r.'▁▂—\xa0 北😀𓀀\x00́�",
    "  ",
    " " * 17,
    " the",
    "ing",
    "<s>",
    "</s>",
    "<0x0A>",
]


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = make_vocabulary(300) + FRAGMENTS
    duplicates = [(doc_id, "the same few words again") for doc_id in range(200, 300)]
    return (
        [(doc_id, prose(rng, words, rng.randrange(60))) for doc_id in range(200)]
        + duplicates
        + edge_case_documents()
    )


def test_packed_arrays_round_trip():
    arrays = (
        np.array([0, 2**64 - 1], np.uint64),
        np.empty(0, np.uint16),
        np.float32([1.5, -2, 0])[::2],
    )
    unpacked = unpack_arrays(pack_arrays(*arrays), np.uint64, np.uint16, np.float32)
    assert [array.tolist() for array in unpacked] == [
        array.tolist() for array in arrays
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    words, counts = MODEL.marked_words(pa.array([*texts, "last"]))
    ids = MODEL.segment(words)
    offsets = lengths_to_offsets(counts)
    assert [
        ids[start:stop].flatten().to_pylist()
        for start, stop in zip(offsets, offsets[1:-1])
    ] == REFERENCE_PROCESSOR.encode(texts)


@pytest.mark.parametrize(
    "add_bos, add_eos, block_bytes", [(False, False, 2**23), (True, True, 9000)]
)
def test_encoding_and_decoding_match_sentencepiece_on_edge_cases(
    spark, like_a_cluster, add_bos, add_eos, block_bytes
):
    encoded_df = encode_texts(
        make_df(spark, make_corpus()), MODEL, add_bos, add_eos, block_bytes
    )
    expected = [
        (
            doc_id,
            REFERENCE_PROCESSOR.encode(text or "", add_bos=add_bos, add_eos=add_eos),
        )
        for doc_id, text, *_ in make_corpus()
    ]
    expected = [
        (doc_id, ids, REFERENCE_PROCESSOR.decode(ids) or "") for doc_id, ids in expected
    ]
    assert collect_sorted_rows(
        encoded_df.withColumn("text", decoded_text("ids", MODEL))
    ) == sorted(expected, key=repr)


def test_each_distinct_word_is_segmented_once(spark):
    model = MODEL
    n_segmented = spark.sparkContext.accumulator(0)

    def segment(words: pa.Array) -> pa.ListArray:
        n_segmented.add(len(words))
        return model.segment(words)

    blocks = WordBlocks.of(
        select_id_and_text(make_df(spark, make_corpus())),
        MODEL.marked_words,
        block_bytes=9000,
    )
    word_counts = blocks.compute(
        segment, np.int32, lambda texts, _: texts, "doc_id bigint, n_words bigint"
    ).collect()
    words, _ = MODEL.marked_words(
        pa.array([text or "" for _, text, *_ in make_corpus()])
    )
    assert (
        sum(row.n_words for row in word_counts) == len(words) > 10 * n_segmented.value
    )
    assert (
        n_segmented.value == len(words.unique()) == blocks.words().count()
        and blocks.n_parts > 10
    )


def test_falls_back_to_full_text_when_pieces_span_word_boundaries(spark):
    # Append a user-defined piece to the model, encoded in protobuf wire format.
    piece = b"\x0a\x08" + "of▁the".encode() + b"\x18\x04"
    multiword_model = PieceModel(MODEL.definition + bytes([0x0A, len(piece)]) + piece)
    texts = ["end of the line", "", " of"]
    assert MODEL.keeps_words_apart() and not multiword_model.keeps_words_apart()
    expected = list(enumerate(multiword_model.processor.encode(texts)))
    assert len(REFERENCE_PROCESSOR) in expected[0][1]
    assert (
        collect_sorted_rows(
            encode_texts(make_df(spark, list(enumerate(texts))), multiword_model)
        )
        == expected
    )


def test_handles_empty_text_empty_input_and_null_token_ids(spark):
    assert collect_sorted_rows(
        encode_texts(make_df(spark, [(1, None), (2, "")]), MODEL, add_eos=True)
    ) == [(1, [2]), (2, [2])]
    assert encode_texts(make_df(spark, []), MODEL).count() == 0
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert collect_sorted_rows(ids_df.select(decoded_text("ids", MODEL))) == [
        ("",),
        (None,),
    ]


def test_job_digests_match_sentencepiece(spark, corpus_dir, corpus_database):
    def compute_digests(text: str) -> tuple:
        ids = REFERENCE_PROCESSOR.encode(text, add_eos=True)
        contents = " ".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids)
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in corpus_database.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    ]
    assert collect_sorted_rows(jobs.piece_encodings(spark, corpus_dir)) == sorted(
        expected, key=repr
    )
