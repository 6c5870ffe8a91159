"""Word-based language identification with character n-gram backoff (after Jauhiainen et al., "HeLI", 2016).

A word found in any profile is scored by its log frequency in each language. An out-of-vocabulary word is scored by
the mean log frequency of its longest known character n-grams. A text's scores are the sums over its words.

The profiles remain a DataFrame regardless of size. Each distinct word in the corpus is scored once by joining against
them, and its scores are joined back to the texts in blocks (see `word_table`).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import array_of, exprs
from shortlist.llm.batches import (
    lengths_to_run_ids,
    count_pairs,
    split_batches_by_bytes,
)
from shortlist.llm.tables import limit_arrow_batch_size, select_id_and_text
from shortlist.llm.word_table import BLOCK_BYTES, WordBlocks, dictionary_encode_words
from shortlist.llm.words import to_code_points, is_letter, find_runs, translate
from shortlist.operators.joins import lookup_join
from shortlist.sources.storage import materialize, eager_shuffle_cleanup

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 5

# Sentinel `length` for whole-word entries.
_WHOLE_WORD = 0

# Nearly every word has a known n-gram of the maximum length. The rest back off to all shorter lengths in one pass.
_BACKOFF_STEPS = [MAX_NGRAM_LENGTH], list(range(1, MAX_NGRAM_LENGTH))

# Words and n-grams unseen in a language are assigned this fraction of the model's minimum frequency.
_UNKNOWN_SHARE = 0.1


def _fold_character(character: str) -> int:
    """Return the case-folded code point of a letter (including forms like final sigma), or a space for a non-letter."""
    folded = character.casefold()
    return ord(
        (folded if len(folded) == 1 else character.lower()[0])
        if is_letter(character)
        else " "
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all case-folded words (runs of letters) and the word count per text. Used for training and scoring."""
    code_points, offsets = to_code_points(texts)
    folded = translate(code_points, _fold_character, np.uint32)
    starts, _ = find_runs(folded != ord(" "))
    words = pc.ascii_split_whitespace(
        pa.array([folded.tobytes().decode("utf-32-le").strip(" ")])
    ).flatten()
    return words[: len(starts)], np.diff(np.searchsorted(starts, offsets))


def build_language_profiles(docs: DataFrame) -> DataFrame:
    """Compute the relative `frequency` of each `gram` within its `lang` and `length` over `docs` (`text`, `lang`).

    Words are padded with a space on each side before n-gram extraction. Documents with a null language or text are
    ignored, and duplicates are counted each time.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BLOCK_BYTES):
            (words, sizes), langs = (
                dictionary_encode_words(batch["text"], _tokenize_words),
                batch["lang"].dictionary_encode(),
            )
            lang, word, n = count_pairs(
                np.repeat(langs.indices.to_numpy(), sizes), words.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(lang),
                    "word": words.dictionary.take(word),
                    "n": n,
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    training_docs = docs.selectExpr("string(lang) AS lang", "text").dropna()
    grouped = training_docs.mapInArrow(
        count_words, "lang string, word string, n bigint"
    ).groupBy("lang", "word")
    with eager_shuffle_cleanup(docs.sparkSession):
        word_counts = grouped.agg(F.expr("sum(n) AS n"))
        words = materialize(
            word_counts.selectExpr(
                "lang",
                f"{_WHOLE_WORD} AS length",
                "concat(' ', word, ' ') AS gram",
                "n",
            )
        )
        lengths = words.withColumn(
            "length",
            F.explode(F.expr(f"sequence(1, least({MAX_NGRAM_LENGTH}, length(gram)))")),
        )
        positions = lengths.selectExpr(
            "*", "explode(sequence(1, length(gram) - length + 1)) AS start"
        )
        ngrams = positions.groupBy(
            "lang", "length", F.expr("substr(gram, start, length) AS gram")
        )
        counts = words.unionByName(materialize(ngrams.agg(F.expr("sum(n) AS n"))))
        totals = materialize(
            counts.groupBy("lang", "length").agg(F.expr("sum(n) AS total"))
        )
    return lookup_join(counts, totals, ["lang", "length"]).selectExpr(
        "lang", "length", "gram", "n / total AS frequency"
    )


def _score_by_ngrams(
    words: DataFrame, vocabulary: DataFrame, lengths: list[int], n_languages: int
) -> DataFrame:
    """Add `values` to each word: the mean gains of its longest known n-grams among `lengths`, or null if none match."""
    ngram_sql = "regexp_extract_all(concat(' ', word, ' '), '(?=(.{{{}}})).', 1)".format
    ngrams = words.selectExpr(
        "*", f"explode_outer(concat({', '.join(map(ngram_sql, lengths))})) AS gram"
    )
    joined = lookup_join(
        ngrams,
        vocabulary.filter(f"array_contains({array_of(lengths)}, length)"),
        "gram",
        "left",
    )
    means = F.array(
        *exprs(
            *(f"float(avg(values[{lang_index}]))" for lang_index in range(n_languages))
        )
    )
    by_length = (
        joined.repartition("part", "word")
        .groupBy("part", "word", "length")
        .agg(means.alias("values"))
    )
    return by_length.groupBy("part", "word").agg(
        F.expr("max_by(values, length) AS values")
    )


def _compute_word_gains(
    words: DataFrame, vocabulary: DataFrame, n_languages: int
) -> DataFrame:
    """Add per-language gains as `values` to the distinct `words`, dropping those with no word or n-gram match."""
    word_gains = vocabulary.filter(F.col("length") == _WHOLE_WORD).selectExpr(
        "trim(gram) AS word", "values"
    )
    steps = [materialize(words.join(word_gains, "word", "left"))]
    for lengths in _BACKOFF_STEPS:
        unmatched = steps[-1].filter("values IS NULL").drop("values")
        steps.append(
            materialize(_score_by_ngrams(unmatched, vocabulary, lengths, n_languages))
        )
    return reduce(DataFrame.unionByName, steps).filter("values IS NOT NULL")


def _predict_languages(
    texts: pa.RecordBatch, gains: pa.ListArray, languages: list[str]
) -> pa.RecordBatch:
    """Return the most likely language of each text and its posterior probability."""
    text_indices = lengths_to_run_ids(texts["n_words"].to_numpy())[
        gains.value_lengths().to_numpy() > 0
    ]
    by_language = gains.flatten().to_numpy().reshape(-1, len(languages)).T
    scores = np.transpose(
        [
            np.bincount(text_indices, lang_gains, len(texts))
            for lang_gains in by_language
        ]
    )
    predicted = pc.if_else(
        texts["lettered"], pa.array(languages).take(scores.argmax(axis=1)), UNDETERMINED
    )
    posterior = pc.if_else(
        texts["lettered"],
        1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1),
        0.0,
    )
    return pa.record_batch(
        {"doc_id": texts["doc_id"], "lang_pred": predicted, "score": posterior}
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the id, predicted language `lang_pred` and probability `score` for each row of `docs` (`doc_id`, `text`).

    Neither the `profiles` nor the texts are truncated. A task holds about `block_bytes` of text, or one longer text.
    Ties go to the language that sorts first. A text that is null or has no letters gets `und` with score 0, as does
    every text if the profiles are empty. Duplicate rows each get a prediction, empty input gives empty output, and
    other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn(
        "lettered", F.col("text").rlike(r"\p{L}")
    )
    languages, min_frequency = profiles.selectExpr(
        "sort_array(collect_set(lang))", "min(frequency)"
    ).first()
    if not languages:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0d AS score"
        )
    # A gain is the log ratio of an entry's frequency to the frequency assigned to unseen entries.
    gain = F.log(F.col("frequency") / (_UNKNOWN_SHARE * min_frequency)).cast("float")
    gains = F.array(
        *(
            F.max(F.when(F.col("lang") == lang, gain).otherwise(F.expr("0f")))
            for lang in languages
        )
    )
    vocabulary = profiles.groupBy("length", "gram").agg(gains.alias("values"))
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks = WordBlocks.of(texts, _tokenize_words, block_bytes)
        word_gains = _compute_word_gains(blocks.words(), vocabulary, len(languages))
    predict = partial(_predict_languages, languages=languages)
    return blocks.join(
        word_gains, np.float32, predict, "doc_id bigint, lang_pred string, score double"
    )
