"""Document-level toxicity scoring on deobfuscated text.

The model is a noisy-OR. Each occurrence of a feature (a word or a word prefix) has an independent probability of making
a text toxic, so one insult counts the same regardless of text length. The features and their probabilities are learned
from labelled documents: candidates are selected by frequency, and expectation maximisation (EM) prunes those that only
co-occur with toxic features. Near-duplicates share one example's weight, so their ordinary words don't become evidence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.llm.batches import (
    SLICE_BYTES,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_run_ids,
    count_pairs,
    row_sizes,
    split_batches_by_bytes,
    split_by_size,
)
from shortlist.llm.deobfuscation import as_texts, fit_character_model, deobfuscate
from shortlist.llm.links import assign_row_ids
from shortlist.llm.lsh_forest import cluster_near_duplicates
from shortlist.llm.tables import select_id_and_text, text_or_empty
from shortlist.llm.words import Words, to_code_points, dictionary, is_letter_or_digit
from shortlist.operators.joins import lookup_join
from shortlist.sources.storage import materialize

# A text with at least this score is rejected.
THRESHOLD = 0.7

# Prefixes of these lengths let one feature match the inflected forms of a word.
_STEM_LENGTHS = (4, 5, 7)

# Thresholds for a candidate feature: the minimum number of toxic texts containing it, and the minimum
# log-likelihood ratio of its overrepresentation in them.
_LEAST_TEXTS, _LEAST_EVIDENCE = 3, 6.0

# Each EM iteration subtracts up to this much from a feature's expected count, driving weak features to zero.
# The discount ramps up from 0, holds, and finally turns negative to undo the shrinkage of the remaining features.
_DISCOUNT = 0.5
_DISCOUNTS = [*np.linspace(0, _DISCOUNT, 100), *[_DISCOUNT] * 100, *[-_DISCOUNT] * 100]

# Pseudocount added to each feature's occurrences. It outweighs the negative discount, so no probability reaches 1.
_PRIOR_COUNT = 0.625

_COUNT_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Cues:
    """Noisy-OR parameters: sorted feature fingerprints, their `weights` and the `leak`.

    A weight is -log(1 - probability). The leak is the baseline weight of a text with no matching features.
    """

    keys: np.ndarray
    weights: np.ndarray
    leak: float

    def scores(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_ids, feature_ids, counts = _count_occurrences(codes, offsets, self.keys)
        return -np.expm1(
            -self.leak
            - np.bincount(
                text_ids, counts * self.weights[feature_ids], len(offsets) - 1
            )
        )


def _extract_features(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and fingerprint of every word and word prefix."""
    words = Words(codes, offsets, is_letter_or_digit)
    text_ids = lengths_to_run_ids(words.counts)
    lengths = words.ends - words.starts
    # Include the trailing space to distinguish a whole word from a prefix with the same letters.
    features = [(text_ids, words.fingerprints(words.starts, words.ends + 1))]
    for length in _STEM_LENGTHS:
        eligible = np.flatnonzero(lengths >= length)
        features.append(
            (
                text_ids[eligible],
                words.fingerprints(
                    words.starts[eligible], words.starts[eligible] + length
                ),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*features))


def _count_occurrences(
    codes: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of `keys` in each text, returning text indices, key indices and counts."""
    text_ids, features = _extract_features(codes, offsets)
    # Prefiltering on the low 16 bits rejects most features and is much cheaper than a search.
    prefilter = np.zeros(2**16, bool)
    prefilter[keys.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[features.astype(np.uint16)])
    matched, feature_ids = lookup_sorted(keys, features[candidates])
    return count_pairs(text_ids[candidates[matched]], feature_ids)


def _gradient_sums(batch: pa.RecordBatch, probs: np.ndarray, leak: float) -> np.ndarray:
    """Sum each feature's weighted occurrences, each divided by its text's score. The last entry is for the leak."""
    text_ids = batch["cues"].value_parent_indices().to_numpy()
    feature_ids, counts = (
        batch[name].flatten().to_numpy() for name in ("cues", "counts")
    )
    log_prob_nontoxic = np.bincount(
        text_ids, counts * np.log1p(-probs)[feature_ids], len(batch)
    ) + np.log1p(-leak)
    scaled_weights = -batch["weight"].to_numpy() / np.expm1(log_prob_nontoxic)
    return np.append(
        np.bincount(feature_ids, counts * scaled_weights[text_ids], len(probs)),
        scaled_weights.sum(),
    )


def _make_gradient_aggregator(
    feature_counts: DataFrame, collect: bool
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Return a function that aggregates `_gradient_sums` over `feature_counts`.

    If `collect` is set, it uses a copy collected to the driver. Otherwise, each call runs a Spark job.
    """
    if collect:
        local_batches = feature_counts.toArrow().combine_chunks().to_batches()
        return lambda probs, leak: sum(
            (_gradient_sums(batch, probs, leak) for batch in local_batches),
            np.zeros(len(probs) + 1),
        )
    materialized = materialize(feature_counts)

    def aggregate_gradients(probs: np.ndarray, leak: float) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (_gradient_sums(batch, probs, leak) for batch in batches),
                np.zeros(len(probs) + 1),
            )
            yield pa.record_batch(
                {"cue": np.flatnonzero(sums), "part": sums[sums != 0]}
            )

        feature_ids, sums = (
            materialized.mapInArrow(sum_partition, "cue bigint, part double")
            .groupBy("cue")
            .sum("part")
            .toArrow()
            .columns
        )
        return np.bincount(feature_ids.to_numpy(), sums.to_numpy(), len(probs) + 1)

    return aggregate_gradients


def fit_feature_probabilities(
    aggregate_gradients: Callable,
    toxic_doc_freq: np.ndarray,
    term_freq: np.ndarray,
    n_toxic: float,
    n_texts: float,
) -> tuple[np.ndarray, float]:
    """Fit the feature probabilities and the leak probability with EM.

    `toxic_doc_freq` counts the toxic texts containing each feature, and `term_freq` its occurrences in all texts.
    """
    probs = 0.5 * toxic_doc_freq / (term_freq + 1)
    leak = (n_toxic + 0.5) / (n_texts + 1) / 2
    for discount in _DISCOUNTS:
        sums = aggregate_gradients(probs, leak)
        probs = (
            (probs * sums[:-1] - discount).clip(0)
            * (probs > 0)
            / (term_freq + _PRIOR_COUNT)
        )
        leak = (leak * sums[-1] + 0.5) / (n_texts + 1)
    return probs, leak


def _add_sample_weights(texts: DataFrame) -> DataFrame:
    """Add a `weight` column that sums to 1 over each group of near-duplicates with the same label."""
    rows = assign_row_ids(texts)
    clusters = cluster_near_duplicates(rows.selectExpr("row AS doc_id", "text")).filter(
        "n_links > 0"
    )
    duplicates = materialize(
        rows.select("row", "toxic").join(
            clusters.selectExpr("doc_id AS row", "class_id"), "row"
        )
    )
    group_weights = duplicates.groupBy("class_id", "toxic").agg(
        F.expr("1 / count(*) AS weight")
    )
    weights = lookup_join(duplicates, group_weights, ["class_id", "toxic"]).select(
        "row", "weight"
    )
    return rows.join(weights, "row", "left").selectExpr(
        "text", "toxic", "coalesce(weight, 1d) AS weight"
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, char_model: Broadcast, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled documents, returning their deobfuscated `text`, `toxic` label and `weight`."""

    def deobfuscate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            texts = as_texts(*deobfuscate(batch["text"], char_model.value))
            yield pa.record_batch(
                {"text": texts, "toxic": batch["toxic"], "weight": batch["weight"]}
            )

    valid_labels = (
        labels.selectExpr("doc_id", "CAST(toxic AS boolean) AS toxic")
        .dropna()
        .distinct()
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return materialize(
        _add_sample_weights(texts).mapInArrow(
            deobfuscate_batches, "text string, toxic boolean, weight double"
        )
    )


def _select_candidate_features(examples: DataFrame, base_rate: float) -> pa.Table:
    """Return the features (`key`) whose proportion of toxic texts is significantly above `base_rate`.

    `toxic` is the weighted count of toxic texts containing the feature, and `mentions` is the unweighted count.
    `uses` is the weighted count of its occurrences in all texts.
    """
    count_columns = "texts", "toxic", "uses", "mentions"

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
            text_ids, features = _extract_features(*to_code_points(batch["text"]))
            keys, feature_ids = dictionary(features)
            text_ids, feature_ids, counts = count_pairs(text_ids, feature_ids)
            weight, toxic = (
                batch[name].to_numpy(zero_copy_only=False)[text_ids]
                for name in ("weight", "toxic")
            )
            sums = (
                np.bincount(feature_ids, values).astype(float)
                for values in (weight, weight * toxic, weight * counts, toxic)
            )
            yield pa.record_batch([keys.view(np.int64), *sums], ["key", *count_columns])

    partial_counts = examples.mapInArrow(
        count_features,
        "key bigint, texts double, toxic double, uses double, mentions double",
    )
    # Round so that the weights of a near-duplicate group sum to exactly 1.
    totals = partial_counts.groupBy("key").agg(
        *exprs(*(f"rint(sum({name}) * 1e9) / 1e9 AS {name}" for name in count_columns))
    )
    toxic_rate = F.col("toxic") / F.col("texts")
    nontoxic_log_ratio = F.coalesce(
        F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    log_likelihood_ratio = F.col("texts") * (
        toxic_rate * F.log(toxic_rate / base_rate)
        + (1 - toxic_rate) * nontoxic_log_ratio
    )
    # A feature must at least halve the probability that a text is non-toxic.
    is_candidate = (
        (F.col("toxic") >= _LEAST_TEXTS)
        & (toxic_rate >= (1 + base_rate) / 2)
        & (log_likelihood_ratio >= _LEAST_EVIDENCE)
    )
    return totals.filter(is_candidate).drop("texts").toArrow()


def _fit_toxicity_model(examples: DataFrame, max_collected_pairs: int) -> Cues:
    weight_exprs = "weight", "if(toxic, weight, 0)"
    n_texts, n_toxic = examples.selectExpr(
        *(f"rint(coalesce(sum({weight}), 0))" for weight in weight_exprs)
    ).first()
    candidates = _select_candidate_features(examples, (n_toxic + 0.5) / (n_texts + 1))
    candidates = candidates.take(candidates["key"].to_numpy().view(np.uint64).argsort())
    keys = candidates["key"].to_numpy().view(np.uint64)
    toxic_doc_freq, term_freq, pair_counts = (
        candidates[name].to_numpy() for name in ("toxic", "uses", "mentions")
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            text_ids, *flat_columns = _count_occurrences(
                *to_code_points(batch["text"]), keys
            )
            offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(batch)))
            list_columns = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in flat_columns
            ]
            yield pa.record_batch(
                [*list_columns, batch["weight"]], ["cues", "counts", "weight"]
            )

    feature_counts = examples.filter("toxic").mapInArrow(
        vectorize, "cues array<int>, counts array<int>, weight double"
    )
    probs, leak = fit_feature_probabilities(
        _make_gradient_aggregator(
            feature_counts, pair_counts.sum() <= max_collected_pairs
        ),
        toxic_doc_freq,
        term_freq,
        n_toxic,
        n_texts,
    )
    return Cues(keys[probs > 0], -np.log1p(-probs[probs > 0]), -np.log1p(-leak))


@dataclass(frozen=True)
class ToxicityModel:
    characters: Broadcast
    cues: Cues

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        max_collected_pairs: int = 2**23,
    ) -> "ToxicityModel":
        """Fit the character model on all `docs` (`doc_id`, `text`) and the noisy-OR on `labels` (`doc_id`, `toxic`).

        Training uses all candidate features and at most `max_examples` labelled documents, sampled by a hash of their
        ids. If there are more than `max_collected_pairs` (toxic text, candidate feature) pairs, each EM iteration is
        aggregated in Spark instead of on the driver, with the same result. Label rows containing a null are ignored.
        Identical texts are deduplicated into one example, which is toxic if any of their labels is, and near-duplicates
        with the same label count as one. With no training examples, every text scores 0.5.
        """
        char_model = docs.sparkSession.sparkContext.broadcast(fit_character_model(docs))
        return cls(
            char_model,
            _fit_toxicity_model(
                _build_training_examples(docs, labels, char_model, max_examples),
                max_collected_pairs,
            ),
        )

    def _of_restored(self, return_type: str, transform) -> Column:
        char_model = self.characters

        def apply(texts: pa.Array) -> pa.Array:
            deobfuscated = (
                deobfuscate(texts[chunk], char_model.value)
                for chunk in split_by_size(row_sizes(texts), SLICE_BYTES)
            )
            return pa.concat_arrays(
                [pa.array(transform(*chunk)) for chunk in deobfuscated]
            )

        return F.arrow_udf(apply, return_type)(text_or_empty())

    def restored(self) -> Column:
        """Return the `text` column lowercased and deobfuscated, as used for scoring."""
        return self._of_restored("string", as_texts)

    def score(self) -> Column:
        """Return the probability that the full `text` is toxic. No other column affects the score.

        Null and empty texts get the minimum score, that of a text with no matching features. Long texts are
        deobfuscated without truncation, so runtime grows with their length.
        """
        return self._of_restored("double", self.cues.scores)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving duplicates and all columns."""
        return docs.filter(self.score() < threshold)
