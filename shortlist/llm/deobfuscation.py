"""Restore obfuscated words such as "1d10t", "i d i o t" and "idiiiot" with a noisy channel model.

To evade filters, writers replace letters with leetspeak or homoglyphs, insert gaps between them or repeat them. A
text's lattice holds the candidate originals of each character and their costs. The Viterbi algorithm finds the most
likely path under those costs and a character language model trained on the corpus itself. Where no character is
ambiguous the lattice is a single path, so only the spans around ambiguous characters are decoded. All paths converge
after three consecutive unambiguous characters, so a span can be split into segments there without changing the result.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shortlist.llm.batches import (
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    split_by_size,
)
from shortlist.llm.tables import select_id_and_text
from shortlist.llm.words import (
    to_code_points,
    is_letter,
    lowercase_code_point,
    find_runs,
    translate,
)

# Maps each leetspeak digit or symbol to the letters it may represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Maps Cyrillic and Greek letters to the Latin letters that they or their uppercase forms resemble.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "α": "a",
    "β": "b",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "ν": "nv",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
}
_FIRST_NON_LATIN = 0x370

# At the end of a word, these characters are treated as punctuation rather than leetspeak.
_CLOSING_PUNCTUATION = [ord(char) for char in "!(*"]

# Channel model: the cost of each interpretation of an ambiguous character, as a negative log probability.
_SIGN_IS_LETTER = 2.0
_SIGN_IS_MEANT = 5.0
_SIGN_IS_GAP = 4.0
_SPELLED_GAP_IS_NOISE = 0.3
_SPELLED_GAP_IS_MEANT = 2.0
_MARK_IS_NOISE, _SPACE_IS_NOISE = 3.0, 9.0
_DOUBLE_IS_NOISE = 9.0
_RUN_IS_NOISE = 0.5
_THIRD_IS_MEANT = 3.0

# The language model uses 4-grams within words. Its alphabet is a boundary (0), a-z and five classes of other letters.
_BITS, _ORDER = 5, 4
_SYMBOLS = 2**_BITS
_CONTEXTS = 2 ** (_BITS * (_ORDER - 1))

_CHARACTER_BATCH_SIZE = 2**15

# Lattice columns: keep the character as written, delete it as noise, or substitute one of its candidate letters.
_AS_WRITTEN, _AS_NOISE, _AS_LETTER = 0, 1, 2
_LATTICE_WIDTH = _AS_LETTER + max(map(len, LEET_SUBSTITUTIONS.values()))
_NO_SYMBOL = -1

_LINE_END, _SPACE, _MARK, _SIGN, _LETTER = range(5)


def _normalize_code_point(character: str) -> int:
    """Return the lowercase code point after NFKC normalization, which folds full-width, bold and circled forms."""
    normalized = unicodedata.normalize("NFKC", character)
    return lowercase_code_point(normalized if len(normalized) == 1 else character)


def _encode_symbol(character: str) -> int:
    if not is_letter(character):
        return 0
    base = lowercase_code_point(unicodedata.normalize("NFKD", character)[0])
    return base - ord("a") + 1 if ord("a") <= base <= ord("z") else 27 + base % 5


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    return (
        _LETTER
        if is_letter(character)
        else _SIGN if character in LEET_SUBSTITUTIONS else _MARK
    )


def _pack_contexts(symbols: np.ndarray) -> np.ndarray:
    """Pack each position's n-gram context (the preceding symbols within its word) into one integer."""
    contexts = np.zeros(len(symbols), np.uint16)
    for _ in range(_ORDER - 1):
        contexts[1:] = (contexts[:-1] << _BITS | symbols[:-1]) * (symbols[:-1] > 0)
    return contexts


def count_characters(texts: pa.Array, counts: np.ndarray) -> None:
    symbols = translate(to_code_points(texts)[0], _encode_symbol, np.uint8)
    np.add.at(counts, _pack_contexts(symbols).astype(np.intp) << _BITS | symbols, 1)


def smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to conditional log probabilities using Witten-Bell interpolation."""
    counts = counts.reshape((_SYMBOLS,) * _ORDER).astype(np.float32)
    probs = np.float32(1 / _SYMBOLS)
    counts.flat[0] = 0
    for n_dropped in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_dropped)))
        n_distinct = np.maximum(
            1, (ngram_counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32)
        )
        probs = (ngram_counts + n_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    # Consecutive word boundaries add no cost.
    probs.flat[0] = 1
    return np.log(np.maximum(probs, np.finfo(np.float32).tiny)).ravel()


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character language model on all texts in `docs`. The model takes 4 MB regardless of corpus size."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            count_characters(batch["text"], counts)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    counts_df = (
        select_id_and_text(docs)
        .mapInArrow(count_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .sum("count")
    )
    ngrams, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    return smooth_counts(np.bincount(ngrams, totals, _CONTEXTS * _SYMBOLS))


def _advance_contexts(
    model: np.ndarray, contexts: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's log probability and the context that follows it."""
    ngrams = contexts << _BITS | symbols
    return model[ngrams], ngrams % _CONTEXTS * (symbols > 0)


def _score_gap_removal(
    model: np.ndarray, symbols: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from removing the single character at each of `gaps`."""
    joined_ctx = _pack_contexts(symbols)[gaps].astype(np.int32)
    boundary_logp, split_ctx = _advance_contexts(model, joined_ctx, symbols[gaps])
    gain = -boundary_logp
    for step in range(1, _ORDER):
        next_symbols = symbols[gaps + step]
        (joined_logp, joined_ctx), (split_logp, split_ctx) = _advance_contexts(
            model, joined_ctx, next_symbols
        ), _advance_contexts(model, split_ctx, next_symbols)
        gain += joined_logp - split_logp
    return gain


def _iter_channel_costs(
    codes: np.ndarray, classes: np.ndarray, model: np.ndarray
) -> Iterator[tuple[np.ndarray, int, float]]:
    """Yield the channel model's lattice entries as (positions, column, cost). Later entries override earlier ones."""
    in_word = classes >= _SIGN
    starts, ends = find_runs(in_word)
    gaps = ends[:-1]
    widths = starts[1:] - ends[:-1]
    is_single_char = ends - starts == 1

    # Spacing: three or more single characters in a row, punctuation inside a word, or a word split in unlikely halves.
    short_gaps = np.flatnonzero(
        is_single_char[:-1] & is_single_char[1:] & (widths <= 3)
    )
    newline_gaps = lengths_to_run_ids(widths[short_gaps])[
        classes[concat_ranges(gaps[short_gaps], widths[short_gaps])] == _LINE_END
    ]
    short_gaps = np.delete(short_gaps, newline_gaps)
    spelled_gaps = short_gaps[
        np.isin(short_gaps - 1, short_gaps) | np.isin(short_gaps + 1, short_gaps)
    ]
    separators = gaps[widths == 1]
    spaces = separators[classes[separators] == _SPACE]
    splits_word = (
        _score_gap_removal(model, translate(codes, _encode_symbol, np.uint8), spaces)
        > _SPACE_IS_NOISE
    )
    yield spaces[splits_word], _AS_NOISE, _SPACE_IS_NOISE
    yield separators[classes[separators] == _MARK], _AS_NOISE, _MARK_IS_NOISE
    yield concat_ranges(
        gaps[spelled_gaps], widths[spelled_gaps]
    ), _AS_NOISE, _SPELLED_GAP_IS_NOISE
    yield gaps[spelled_gaps], _AS_WRITTEN, _SPELLED_GAP_IS_MEANT

    # Leetspeak: only in words that also have letters or are spelled out. Numbers and trailing punctuation are skipped.
    leet = np.flatnonzero(classes == _SIGN)
    word_ids = np.searchsorted(ends, leet, side="right")
    run_bounds = run_offsets(leet - np.arange(len(leet)))
    is_trailing = np.repeat(
        classes[leet[run_bounds[1:] - 1] + 1] != _LETTER, np.diff(run_bounds)
    )
    is_punctuation = (
        is_trailing
        & np.isin(codes[leet], _CLOSING_PUNCTUATION)
        & (np.isin(codes[leet + 1], _CLOSING_PUNCTUATION) | ~in_word[leet + 1])
    )
    n_letters = ends - starts - np.bincount(word_ids, minlength=len(starts))
    is_candidate = (n_letters[word_ids] > 0) & ~is_punctuation | np.isin(
        word_ids, [spelled_gaps, spelled_gaps + 1]
    )
    in_word[leet[~is_candidate]] = False
    leet = leet[is_candidate]
    interior = leet[
        (classes[leet - 1] == _LETTER)
        & in_word[leet + 1]
        & (codes[leet] != codes[leet + 1])
    ]
    yield leet, _AS_LETTER, _SIGN_IS_LETTER
    yield np.union1d(
        interior, leet[translate(codes[leet], str.isdigit, bool)]
    ), _AS_WRITTEN, _SIGN_IS_MEANT
    yield interior, _AS_NOISE, _SIGN_IS_GAP

    # Homoglyphs: Cyrillic or Greek letters in a mixed-script word that could be read as entirely Latin.
    non_latin = np.flatnonzero((codes >= _FIRST_NON_LATIN) & (classes == _LETTER))
    word_ids = np.searchsorted(ends, non_latin, side="right")
    is_mixed_script = np.bincount(word_ids, minlength=len(starts)) < n_letters
    is_mixed_script[
        word_ids[~translate(codes[non_latin], HOMOGLYPHS.__contains__, bool)]
    ] = False
    yield non_latin[is_mixed_script[word_ids]], _AS_LETTER, _SIGN_IS_LETTER
    yield non_latin[is_mixed_script[word_ids]], _AS_WRITTEN, _SIGN_IS_MEANT

    # Repetition: a double letter is usually legitimate. A longer run is not, nor are three consecutive doubles.
    repeats = np.flatnonzero((codes[1:] == codes[:-1]) & in_word[1:]) + 1
    triples = repeats[codes[repeats] == codes[repeats - 2]]
    double_runs = repeats[1:-1][repeats[2:] - repeats[:-2] == 4]
    in_runs = np.isin(
        repeats,
        np.concatenate(
            [triples - 1, triples, double_runs - 2, double_runs, double_runs + 2]
        ),
    )
    yield repeats, _AS_NOISE, _DOUBLE_IS_NOISE
    yield repeats[in_runs], _AS_NOISE, _RUN_IS_NOISE
    yield triples[classes[triples] == _LETTER], _AS_WRITTEN, _THIRD_IS_MEANT


def viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    model: np.ndarray,
    contexts: np.ndarray | int = 0,
) -> np.ndarray:
    """Decode all lattices delimited by `offsets` in lockstep, and return the best path's column for each row.

    Each row holds candidate `symbols` and their `costs`. A negative symbol emits nothing, and an infinite cost marks an
    absent candidate. `contexts` gives each lattice's initial context and defaults to the start of a word.
    """
    ends, rows = offsets[1:], offsets[:-1]
    contexts = contexts + np.zeros(len(rows), np.int64)
    scores = np.zeros(len(rows))
    backpointers = []
    while len(active := np.flatnonzero(rows < ends)):
        paths, columns = np.isfinite(costs[rows[active]]).nonzero()
        parents = active[paths]
        rows, ends, emitted = (
            rows[parents],
            ends[parents],
            symbols[rows[parents], columns],
        )
        log_probs, next_contexts = _advance_contexts(
            model, contexts[parents], emitted.clip(0)
        )
        scores = scores[parents] - costs[rows, columns] + log_probs * (emitted >= 0)
        # Keep only the best path into each context. At the end of a lattice, all paths share one final state.
        contexts = np.where(emitted >= 0, next_contexts, contexts[parents]) * (
            rows + 1 < ends
        )
        states = rows * _CONTEXTS + contexts
        order = np.lexsort((-scores, states))
        best = order[run_offsets(states[order])[:-1]]
        backpointers.append(
            (parents[best], rows[best], columns[best], rows[best] + 1 == ends[best])
        )
        rows = rows[best] + 1
        ends = ends[best]
        contexts = contexts[best]
        scores = scores[best]

    best_columns = np.zeros(offsets[-1] - offsets[0], np.intp)
    best_paths = np.empty(0, np.intp)
    for parents, rows, columns, finished in reversed(backpointers):
        best_paths = np.concatenate([best_paths, np.flatnonzero(finished)])
        best_columns[rows[best_paths] - offsets[0]] = columns[best_paths]
        best_paths = parents[best_paths]
    return best_columns


def _lattices(
    codes: np.ndarray, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions in ambiguous spans, their candidate characters and costs, and the segment offsets."""
    classes = translate(codes, _classify_character, np.uint8)
    channel_costs = list(_iter_channel_costs(codes, classes, model))
    ambiguous = np.concatenate([positions for positions, _, _ in channel_costs])
    in_span = classes >= _SIGN
    in_span[ambiguous] = True
    starts, ends = find_runs(in_span)
    ambiguous_spans = np.flatnonzero(
        np.bincount(np.searchsorted(ends, ambiguous, side="right"))
    )
    # Include the boundary after each span, since the model also scores word endings.
    lengths = ends[ambiguous_spans] + 1 - starts[ambiguous_spans]
    positions = concat_ranges(starts[ambiguous_spans], lengths)
    span_ids = lengths_to_run_ids(lengths)

    costs = np.full((len(positions), _LATTICE_WIDTH), np.inf, np.float32)
    candidates = np.full(costs.shape, _NO_SYMBOL, np.int32)
    candidates[:, _AS_WRITTEN], costs[:, _AS_WRITTEN] = codes[positions], 0
    for cost_positions, column, cost in channel_costs:
        costs[np.searchsorted(positions, cost_positions), column] = cost
    letter_rows = np.flatnonzero(np.isfinite(costs[:, _AS_LETTER]))
    for char, letters in (LEET_SUBSTITUTIONS | HOMOGLYPHS).items():
        cells = letter_rows[candidates[letter_rows, _AS_WRITTEN] == ord(char)], slice(
            _AS_LETTER, _AS_LETTER + len(letters)
        )
        candidates[cells], costs[cells] = list(
            map(ord, letters)
        ), _SIGN_IS_LETTER + np.log(len(letters))
    ambiguous_cumsum = np.pad(
        np.cumsum(np.isfinite(costs[:, _AS_NOISE:]).any(axis=1)), (_ORDER, 0)
    )
    has_converged = ambiguous_cumsum[_ORDER - 1 : -1] == ambiguous_cumsum[:-_ORDER]
    return positions, candidates, costs, run_offsets(span_ids, np.cumsum(has_converged))


def deobfuscate(texts: pa.Array, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the most likely originals of `texts`, lowercased, in the same format as `words.to_code_points`."""
    codes, offsets = to_code_points(texts)
    codes = translate(codes, _normalize_code_point, np.int32)
    positions, candidates, costs, segment_offsets = _lattices(codes, model)
    symbols = np.where(
        candidates == _NO_SYMBOL,
        _NO_SYMBOL,
        translate(candidates.clip(0), _encode_symbol, np.int8),
    )
    contexts = _pack_contexts(symbols[:, _AS_WRITTEN].astype(np.uint8))
    for chunk in split_by_size(np.diff(segment_offsets), _CHARACTER_BATCH_SIZE):
        rows = np.arange(segment_offsets[chunk.start], segment_offsets[chunk.stop])
        bounds = segment_offsets[chunk.start : chunk.stop + 1]
        codes[positions[rows]] = candidates[
            rows, viterbi(symbols, costs, bounds, model, contexts[bounds[:-1]])
        ]
    noise = positions[codes[positions] == _NO_SYMBOL]
    return np.delete(codes, noise).view(np.uint32), offsets - np.searchsorted(
        noise, offsets
    )


def as_texts(codes: np.ndarray, offsets: np.ndarray) -> list[str]:
    joined = codes.tobytes().decode("utf-32-le")
    return [joined[start : end - 1] for start, end in zip(offsets, offsets[1:])]
