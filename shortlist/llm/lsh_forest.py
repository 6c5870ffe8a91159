"""Near-duplicate detection: a Jaccard similarity join on word shingles using MinHash LSH Forest (Bawa et al., 2005).

Each tree assigns a text a label of eight one-byte MinHash values. Sorting by label turns a tree into a prefix trie
in which each branch is contiguous. The search starts with exact label matches and shortens the required prefix in
all trees at once, until even a pair at the threshold is found with the target recall, regardless of the rest of the
corpus. Candidates are then verified against their shingle sets to remove false positives.

Each pair is processed only at its longest prefix match, in the first tree with that match, and is never materialized
as a row. Skewed branches are split into tiles of bounded size. Exact duplicates collapse into one node, but n
distinct near duplicates of a text have n * n links to count, which takes quadratic time.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.functions.vectors import from_matrix, to_matrix
from shortlist.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    count_pairs,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    split_by_size,
    align_batches_to_groups,
)
from shortlist.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkSummary,
    collapse_duplicates,
    replicate_to_tiles,
    assign_duplicate_clusters,
    assign_row_ids,
)
from shortlist.llm.tables import (
    select_id_and_text,
    select_documents,
    row_key,
    text_digest,
)
from shortlist.llm.words import chain, dictionary, is_visible, mix64, word_fingerprints
from shortlist.operators.joins import lookup_join, semi_join
from shortlist.sources.storage import materialize

MAX_DEPTH = 8

_PAIR_BATCH_SIZE = 2**12

# Columns that locate a text within the forest search.
_PLACEMENT_COLUMNS = ["tile", "side", "depth", "tree"]

# Candidate ids are hashed into this many buckets and broadcast, to filter out most other texts before the shuffle.
_ID_HASHES = 2**22


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the LSH forest search.

    Two texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. `recall` is the minimum probability of finding each such pair. A task holds two blocks of a branch at
    a time, each limited to about `block_texts` texts and `block_words` words; neither limit affects the result.

    Candidates whose MinHash match count is more than `deviations` standard deviations below the count expected at the
    threshold are pruned before verification. The default loses fewer than one link in ten million; infinity disables
    pruning.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 32
    block_texts: int = 1024
    block_words: int = 2**18
    deviations: float = 6.0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.chance(self.threshold, 1) >= self.recall
        ):
            raise ValueError(f"no search can meet {self}")

    def chance(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two texts share a label prefix of length `depth` in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def least_depth(self) -> int:
        """The depth at which the search stops: the longest prefix that meets `recall` for pairs at the threshold."""
        return max(
            depth
            for depth in range(1, MAX_DEPTH + 1)
            if self.chance(self.threshold, depth) >= self.recall
        )


def _hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. A text under `width` words yields one shingle."""
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    shingle_counts = np.maximum(1, word_counts - width + 1)
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    return (
        reduce(chain, (padded[shingle_starts + step] for step in range(width))),
        shingle_counts,
    )


def _compute_signatures(docs: DataFrame, settings: ForestSettings) -> DataFrame:
    """Compute each document's MinHash `labels`, word count (`words`) and a hash of its word sequence (`key`)."""
    multipliers = (
        mix64(np.arange(1, settings.trees * MAX_DEPTH + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words, counts = word_fingerprints(batch["text"], is_visible)
            keys = [
                hashlib.sha256(words[start:end]).digest()[:16]
                for start, end in pairwise(lengths_to_offsets(counts))
            ]
            shingles, shingle_counts = _hash_shingles(
                words, counts, settings.shingle_words
            )
            hashes, starts = (
                shingles.astype(np.uint32) | 1,
                lengths_to_offsets(shingle_counts)[:-1],
            )
            minhashes = np.stack(
                [
                    np.minimum.reduceat(hashes * factor, starts)
                    for factor in multipliers
                ],
                axis=1,
            )
            labels = from_matrix(
                mix64(minhashes.astype(np.uint64)).astype(np.uint8).view(np.int64),
                np.int64,
            )
            columns = {
                "id": batch["doc_id"],
                "digest": batch["digest"],
                "key": keys,
                "words": counts,
                "labels": labels,
            }
            yield pa.record_batch(columns)

    texts = select_id_and_text(docs).withColumn("digest", text_digest())
    return texts.mapInArrow(
        minhash_batches,
        "id bigint, digest binary, key binary, words bigint, labels array<bigint>",
    )


def _label_prefix_sql(depth: int) -> str:
    return f"shiftrightunsigned(label, {8 * (MAX_DEPTH - depth)})"


def _build_forest(nodes: DataFrame, depth: int) -> DataFrame:
    """Build the sorted prefix tries, dropping leaves whose prefix of length `depth` is unique in their tree."""
    leaves = nodes.selectExpr("node", "posexplode(labels) AS (tree, label)")
    prefixes = leaves.selectExpr("node", "tree", f"{_label_prefix_sql(depth)} AS stem")
    shared_prefixes = materialize(
        prefixes.groupBy("tree", "stem").count().filter("count > 1").drop("count")
    )
    matched = semi_join(prefixes, shared_prefixes, ["tree", "stem"]).join(
        nodes.select("node", "words", "labels"), "node"
    )
    labelled = matched.selectExpr(
        "tree", "labels[tree] AS label", "node", "words", "labels"
    )
    return materialize(labelled.orderBy("tree", "label", "node"))


def _build_branch_tiles(
    forest: DataFrame, depth: int, settings: ForestSettings
) -> DataFrame:
    """Split the branches that fork at `depth` into tiles. Only texts that differ in `side` can form new pairs."""
    child_sql = _label_prefix_sql(depth + 1) if depth < MAX_DEPTH else "node"
    leaves = forest.selectExpr(
        "*", f"{_label_prefix_sql(depth)} AS branch", f"{child_sql} AS child"
    )
    blocks_sql = f"ceil(greatest(count(*) / {settings.block_texts}, sum(words) / {settings.block_words})) AS blocks"
    branches = (
        leaves.groupBy("tree", "branch")
        .agg(*exprs(blocks_sql, "min(child) < max(child) AS forks"))
        .filter("forks")
    )
    tiles = replicate_to_tiles(
        lookup_join(leaves, branches, ["tree", "branch"]),
        "pmod(hash(node), blocks)",
        "blocks",
    )
    placement_exprs = (
        f"xxhash64({depth}, tree, branch, low, high) AS tile",
        "if(low = high, child, block) AS side",
    )
    return tiles.selectExpr(
        *placement_exprs, f"{depth} AS depth", "tree", "node", "labels", "blocks"
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, settings: ForestSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs assigned to these tiles, as batches of (left, right) row indices."""
    tile, side, depth, tree = (
        tiles[column].to_numpy() for column in ("tile", "side", "depth", "tree")
    )
    labels = to_matrix(tiles["labels"], np.int64).view(np.uint64)
    group_offsets = run_offsets(tile, side), run_offsets(tile)
    side_ends, tile_ends = (
        np.repeat(offsets[1:], np.diff(offsets)) for offsets in group_offsets
    )
    # Two labels share a prefix of length `depth` if their XOR is below this bound.
    bounds = np.uint64(1) << (8 * (MAX_DEPTH - depth)).astype(np.uint64)
    expected_matches = settings.trees * MAX_DEPTH * settings.threshold
    min_matches = expected_matches - settings.deviations * math.sqrt(
        max(1, expected_matches * (1 - settings.threshold))
    )

    n_pairs = tile_ends - side_ends
    for chunk in split_by_size(n_pairs, _PAIR_BATCH_SIZE):
        left = chunk.start + lengths_to_run_ids(n_pairs[chunk])
        right = concat_ranges(side_ends[chunk], n_pairs[chunk])
        label_xor = labels[left] ^ labels[right]
        first_tree = (label_xor < bounds[left, None]).argmax(axis=1)
        assigned = np.flatnonzero(
            (first_tree == tree[left]) & (label_xor.min(axis=1) >= bounds[left] >> 8)
        )
        match_counts = (label_xor[assigned].view(np.uint8) == 0).sum(axis=1)
        is_candidate = match_counts >= min_matches
        yield left[assigned[is_candidate]], right[assigned[is_candidate]]


def _filter_candidate_members(tiles: DataFrame, settings: ForestSettings) -> DataFrame:
    """Keep the tile members that belong to at least one candidate pair.

    A group of near duplicates forms almost the same branch in many trees. Single-block branches with the same minimum
    node id are therefore verified together, as one `unit` of at most one block per tree, so their texts are shuffled
    only once.
    """
    columns = [*_PLACEMENT_COLUMNS, "node"]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            has_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_pairs(batch, settings):
                has_candidate[left] = has_candidate[right] = True
            if has_candidate.any():
                members = batch.filter(has_candidate)
                tile, node, blocks = (
                    members[column].to_numpy() for column in ("tile", "node", "blocks")
                )
                offsets = run_offsets(tile)
                units = np.where(
                    blocks > 1,
                    tile,
                    np.repeat(
                        np.minimum.reduceat(node, offsets[:-1]), np.diff(offsets)
                    ),
                )
                yield members.select(columns).append_column("unit", pa.array(units))

    schema = "tile bigint, side bigint, depth int, tree int, node bigint, unit bigint"
    return materialize(
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(filter_batches, schema)
    )


def _search_forest(forest: DataFrame, settings: ForestSettings) -> DataFrame:
    depths = range(MAX_DEPTH, settings.least_depth - 1, -1)
    candidates = (
        _filter_candidate_members(
            _build_branch_tiles(forest, depth, settings), settings
        )
        for depth in depths
    )
    return reduce(DataFrame.unionByName, candidates)


def _verify_units(members: pa.RecordBatch, settings: ForestSettings) -> pa.RecordBatch:
    placements = pa.RecordBatch.from_struct_array(members["places"].flatten())
    tiles = placements.append_column("member", members["places"].value_parent_indices())
    tiles = tiles.sort_by([("tile", "ascending"), ("side", "ascending")])
    tiles, member_idx = (
        tiles.append_column("labels", members["labels"].take(tiles["member"])),
        tiles["member"].to_numpy(),
    )

    shingles, shingle_counts = _hash_shingles(
        *word_fingerprints(members["text"], is_visible), settings.shingle_words
    )
    distinct_shingles, codes = dictionary(shingles)
    text_idx, codes, _ = count_pairs(lengths_to_run_ids(shingle_counts), codes)
    offsets = run_offsets(text_idx)
    set_sizes = np.diff(offsets)
    in_left_set = np.zeros(len(distinct_shingles), np.int32)
    summary = LinkSummary(members)
    for left, right in _iter_candidate_pairs(tiles, settings):
        left, right, intersection = (
            member_idx[left],
            member_idx[right],
            np.zeros(len(left)),
        )
        for start, stop in pairwise(run_offsets(left)):
            left_codes = codes[offsets[left[start]] : offsets[left[start] + 1]]
            candidates = right[start:stop]
            in_left_set[left_codes] = 1
            hits = in_left_set[
                codes[concat_ranges(offsets[candidates], set_sizes[candidates])]
            ]
            intersection[start:stop] = np.add.reduceat(
                hits, lengths_to_offsets(set_sizes[candidates])[:-1]
            )
            in_left_set[left_codes] = 0
        is_similar = (
            intersection / (set_sizes[left] + set_sizes[right] - intersection)
            >= settings.threshold
        )
        summary.add(left[is_similar], right[is_similar])
    return summary.batch()


def _verify_candidates(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, settings: ForestSettings
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_units(units, settings)
            for units in align_batches_to_groups(
                split_batches_by_bytes(batches, "text"), "unit"
            )
        )

    placements = members.groupBy("node", "unit").agg(
        F.collect_list(F.struct(*_PLACEMENT_COLUMNS)).alias("places")
    )
    candidates = nodes.join(members.select("node").distinct(), "node").withColumn(
        "doc_id", F.col("first.id")
    )
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_ID_HASHES)).alias("id_hash")
    lookup = materialize(
        candidates.select(
            id_hash,
            row_key(F.col("digest")).alias("row_key"),
            "node",
            "copies",
            "labels",
        )
    )
    prefiltered = (
        select_id_and_text(docs)
        .select("*", id_hash)
        .join(F.broadcast(lookup.select("id_hash").distinct()), "id_hash")
    )
    texts = prefiltered.select(
        row_key(text_digest()).alias("row_key"), "text"
    ).dropDuplicates(["row_key"])
    candidate_texts = texts.join(
        lookup.drop("id_hash").join(placements, "node"), "row_key"
    ).drop("row_key")
    return (
        candidate_texts.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(verify, LINK_SUMMARY_SCHEMA)
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Cluster near-duplicate `docs` (`doc_id`, `text`). Texts are lowercased and split into words on whitespace.

    Returns one row per input row: `doc_id`, `n_links`, `class_id` (the smallest id in its connected component),
    `kept` (true for exactly one row per cluster, which has that id) and the text's `digest`.

    A text shorter than one shingle is linked only to texts with the same words. This includes null, empty and blank
    texts, which have no words. Duplicate rows are linked to each other. `class_id` is null only if every id in the
    cluster is null. Very long texts are shingled in full and shuffled only if they have a candidate. The similarity
    threshold is inclusive. Empty input returns an empty result, and other columns are ignored.
    """
    rows = assign_row_ids(_compute_signatures(docs, settings))
    nodes = collapse_duplicates(rows, "digest", "words", "labels")
    members = _search_forest(_build_forest(nodes, settings.least_depth), settings)
    clusters = assign_duplicate_clusters(
        rows, nodes, _verify_candidates(docs, nodes, members, settings)
    )
    return clusters.selectExpr("id AS doc_id", "n_links", "class_id", "kept", "digest")


def drop_near_duplicates(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Deduplicate `docs` to the one row per cluster chosen by `cluster_near_duplicates`, preserving all columns."""
    return select_documents(
        docs, cluster_near_duplicates(docs, settings).filter("kept")
    )
