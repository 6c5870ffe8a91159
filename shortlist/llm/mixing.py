"""Mix sources to target weights using Poisson resampling.

A source with target share w of the mixture and share s of the corpus is repeated at rate w / s. Each document's copy
count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of the document.
Documents are sampled independently and deterministically, so a source of any size is spread across all tasks, and a
retried task produces the same copies.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.tables import stored_size
from shortlist.operators.joins import lookup_join
from shortlist.sources.storage import materialize

# Beyond this distance from the mean, the total tail probability is below the resolution of the uniform draw.
_POISSON_TAIL_BOUND_SQL = "9 * sqrt(rate) + 16"

_DRAW_BITS = 53


def _relative_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return F.pow("bytes", F.lit(exponent))
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its size in `bytes`, its `target_weight` and the repetition `rate` to reach it."""
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    sizes = docs.groupBy("source").agg(F.sum(stored_size()).alias("bytes"))
    sources = materialize(
        sizes.withColumn("weight", _relative_weight(weights, exponent))
    )
    total_bytes, total_weight = sources.agg(F.sum("bytes"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_bytes or 0)) / F.col("bytes")
    return sources.select(
        "source", "bytes", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _with_poisson_distribution(rates: DataFrame) -> DataFrame:
    """Add the bounds (`least`, `most`) of the truncated Poisson distribution and its total unnormalized `mass`.

    Probabilities are scaled relative to that of `least`, because exp(-rate) underflows to zero for large rates.
    """
    bounded = rates.selectExpr(
        "*",
        f"greatest(0, floor(rate - ({_POISSON_TAIL_BOUND_SQL}))) AS least",
        f"ceil(rate + {_POISSON_TAIL_BOUND_SQL}) AS most",
    )
    merge_sql = "(sum, k) -> named_struct('term', sum.term * rate / k, 'mass', sum.mass + sum.term * rate / k)"
    init_sql = "named_struct('term', 1d, 'mass', 1d)"
    return bounded.selectExpr(
        "*",
        f"aggregate(sequence(least + 1, most), {init_sql}, {merge_sql}).mass AS mass",
    )


def _poisson_count() -> Column:
    """Return the smallest count whose cumulative probability exceeds the `draw` column (the inverse CDF)."""
    init_sql = "named_struct('count', least, 'term', 1d, 'left', draw * mass - 1)"
    next_sql = "named_struct('count', k, 'term', at.term * rate / k, 'left', at.left - at.term * rate / k)"
    return F.expr(
        f"aggregate(sequence(least + 1, most), {init_sql}, (at, k) -> if(at.left < 0, at, {next_sql})).count"
    )


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort by `shuffle_key`. Hashes are uniform, so equal-width range partitions avoid a sampling pass."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(
        f"int(shiftright((shiftright(shuffle_key, 32) + {2**31}) * {n_partitions}, 32))"
    )
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle `docs` (`doc_id`, `text`, `source`) so each source's share of bytes matches its weight.

    `weights` are normalized to sum to 1 over the sources present, and sources without a weight are dropped. If
    `weights` is omitted, each source is weighted by its size in bytes raised to `exponent`: 1 preserves the original
    proportions and 0 weights all sources equally. The expected output size is `epochs` times the corpus size.

    The result has the columns of `docs`, followed by `target_weight`, `rate`, `copy` (zero-based) and the sort key
    `shuffle_key`. These four replace input columns of the same name. The result depends only on the rows and `seed`.

    A null source is treated as its own source, and a null text has the same size as an empty one. Rows with the same
    id and text share one random draw. Very long texts are repeated in full and shuffled once per copy. The result is
    empty if the input is empty or none of its sources has a positive weight.
    """
    # Wrap the source in an array to make the join null-safe.
    join_key = F.array("source").alias("origin")
    rates = _with_poisson_distribution(
        compute_repetition_rates(docs, weights, exponent, epochs)
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity")
    joined = lookup_join(
        docs.select(F.struct("*").alias("doc"), join_key, doc_hash),
        rates.select(join_key, "*"),
        "origin",
    )
    with_draws = joined.withColumn(
        "draw", F.shiftrightunsigned("identity", 64 - _DRAW_BITS) / float(2**_DRAW_BITS)
    )
    with_counts = with_draws.withColumn("copies", _poisson_count())
    copies = with_counts.selectExpr(
        "*", "explode(if(copies > 0, sequence(0, copies - 1), NULL)) AS copy"
    )

    added_cols = ["target_weight", "rate", "copy", "shuffle_key"]
    doc_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return _sort_by_shuffle_key(
        copies.withColumn("shuffle_key", F.xxhash64("identity", "copy")).select(
            *doc_cols, *added_cols
        )
    )
