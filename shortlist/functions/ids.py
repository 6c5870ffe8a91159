"""Parsing of prefixed ids such as `u_17` or `ar_3`, and deterministic id-based splits and sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Users whose numeric id is divisible by this are held out from all training.
HOLDOUT_MODULUS = 7

_SAMPLE_BUCKETS = 1_000_000


def parse_id_number(column: str | Column) -> Column:
    """Extract the numeric suffix of an id."""
    return F.substring_index(column, "_", -1).cast("bigint")


def id_code(column: str | Column) -> Column:
    """Encode an id for model input as its numeric suffix plus 1, reserving 0 for padding."""
    return parse_id_number(column) + 1


def is_held_out(user_col: str = "user_id") -> Column:
    """Return whether the user is in the holdout set, which is used only for validation."""
    return F.expr(
        f"CAST(substring_index({user_col}, '_', -1) AS decimal(20)) % {HOLDOUT_MODULUS} = 0"
    )


def is_hash_sampled(fraction: float, salt: str, *key_cols: str) -> Column:
    """Return a predicate that selects approximately `fraction` of all keys.

    Selection is based on a hash of the key and `salt`, so it is deterministic across runs and task retries.
    Samples with different salts are independent.
    """
    return F.expr(
        f"pmod(xxhash64('{salt}', {', '.join(key_cols)}), {_SAMPLE_BUCKETS}) < {round(fraction * _SAMPLE_BUCKETS)}"
    )
