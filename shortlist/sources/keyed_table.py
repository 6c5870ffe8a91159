"""Upserts into plain Parquet."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators.joins import semi_join
from shortlist.sources.storage import (
    list_names,
    read_bytes,
    remove_owned_folder,
    write_bytes,
    write_table,
)

_CHANGES, _WHOLE = "changes", "whole"

# Maximum number of key values to push down to the Parquet reader, which skips pages that contain none of them.
_MAX_PUSHDOWN_KEYS = 256


def _build_in_predicate(column: str, values: Sequence) -> Column:
    """Build a balanced OR tree of equality checks. A long IN list would be pushed down only as a min/max range."""
    if len(values) == 1:
        return F.col(column) == values[0]
    return _build_in_predicate(column, values[::2]) | _build_in_predicate(
        column, values[1::2]
    )


def bucket_expr(column: str, buckets: int) -> str:
    """Return a SQL expression that hash-partitions a table by `column`."""
    return f"pmod(hash({column}), {buckets})"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each numbered version replaces all rows for the keys it contains.

    Each version writes only its own rows to a separate folder and becomes visible once its commit marker is written.
    Upserts are therefore idempotent when retried after a failure, and readers never see a partial write.

    Rows are partitioned by `partition`, a SQL expression over the key that is fixed by the first version. Key lookups
    read only the matching partitions, and small lookups only the matching pages. A partition with more than
    `compact_after` versions is compacted into a snapshot, after which the instance deletes the superseded folders
    that it wrote itself.
    Only one writer at a time is supported. An instance sees the versions committed before its first use, plus its own.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition: str
    compact_after: int = 16
    _written: set[str] = field(default_factory=set, init=False)

    @cached_property
    def _markers(self) -> dict[str, dict]:
        folder = f"{self.path}/_committed"
        contents = {
            name: read_bytes(self.spark, f"{folder}/{name}")
            for name in list_names(self.spark, folder)
        }
        return {
            name: json.loads(content) for name, content in contents.items() if content
        }

    @property
    def _partition(self) -> str:
        return next(
            (marker["partition"] for marker in self._markers.values()), self.partition
        )

    def _chains(self, before: int | None = None) -> dict[str, list[str]]:
        """Map each partition to its active folders: the latest snapshot, if any, and the deltas after it."""
        chains = {}
        for name, marker in self._markers.items():
            if before is None or _version(name) < before:
                for part in marker["parts"]:
                    chains[part] = [
                        *([] if name.endswith(_WHOLE) else chains.get(part, [])),
                        f"{name}/{part}",
                    ]
        return chains

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _version bigint")
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _current(
        self,
        chains: list[list[str]],
        only: DataFrame | None = None,
        pushdown_keys: Sequence[list] = (),
    ) -> DataFrame:
        """Return the latest rows for each key in the given partitions.

        `pushdown_keys` optionally lists, per partition, the values of the first key column to filter on.
        """
        if pushdown_keys:
            scans = (
                self._scan(chain).filter(_build_in_predicate(self.key[0], keys))
                for chain, keys in zip(chains, pushdown_keys)
            )
            rows = reduce(DataFrame.union, scans)
        else:
            rows = self._scan(folder for chain in chains for folder in chain)
        if only is not None:
            rows = semi_join(rows, only, only.columns)
        if any(len(chain) > 1 for chain in chains):
            version_rank = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC) AS _rank"
            rows = rows.selectExpr("*", version_rank).filter("_rank = 1")
        return rows.drop("_version", "_rank")

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        name = _version_folder_name(version, kind)
        versioned_rows = rows.selectExpr(
            "*", f"{version}L AS _version", f"{self._partition} AS part"
        )
        write_table(versioned_rows, f"{self.path}/{name}", ["part"], lookup_by=self.key)
        parts = [
            part
            for part in list_names(self.spark, f"{self.path}/{name}")
            if part.startswith("part=")
        ]
        marker = {"partition": self._partition, "parts": parts}
        write_bytes(
            self.spark, f"{self.path}/_committed/{name}", json.dumps(marker).encode()
        )
        self._markers[name] = marker
        self._written.update(f"{name}/{part}" for part in parts)

    def last_version(self) -> int | None:
        return max(map(_version, self._markers), default=None)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to version `before`, which must be the last version or later.

        `only` filters by key. It must hold distinct values of the first key column and of any other columns that
        the partition expression uses.
        """
        chains = self._chains(before)
        if only is None or not chains:
            return self._current(list(chains.values()), only)
        lookup_keys = only.selectExpr(
            f"concat('part=', {self._partition}) AS part", self.key[0]
        ).distinct()
        key_rows = lookup_keys.limit(_MAX_PUSHDOWN_KEYS + 1).collect()
        if len(key_rows) > _MAX_PUSHDOWN_KEYS:
            parts = lookup_keys.select("part").distinct().collect()
            return self._current(
                [chains[part] for (part,) in parts if part in chains], only
            )
        keys_by_part = {
            part: [key for key_part, key in key_rows if key_part == part]
            for part, _ in sorted(key_rows)
            if part in chains
        }
        return self._current(
            [chains[part] for part in keys_by_part], only, list(keys_by_part.values())
        )

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Commit `rows` as `version` unless it is already committed, and return that version's rows."""
        name = _version_folder_name(version, _CHANGES)
        if name not in self._markers:
            if self._markers and version < self.last_version():
                raise ValueError(f"{self.path} is already past version {version}")
            self._commit(rows, version, _CHANGES)
            self._compact(version)
        return self._scan(
            f"{name}/{part}" for part in self._markers[name]["parts"]
        ).drop("_version")

    def _compact(self, before: int) -> None:
        """Compact long version chains, excluding the last version so that its update can still be retried."""
        long_chains = [
            chain
            for chain in self._chains(before).values()
            if len(chain) >= self.compact_after
        ]
        if long_chains:
            self._commit(self._current(long_chains), before - 1, _WHOLE)
            self._markers[_version_folder_name(before, _CHANGES)] = self._markers.pop(
                _version_folder_name(before, _CHANGES)
            )
            for folder in self._written.intersection(
                folder for chain in long_chains for folder in chain
            ):
                remove_owned_folder(self.spark, f"{self.path}/{folder}")


def _version_folder_name(version: int, kind: str) -> str:
    return f"{version:012d}-{kind}"


def _version(name: str) -> int:
    return int(name.partition("-")[0])
