"""Incremental exact deduplication of document batches against a persistent index of previously seen texts.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is reduced to its
distinct digests, a sort-merge anti-join finds the new ones, and those are appended. Only the batch's digests
are shuffled; the index is read with a bucketed scan, and the text column is dropped as soon as it is hashed.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.llm.tables import select_documents, text_digest
from shortlist.operators.joins import lookup_join
from shortlist.sources.storage import (
    exists,
    list_names,
    materialize,
    new_folder_path,
    read_bytes,
    write_bytes,
)

_LAYOUT_FILE = "_layout.json"


class DigestIndex:
    """A digest index stored at `path`, created if it does not exist. Concurrent writers are not supported.

    `buckets` is fixed at creation and defaults to the session's shuffle partition count. Allow one bucket per ten
    million texts at the index's eventual size. If `path` is omitted, a new index is created in the shared folder.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.path = path or new_folder_path(spark, "digests")
        layout_path = f"{self.path}/{_LAYOUT_FILE}"
        if not exists(spark, layout_path):
            if list_names(spark, self.path):
                raise FileExistsError(
                    f"{self.path} holds something other than a digest index"
                )
            n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            write_bytes(spark, layout_path, json.dumps({"buckets": n_buckets}).encode())
        self.buckets = json.loads(read_bytes(spark, layout_path))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index in {self.path} has {self.buckets} buckets, not {buckets}"
            )

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata from the catalog. Dropping the table leaves the files in place.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def unseen(self, digests: DataFrame, table_name: str) -> DataFrame:
        """Return the rows of `digests` whose `digest` is not in the index, with one partition per bucket."""
        return self._merge(digests, table_name, "left_anti")

    def _merge(self, digests: DataFrame, table_name: str, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self.spark.table(table_name).hint("merge"), "digest", how
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch (`doc_id`, `text`) and return the deduplication result for each row.

        `keep_id` is the text's largest `doc_id` in the first batch that contained it.
        `group_size` counts the batch's rows with the same `digest`, and `kept` flags the retained row.
        The call is idempotent: retrying a batch, e.g. after a failure, gives the same index and the same result.

        Null text is treated as empty, and null ids sort lowest. Only one of several identical rows is kept.
        Only digests are shuffled, regardless of text length. Empty input gives empty output; other columns are ignored.
        """
        hashed = docs.select(
            "doc_id",
            text_digest().alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
        rows = materialize(hashed)
        groups = rows.groupBy("digest").agg(
            *exprs("max(struct(doc_id, row)) AS best", "count(*) AS group_size")
        )
        digests = materialize(groups)
        with self.table() as table_name:
            self.unseen(digests, table_name).select(
                "digest", "best.doc_id"
            ).write.insertInto(table_name)
            matched = materialize(self._merge(digests, table_name, "inner"))
        kept_expr = "row = best.row AND doc_id <=> keep_id AS kept"
        return lookup_join(rows, matched, "digest").selectExpr(
            "doc_id", "keep_id", "group_size", kept_expr, "digest"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the rows that `add` keeps, with all their columns."""
        return select_documents(docs, self.add(docs).filter("kept"))

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy of the index to `path`, one file per bucket. `buckets` defaults to the current count.

        Every batch adds a file to each bucket, so compact periodically, and rebucket when the buckets grow too large.
        The source index is unchanged. Digests already in the target index are skipped, so the call is idempotent.
        """
        compacted = DigestIndex(self.spark, path, buckets or self.buckets)
        with self.table() as source, compacted.table() as target:
            compacted.unseen(self.spark.table(source), target).write.insertInto(target)
        return compacted
