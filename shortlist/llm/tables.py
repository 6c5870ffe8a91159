"""Corpus table access and derived columns shared by several operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shortlist.sources.tables import Tables

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the expected columns of `<table>.parquet` in `data_dir`."""
    return spark.read.parquet(Tables(spark, data_dir).path(table)).select(
        *COLUMNS[table]
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows suits short rows. With documents, the JVM and the Python worker would each hold
    several copies of a 64 MB batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, a non-null `text` and `extra_cols` for Python workers, and cap the Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `text`."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def stored_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one byte for the document separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based integer column, partitioning similar-sized groups round-robin to avoid hash skew."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)


class _CloudpickleWrapper:
    def __init__(self, model):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a bounded-size object with cloudpickle, so its class need not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key(digest: Column) -> Column:
    """Build a composite key from the text digest and `doc_id` to distinguish documents with null or duplicate ids."""
    return F.concat(digest, F.concat_ws("", "doc_id").cast("binary"))


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each (`doc_id`, `digest`) in `selected_keys`."""
    join_key = unique_column_name(docs, "row_key")
    deduplicated = docs.withColumn(join_key, row_key(text_digest())).dropDuplicates(
        [join_key]
    )
    return deduplicated.join(
        selected_keys.select(row_key(F.col("digest")).alias(join_key)),
        join_key,
        "left_semi",
    ).drop(join_key)
