"""Read the feed incrementally, one batch per arrival date, without skipping any rows."""

import datetime
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.sources.storage import fingerprint, list_names, write_bytes


def iter_daily_batches(
    feed: DataFrame, checkpoint_dir: str, through: datetime.date = datetime.date.max
) -> Iterator[DataFrame]:
    """Yield daily batches of unprocessed rows from the file-backed `feed`, up to and including the date `through`.

    Progress is saved to `checkpoint_dir` per file and date when the caller requests the next batch. A date is never
    final: later files may add rows to it, and replaced files are reprocessed. The caller must deduplicate.
    """
    spark = feed.sparkSession
    markers = set(list_names(feed.sparkSession, checkpoint_dir))

    def read_files(files: list[str]) -> DataFrame:
        return spark.read.schema(feed.schema).parquet(*files)

    digests = {
        file: fingerprint(spark, [file]) for file in map(unquote, feed.inputFiles())
    }
    unprocessed_files = [
        file for file, digest in digests.items() if digest not in markers
    ]
    if not unprocessed_files:
        return
    paths_by_day = (
        read_files(unprocessed_files)
        .groupBy(F.expr("date(received_at)"))
        .agg(F.collect_set("_metadata.file_path"))
        .collect()
    )
    deferred_digests = set()
    for day, paths in sorted(paths_by_day):
        day_files = {fingerprint(spark, [file]): file for file in map(unquote, paths)}
        pending_files = {
            digest: file
            for digest, file in day_files.items()
            if f"{digest}-{day}" not in markers
        }
        if day > through:
            deferred_digests.update(pending_files)
        elif pending_files:
            yield read_files(list(pending_files.values())).filter(
                F.to_date("received_at") == day
            )
            for digest in pending_files:
                write_bytes(spark, f"{checkpoint_dir}/{digest}-{day}")
    for digest in {digests[file] for file in unprocessed_files} - deferred_digests:
        write_bytes(spark, f"{checkpoint_dir}/{digest}")
