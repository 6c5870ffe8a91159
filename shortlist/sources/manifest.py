"""Metadata manifests for saved models. The manifest is written last and acts as the model's commit marker."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from shortlist.sources.storage import exists, read_bytes, write_bytes, write_table

logger = logging.getLogger(__name__)


def _path(folder: str) -> str:
    return f"{folder}/manifest.json"


def invalidate_manifest(spark: SparkSession, folder: str) -> None:
    """Mark the folder as incomplete before its contents are overwritten."""
    write_bytes(spark, _path(folder))


def write_manifest(spark: SparkSession, folder: str, **metadata) -> None:
    write_bytes(spark, _path(folder), json.dumps(metadata, indent=2).encode())
    logger.info("wrote %s", _path(folder))


def replace_model(table: DataFrame, folder: str, name: str, **metadata) -> DataFrame:
    """Overwrite a single-table model, assign it a new unique `model_id`, and return the stored table."""
    invalidate_manifest(table.sparkSession, folder)
    stored = write_table(table, f"{folder}/{name}")
    write_manifest(table.sparkSession, folder, model_id=uuid.uuid4().hex, **metadata)
    return stored


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return exists(spark, _path(folder)) and bool(read_bytes(spark, _path(folder)))


def read_manifest(spark: SparkSession, folder: str) -> dict:
    if not has_manifest(spark, folder):
        raise FileNotFoundError(f"no completely saved model in {folder}")
    return json.loads(read_bytes(spark, _path(folder)))
