from pathlib import Path
from types import SimpleNamespace

import pytest

from shortlist.sources import storage
from shortlist.sources.manifest import (
    has_manifest,
    read_manifest,
    invalidate_manifest,
    write_manifest,
)
from shortlist.sources.storage import (
    materialize,
    shared_folder,
    temporary_tables,
    write_table,
)
from shortlist.sources.tables import Tables
from tests.awkward import write_tables


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_tables_cleans_up_only_tables_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        inner_df = materialize(outer_df)
        files = inner_df.inputFiles()
        result_df = write_table(inner_df)
        assert all(Path(file.removeprefix("file:")).exists() for file in files)
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert outer_df.count() == result_df.count() == 3


def test_write_table_refuses_to_overwrite_non_output_paths(spark, tmp_path):
    data_dir = write_tables({}, tmp_path)
    (tmp_path / "project" / ".history").mkdir(parents=True)
    for path in (data_dir, f"{data_dir}/vacancies.parquet", f"{data_dir}/project"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(3), path)
    assert (tmp_path / "vacancies.parquet").is_file()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_manifest_raises_after_invalidation(spark, tmp_path):
    model_dir = str(tmp_path)
    assert not has_manifest(spark, model_dir)
    write_manifest(spark, model_dir, size=3)
    assert read_manifest(spark, model_dir) == {"size": 3}
    invalidate_manifest(spark, model_dir)
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, model_dir)


def test_model_folder_changes_when_input_changes(spark, tmp_path):
    tables = Tables(spark, write_tables({}, tmp_path))
    original_dir = tables.model_folder("ranker", "vacancies")
    assert tables.model_folder("ranker", "vacancies") == original_dir
    write_tables({"vacancies": [{"vacancy_id": "v_1"}]}, tmp_path)
    assert tables.model_folder("ranker", "vacancies") != original_dir


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = storage.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    (superseded_file, *_), second_df = first_df.inputFiles(), checkpointer.store(
        first_df.selectExpr("id + 1 AS id")
    )
    assert sorted(row.id for row in second_df.collect()) == [
        1,
        2,
        3,
    ] and not storage.exists(spark, superseded_file)


def test_session_settings_restores_previous_config(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with storage.session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
