from unittest.mock import MagicMock

import pytest

from farelane.filesystem import Location
from farelane.session import default_settings, run_in_parallel
from farelane.workspace import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get = {"spark.master": "yarn"}.get
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(mock_spark)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def write_scratch_file():
        return materialize(spark.range(3)).inputFiles()[0]

    unscoped_path = write_scratch_file()
    with scratch_scope():
        scoped_paths = [
            write_scratch_file(),
            *run_in_parallel(spark, [write_scratch_file, write_scratch_file]),
        ]
    assert Location(spark, unscoped_path).uri().startswith(shared_folder(spark))
    assert Location(spark, unscoped_path).exists()
    assert not any(Location(spark, path).exists() for path in scoped_paths)


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "1", "spark.farelane.x": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.farelane.x") == "on"
    assert spark.conf.get("spark.farelane.x", None) is None
