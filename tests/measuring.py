"""Helpers for measuring the resource usage of Spark jobs in tests."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymill.scratch import ScratchTable


def track_shuffle_file_sizes(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> dict[Path, int]:
    """Track the size in bytes of each shuffle file that a local session writes after this call.

    The returned dict is updated in place after every scratch table write.
    """
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    sizes = {}
    original_init = ScratchTable.__init__

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def init_and_record_sizes(table, *args, **kwargs):
        original_init(table, *args, **kwargs)
        for file in list_shuffle_files() - preexisting_files - sizes.keys():
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    preexisting_files = list_shuffle_files()
    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_sizes)
    return sizes
