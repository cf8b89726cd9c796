"""Replacing all rows of a table while others read it.

A table starts out as the files below its folder. A replacement is written
beside them, to ``_versions/<number>``, and becomes the table at the moment its
marker file appears; until then, and if the run fails, readers get the earlier
rows. Spark skips folders that start with an underscore, so the old files and
the new ones are never read together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from zoneflow.sources.files import data_files, exists, filesystem, folders

_CURRENT = "_CURRENT"


class TableChanged(RuntimeError):
    """Rows were added while a replacement was written; the replacement is not used."""


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's rows now."""
    path = path.rstrip("/")
    for name in reversed(folders(spark, f"{path}/_versions")):
        if exists(spark, f"{path}/_versions/{name}/{_CURRENT}"):
            return f"{path}/_versions/{name}"
    return path


def earlier_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders with rows that were replaced or never finished, for the storage's clean-up."""
    path, current = path.rstrip("/"), current_folder(spark, path)
    found = [f"{path}/_versions/{name}" for name in folders(spark, f"{path}/_versions")]
    return [] if current == path else [path, *(folder for folder in found if folder != current)]


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Make what ``write(folder)`` writes the table's rows, in one step; returns the folder.

    Raises ``TableChanged``, leaving the table as it is, if files were added to
    it or another replacement finished in the meantime.
    """
    path, before = path.rstrip("/"), current_folder(spark, path)
    files = data_files(spark, before)
    numbers = [int(name) for name in folders(spark, f"{path}/_versions")]
    folder = f"{path}/_versions/{max(numbers, default=0) + 1:06d}"
    write(folder)
    if current_folder(spark, path) != before or data_files(spark, before) != files:
        raise TableChanged(f"{path} changed while its rows were replaced; run again")
    marker, fs = filesystem(spark, f"{folder}/{_CURRENT}")
    fs.create(marker, False).close()
    return folder
