"""Files of a table: listing them, and moving finished ones into place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from zoneflow.settings import run_folder

# Tasks put their own files in place instead of leaving it to the driver. Only
# for folders that nobody reads before they are finished.
UNREAD_FOLDER = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def filesystem(spark: SparkSession, path: str):
    """Hadoop's path object and the file system it lives on."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = filesystem(spark, path)
    return fs.exists(hpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, sorted; none if it does not exist."""
    hpath, fs = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def _visible(name: str) -> bool:
    """Whether Spark's readers take a file or folder of this name."""
    return name[0] != "." and (name[0] != "_" or "=" in name)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths relative to ``folder`` of all files that Spark's readers would take, sorted."""
    hpath, fs = filesystem(spark, folder)
    found, waiting = [], [(hpath, "")] if fs.exists(hpath) else []
    while waiting:
        at, prefix = waiting.pop()
        for status in fs.listStatus(at):
            name = status.getPath().getName()
            if _visible(name) and status.isDirectory():
                waiting.append((status.getPath(), f"{prefix}{name}/"))
            elif _visible(name):
                found.append(prefix + name)
    return sorted(found)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move every data file below ``source`` to the same place below ``target``.

    A folder that the target lacks moves as a whole, others are merged. Readers
    see each file whole or not at all, and repeating an interrupted move moves
    what is left.
    """
    origin, fs = filesystem(spark, source)
    goal = filesystem(spark, target)[0]
    make = spark._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(goal)
    waiting = [(origin, goal)]
    while waiting:
        at, to = waiting.pop()
        for status in fs.listStatus(at):
            here, name = status.getPath(), status.getPath().getName()
            if not _visible(name):
                continue
            place = make(to, name)
            if status.isDirectory() and fs.exists(place):
                waiting.append((here, place))
            elif not fs.rename(here, place):
                raise OSError(f"cannot move {here} to {place}")


def write_once(spark: SparkSession, staging: str, target: str, write: Callable[[str], None]) -> None:
    """Add the files that ``write(folder)`` produces to ``target``, exactly once per ``staging`` folder.

    The files are finished in a folder of their own below ``staging`` and then
    moved. After a stop, the next call with the same ``staging`` moves what is
    left of a finished folder instead of writing again, so nothing lands twice
    and files keep their names. Both places must be on one file system.
    """
    finished = [name for name in folders(spark, staging) if exists(spark, f"{staging}/{name}/_SUCCESS")]
    if finished:
        folder = f"{staging}/{finished[0]}"
    else:
        folder = run_folder(staging, "files")
        write(folder)
    move_files(spark, folder, target)


def written_by_stream_sink(spark: SparkSession, path: str) -> bool:
    """Whether a streaming file sink owns the folder, so that readers see only what its log names."""
    return exists(spark, f"{path}/_spark_metadata")

