"""File listing and moves on any Hadoop-compatible filesystem.

Landing and archiving work on folders that may live on HDFS, an object store
or local disk; these helpers go through Hadoop's ``FileSystem`` API, which is
what Spark itself uses for those paths, so the same code runs everywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class StoredFile(NamedTuple):
    """A file with what changes when it is rewritten."""
    path: str
    size: int
    modified_ms: int


def stored_files(spark: SparkSession, folder: str) -> list[StoredFile]:
    """The files lying directly in ``folder``, with size and modification time; empty if absent."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(StoredFile(str(s.getPath().toString()), s.getLen(), s.getModificationTime())
                  for s in fs.listStatus(p) if s.isFile())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the files lying directly in ``folder`` (not in subfolders); empty if absent."""
    return [f.path for f in stored_files(spark, folder)]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders lying directly in ``folder``; empty if absent."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if absent."""
    p, fs = _fs(spark, folder)
    fs.mkdirs(p)


@contextmanager
def passing_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """A new folder under ``parent`` for a ``with`` block; at the end it is removed with all that was written into it."""
    p, fs = _fs(spark, f"{parent}/{name}-{uuid.uuid4().hex}")
    fs.mkdirs(p)
    try:
        yield p.toString()
    finally:
        fs.delete(p, True)


def move(spark: SparkSession, src: str, dst_folder: str, name: str | None = None) -> str:
    """Move file ``src`` into ``dst_folder`` (created if needed), keeping or replacing its name."""
    return move_all(spark, [(src, dst_folder, name or file_name(src))])[0]


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str, str]], number_taken: bool = False) -> list[str]:
    """Move many files, each given as (file, folder, name there); return their new paths.

    With ``number_taken``, a file whose name is taken gets a number after it, so no file is replaced.  Folders are
    created if needed.  The filesystem is looked up once a folder, as that takes far longer than moving a file.
    """
    make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders, moved = {}, []
    for src, folder, name in moves:
        if folder not in folders:
            d = make_path(folder)
            fs = d.getFileSystem(conf)
            fs.mkdirs(d)
            folders[folder] = fs, str(d.toString()).rstrip("/")
        fs, root = folders[folder]
        target, n = f"{root}/{name}", 0
        while number_taken and fs.exists(make_path(target)):
            n += 1
            target = f"{root}/{name}.{n}"
        if not fs.rename(make_path(src), make_path(target)):
            raise OSError(f"could not move {src} to {target}")
        moved.append(target)
    return moved


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of all files that a Hadoop glob pattern matches, in order."""
    p, fs = _fs(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def file_name(path: str) -> str:
    """Last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing file (not a folder)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def as_stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: folders as they are, a single file as a one-file glob."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path
