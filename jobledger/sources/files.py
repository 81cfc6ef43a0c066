"""Looking at files through Spark's own file systems, so local and remote paths behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve(spark, path)
    return fs.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder in ascending order; none if the folder is absent."""
    fs, target = _resolve(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(target)) if fs.exists(target) else []


def stamps(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of every file at or under ``path``."""
    fs, target = _resolve(spark, path)
    if not fs.exists(target):
        return []
    found, files = [], fs.listFiles(target, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)
