"""Persisting warehouse layers to a shared folder.

Layer boundaries (staged, mart, metric) are written as Parquet so later stages
read short plans instead of re-deriving the whole lineage. The folder is the
cluster's shared checkpoint folder (spark.checkpoint.dir) unless a caller
passes one; nothing is written to a machine-local path on its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobledger.sources.files import exists, names_in


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or the context's checkpoint dir)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return str(d)


def source_name(path: str) -> str:
    """A stable folder name for what is derived from the exports at ``path``."""
    full = path if "://" in path else os.path.abspath(path)
    return "source-" + hashlib.sha256(full.rstrip("/").encode()).hexdigest()[:16]


def settled(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder, for a plan that reads them several times."""
    path = os.path.join(scratch_dir(df.sparkSession), "jobledger", "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _build_name() -> str:
    """Names in the order of their making."""
    return f"build-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


class Published:
    """The tables of one published build.

    A reader that keeps this object sees the same tables however many builds are published meanwhile, so keys
    of one build never meet facts of another.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.schemas = {(r.layer, r.name): (r.format, r.schema)
                        for r in spark.read.parquet(os.path.join(folder, Build.CONTENTS)).collect()}

    def tables(self, layer: str) -> list[str]:
        return sorted(name for found, name in self.schemas if found == layer)

    def read(self, layer: str, name: str) -> DataFrame:
        if (layer, name) not in self.schemas:
            raise LookupError(f"no table {layer}/{name} in {self.folder}")
        fmt, schema = self.schemas[layer, name]
        return self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).format(fmt).load(
            os.path.join(self.folder, layer, name))


class Build:
    """Tables that are written one by one and published together.

    Until `publish`, readers of the set go on with the build before it; a build that fails is never seen.
    """

    CONTENTS = "contents"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.contents: dict[tuple[str, str], tuple[str, str]] = {}

    def write(self, df: DataFrame, layer: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
        """Writes a table of this build and returns the written one."""
        path = os.path.join(self.folder, layer, name)
        df.write.format(fmt).options(**options).save(path)
        self.contents[layer, name] = (fmt, df.schema.json())
        return self.spark.read.schema(df.schema).format(fmt).load(path)

    def publish(self) -> Published:
        """Makes this build the one that readers of the set find; the list of its tables is written last."""
        rows = [(*key, *value) for key, value in sorted(self.contents.items())]
        contents = self.spark.createDataFrame(rows, "layer string, name string, format string, schema string")
        contents.coalesce(1).write.parquet(os.path.join(self.folder, self.CONTENTS))
        return Published(self.spark, self.folder)


class LayerStore:
    """Named tables in one folder, each replaced as a whole; logs are appended to.

    Tables that belong together, such as dimensions and the facts with their keys, are written as a `build` of
    a named set and appear all at once. `write` replaces a single table that stands for itself.

    A replacement is written beside the current build and becomes current when it is complete, so readers
    never see half a table and a failed write leaves the last good build. Builds that were replaced stay
    until the storage's own retention removes them, since running jobs may still read them.

    ``name`` is the folder of the store; without one, the store has a new folder of its own.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        base = root or os.path.join(scratch_dir(spark), "jobledger")
        self.root = os.path.join(base, name or f"run-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replaces a table and returns the written one."""
        build = os.path.join(self.path(layer, name), _build_name())
        df.write.parquet(build)
        return self.spark.read.parquet(build)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Adds rows to a log and returns the whole log."""
        df.write.mode("append").parquet(self.path(layer, name))
        return self.log(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest complete build of a table."""
        return self.spark.read.parquet(self._newest(self.path(layer, name)))

    def _newest(self, folder: str, finished: str = "_SUCCESS") -> str:
        for build in reversed(names_in(self.spark, folder)):
            if exists(self.spark, os.path.join(folder, build, finished)):
                return os.path.join(folder, build)
        raise LookupError(f"no complete build in {folder}")

    def build(self, name: str) -> Build:
        """A new build of a set of tables. A set has one writer at a time."""
        return Build(self.spark, os.path.join(self.path("sets", name), _build_name()))

    def published(self, name: str) -> Published:
        """The newest published build of a set of tables."""
        return Published(self.spark, self._newest(self.path("sets", name), os.path.join(Build.CONTENTS, "_SUCCESS")))

    def log(self, layer: str, name: str) -> DataFrame:
        if not names_in(self.spark, self.path(layer, name)):
            raise LookupError(f"no log {layer}/{name}")
        return self.spark.read.parquet(self.path(layer, name))
