"""Streaming reads of export files, and where a stream goes on after its exports changed."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobledger.sources.files import is_file, stamps
from jobledger.sources.layers import LayerStore
from jobledger.sources.raw import RAW_COLUMNS

FILES = "path string, length bigint, modified bigint, streamed boolean, folder string"


def export_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of raw export rows from a landing folder of Parquet files (or one export file).

    Files are taken oldest first, `files_per_trigger` at a time, so exports are
    staged in arrival order. The schema is fixed by the export's own columns.
    """
    static = spark.read.parquet(source)
    schema = static.select(*RAW_COLUMNS[table]).schema
    path = source
    if is_file(spark, source):
        # A single export file: a one-file pattern lets the file source watch its folder.
        head, tail = os.path.split(source)
        path = os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path).select(*RAW_COLUMNS[table]))


class StreamPlace:
    """The folder that holds a stream's output and checkpoint, for as long as what it has read still stands.

    A stream goes on from its checkpoint while its export only gains files. Once a file that it has read, or an
    export that it looks things up in, is replaced or removed, its output is out of date: the stream then starts
    over in a new folder, and readers find the old output no more.
    """

    def __init__(self, spark: SparkSession, store: LayerStore, name: str, source: str, lookups: list[str]):
        self.spark, self.store, self.name = spark, store, name
        self.source, self.lookups = source, lookups
        before, now = self._remembered(), self._present()
        goes_on = before and before["streamed"] <= now["streamed"] and before["fixed"] == now["fixed"]
        self.folder = before["folder"] if goes_on else store.path("streams", f"{name}-{uuid.uuid4().hex[:12]}")
        self.remember()

    def _present(self) -> dict:
        def data(path: str) -> set:
            # Files with these names, such as _SUCCESS, change with every write and hold no rows.
            return {s for s in stamps(self.spark, path) if not os.path.basename(s[0]).startswith(("_", "."))}

        return {"streamed": data(self.source), "fixed": set().union(*map(data, self.lookups))}

    def _remembered(self) -> dict | None:
        try:
            rows = self.store.read("streams", f"{self.name}-files").collect()
        except LookupError:
            return None
        found = {kind: {(r.path, r.length, r.modified) for r in rows if r.streamed == (kind == "streamed")}
                 for kind in ("streamed", "fixed")}
        return found | {"folder": rows[0].folder} if rows else None

    def remember(self) -> None:
        """Notes the present files; called again after a run, which may have read files that came meanwhile."""
        now = self._present()
        rows = [(*s, kind == "streamed", self.folder) for kind in ("streamed", "fixed") for s in sorted(now[kind])]
        self.store.write(self.spark.createDataFrame(rows, FILES).coalesce(1), "streams", f"{self.name}-files")
