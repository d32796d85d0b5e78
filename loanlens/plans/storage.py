"""Stored tables that readers only see once they are complete.

A table is written as Parquet to a folder of its own for every attempt,
``<root>/<table>/build=<build>/attempt=<attempt>``, and only then published
by a small commit marker under ``<root>/_published/<table>``. Readers follow
the newest marker, so a build that stops part-way leaves the previous
complete table in place, and a restarted build needs no cleanup: it writes a
new attempt folder instead of deleting anything.

Markers are one-line JSON files. They are written through the cluster's
Hadoop file system (written under a temporary name, then renamed into
place, so a reader never sees half a marker) and listed the same way; a
session without access to a SparkContext falls back to writing and reading
them with Spark.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MARKER_SCHEMA = "table string, build_id string, attempt string, path string, committed_at bigint"


def new_build_id() -> str:
    """Sortable id of a build: UTC time in milliseconds and a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class _HadoopFiles:
    """Small-file access through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        context = spark.sparkContext
        self._jvm = context._jvm
        self._conf = context._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def write_text(self, path: str, text: str) -> None:
        final, fs = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise OSError(f"could not publish {path}")

    def read_texts(self, folder: str, wanted: Callable[[set[str]], set[str]]) -> list[str]:
        """The texts of those files of a folder that ``wanted`` picks from the names (without ``.json``)."""
        root, fs = self._fs(folder)
        if not fs.exists(root):
            return []
        found = {status.getPath().getName(): status for status in fs.listStatus(root)}
        texts = []
        for name in wanted({name.removesuffix(".json") for name in found if name.endswith(".json")}):
            status = found[f"{name}.json"]
            stream = fs.open(status.getPath())
            try:
                reader = self._jvm.java.io.BufferedReader(
                    self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                texts.append(reader.readLine())
            finally:
                stream.close()
        return texts


class TableStore:
    """Publish-after-write Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        try:
            self._files = _HadoopFiles(spark)
        except Exception:
            self._files = None  # a remote session exposes no SparkContext

    def _marker_folder(self, table: str) -> str:
        return f"{self.root}/_published/{table}"

    def _markers(self, table: str, wanted: Callable[[str], bool] | None = None,
                 newest: bool = False) -> list[dict]:
        """Markers of the builds that ``wanted`` accepts, or of the newest of these only.

        Marker files are named by build and attempt, so only those asked for
        are opened, however many there are.
        """
        def build(name: str) -> str:
            return name.rsplit("-", 1)[0]

        def pick(names: set[str]) -> set[str]:
            names = {name for name in names if wanted is None or wanted(build(name))}
            last = max(map(build, names), default=None)
            return {name for name in names if not newest or build(name) == last}

        folder = self._marker_folder(table)
        if self._files is not None:
            return [json.loads(text) for text in self._files.read_texts(folder, pick) if text]
        try:
            markers = (self.spark.read.schema(MARKER_SCHEMA)
                       .option("recursiveFileLookup", "true").json(folder))
            rows = {f"{row['build_id']}-{row['attempt']}": row.asDict() for row in markers.collect()}
            return [rows[name] for name in pick(set(rows))]
        except AnalysisException:
            return []

    def published_path(self, table: str, build_id: str | None = None) -> str | None:
        """Path of the newest complete copy of ``table`` (of one build, if given)."""
        markers = self._markers(table, None if build_id is None else build_id.__eq__, newest=True)
        return max(markers, key=lambda m: m["committed_at"])["path"] if markers else None

    def newest_build(self, table: str) -> str | None:
        """Id of the newest published build of ``table``."""
        markers = self._markers(table, newest=True)
        return markers[0]["build_id"] if markers else None

    def published_versions(self, table: str, after: str | None = None) -> dict[str, str]:
        """Every published build of ``table`` after the given one, with the path of its newest attempt."""
        newest: dict[str, dict] = {}
        for m in self._markers(table, None if after is None else after.__lt__):
            best = newest.get(m["build_id"])
            if best is None or m["committed_at"] > best["committed_at"]:
                newest[m["build_id"]] = m
        return {build: m["path"] for build, m in sorted(newest.items())}

    def superseded(self, table: str, keep: int = 1) -> list[str]:
        """Paths of published copies of ``table`` older than the ``keep`` newest builds.

        Readers no longer follow them. The store deletes nothing itself: pass
        the paths to the file system's own tool once no running job reads them.
        """
        paths = list(self.published_versions(table).values())
        return paths[:max(len(paths) - keep, 0)]

    def is_published(self, table: str, build_id: str) -> bool:
        return self.published_path(table, build_id) is not None

    def write(self, df: DataFrame, table: str, build_id: str, partition_by=None) -> str:
        """Write ``df`` to a fresh attempt folder, then publish it."""
        attempt = uuid.uuid4().hex
        path = f"{self.root}/{table}/build={build_id}/attempt={attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        marker = {"table": table, "build_id": build_id, "attempt": attempt, "path": path,
                  "committed_at": time.time_ns() // 1000}
        name = f"{self._marker_folder(table)}/{build_id}-{attempt}.json"
        if self._files is not None:
            self._files.write_text(name, json.dumps(marker))
        else:
            (self.spark.createDataFrame([tuple(marker.values())], MARKER_SCHEMA)
                 .coalesce(1).write.mode("errorifexists").json(name))
        return path

    def read(self, table: str, build_id: str | None = None) -> DataFrame:
        path = self.published_path(table, build_id)
        if path is None:
            raise FileNotFoundError(f"no published copy of {table} under {self.root}")
        return self.spark.read.parquet(path)


__all__ = ["TableStore", "new_build_id", "MARKER_SCHEMA"]
