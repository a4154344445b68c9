"""Versioned table snapshots with an atomic publish step.

Layout under the store root (any Hadoop-compatible file system)::

    data/<table>/v<N>/            Parquet files of one table version
    _commits/v<N>.json            manifest: table -> folder, plus run markers

A job writes every table it changes into fresh ``data`` folders, then writes
the manifest of version N under a temporary name and renames it into
``_commits``.  Readers only follow manifests, so they see either the whole
previous version or the whole new one, never a partial write; the previous
version stays readable throughout.  A job stopped before its rename leaves no
version behind and simply runs again; when the stop is an error inside the
job, the folders it wrote for the version are removed.  (A killed driver can
leave unpublished folders behind; no manifest references them.)  Unchanged tables are not copied: the
new manifest points at their existing folders (version 0 points at the raw
extract files).

Markers recorded in a manifest (``marks``, written ``label:batch_id``) let a
streaming sink recognise a micro-batch it has already published and skip it
on replay.  Every manifest carries the last published batch id per label
forward, so the check reads one manifest however long the stream has run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schemas import SCHEMAS, TABLE_NAMES
from churnwise.sources.tables import BankTables


T = TypeVar("T")

#: Tables whose few changed rows a small run writes beside them: readers lay these over the
#: main table, and the next full write takes them in.
RECENT = {"churn_predictions": "recent_predictions"}


class StaleRead(RuntimeError):
    """A table that a job read was changed by another job before it published."""


class SnapshotStore:
    ATTEMPTS = 5  # runs of a job that other jobs keep overtaking
    WRITERS = 8  # tables of one version written concurrently

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)
        self._staged: list[str] = []

    # -- file system helpers -------------------------------------------------
    def _path(self, relative: str):
        return self._path_cls(f"{self.root}/{relative}")

    def _write_text(self, relative: str, text: str) -> None:
        stream = self._fs.create(self._path(relative), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def _read_text(self, relative: str) -> str:
        stream = self._fs.open(self._path(relative))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # -- versions ------------------------------------------------------------
    def versions(self) -> list[int]:
        commits = self._path("_commits")
        if not self._fs.exists(commits):
            return []
        found = []
        for status in self._fs.listStatus(commits):
            name = status.getPath().getName()
            if name.startswith("v") and name.endswith(".json"):
                found.append(int(name[1:-5]))
        return sorted(found)

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def manifest(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version is None:
            return {"version": None, "tables": {}, "marks": [], "streams": {}}
        return json.loads(self._read_text(f"_commits/v{version}.json"))

    def stream_mark(self, label: str, batch_id: int) -> str:
        """The mark of a micro-batch of the streaming query that runs this code.

        It holds the id that Spark keeps in the query's checkpoint.  A query started
        with a new checkpoint counts its batches from 0 again and has another id, so
        its batches are not taken for replays.
        """
        query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        return f"{label}/{query}:{batch_id}"

    def has_mark(self, mark: str) -> bool:
        """True when ``mark`` (``label:batch_id``) is already published."""
        label, batch = mark.rsplit(":", 1)
        done = self.manifest().get("streams", {}).get(label)
        return done is not None and int(batch) <= int(done)

    @classmethod
    def create(cls, spark: SparkSession, root: str, base_folder: str | None = None
               ) -> "SnapshotStore":
        """Open a store; a new store starts at version 0 = the raw extract folder."""
        store = cls(spark, root)
        if store.latest() is None:
            tables = {}
            if base_folder is not None:
                for name in TABLE_NAMES:
                    path = f"{base_folder.rstrip('/')}/{name}.parquet"
                    if store._fs.exists(store._path_cls(path)):
                        tables[name] = path
            store._publish(0, tables, [], {})
        return store

    def _publish(self, version: int, tables: Mapping[str, str], marks: list[str],
                 streams: Mapping[str, int]) -> None:
        body = json.dumps({"version": version, "tables": dict(tables), "marks": marks,
                           "streams": dict(streams)}, sort_keys=True)
        staging = f"_staging/v{version}-{uuid.uuid4().hex}.json"
        self._write_text(staging, body)
        self._fs.mkdirs(self._path("_commits"))
        target = self._path(f"_commits/v{version}.json")
        if not self._fs.rename(self._path(staging), target):
            raise StaleRead(f"version {version} was published concurrently")

    # -- reading and writing tables -------------------------------------------
    def read(self, name: str, version: int | None = None) -> DataFrame:
        tables = self.manifest(version)["tables"]
        if name not in tables:
            rows = self.spark.createDataFrame([], SCHEMAS[name])
        else:
            rows = self.spark.read.schema(SCHEMAS[name]).parquet(tables[name])
        if RECENT.get(name) not in tables:
            return rows
        recent, key = self.recent(name, version), SCHEMAS[name].fieldNames()[0]
        return rows.join(recent.select(key), key, "left_anti").unionByName(recent)

    def recent(self, name: str, version: int | None = None) -> DataFrame:
        """The rows that small runs have written beside the table."""
        path = self.manifest(version)["tables"].get(RECENT[name])
        if path is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def read_any(self, name: str, version: int | None = None) -> DataFrame | None:
        """Read a table that is not one of the twelve bank tables (schema from files)."""
        path = self.manifest(version)["tables"].get(name)
        return None if path is None else self.spark.read.parquet(path)

    def tables(self, version: int | None = None) -> BankTables:
        """The bank tables of one version (latest by default)."""
        manifest = self.manifest(version)
        frames = {name: self.read(name, manifest["version"]) for name in TABLE_NAMES}
        return BankTables.from_frames(self.spark, frames)

    def stage(self, frame: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write an intermediate result under the store and read it back.

        ``by`` names a text column with few values that later steps select rows by.

        Cuts the lineage in the shared folder: later steps (and retries after a
        lost executor) read the written files instead of recomputing them.
        """
        folder = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
        self._staged.append(folder)
        frame.write.mode("errorifexists").parquet(folder, partitionBy=by)
        return self.spark.read.schema(frame.schema).parquet(folder)

    def release_staged(self, earlier: int = 0) -> None:
        """Remove the staging folders this store object wrote, once consumed.

        Call it after the version that read them is published; DataFrames read
        from staged folders must not be used afterwards.  The first ``earlier``
        folders stay.  Only folders created
        by :meth:`stage` in this process are removed.
        """
        while len(self._staged) > earlier:
            self._fs.delete(self._path_cls(self._staged.pop()), True)

    def write_tables(self, frames: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write tables (concurrently) into unpublished folders; return name -> folder.

        Pass the result to :meth:`commit` as ``written`` to publish the folders
        as they are, after deriving reports from them.
        """
        run = uuid.uuid4().hex[:8]

        def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
            name, frame = item
            folder = f"{self.root}/data/{name}/w-{run}"
            frame.write.mode("errorifexists").parquet(folder)
            return name, folder

        with ThreadPoolExecutor(max_workers=max(1, min(self.WRITERS, len(frames)))) as pool:
            return dict(pool.map(write, frames.items()))

    def exists(self, folder: str) -> bool:
        return bool(self._fs.exists(self._path_cls(folder)))

    def read_folder(self, name: str, folder: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(folder)

    def run(self, job: Callable[[int], T]) -> T:
        """Run ``job(version)`` on the latest version, again if another job overtook it.

        What the job staged is removed after every attempt.
        """
        earlier = len(self._staged)
        for attempt in range(1, self.ATTEMPTS + 1):
            try:
                return job(self.latest())
            except StaleRead:
                if attempt == self.ATTEMPTS:
                    raise
            finally:
                self.release_staged(earlier)

    def commit(self, frames: Mapping[str, DataFrame], marks: list[str] | None = None,
               sort_by: Mapping[str, str] | None = None,
               written: Mapping[str, str] | None = None, since: int | None = None,
               reads: Iterable[str] = ()) -> int:
        """Write the given tables as one new version; return its number.

        ``since`` is the version the job read.  If one of the tables it writes, or
        of the tables named in ``reads``, has changed after that version, nothing is
        published and :class:`StaleRead` is raised; :meth:`run` then starts again.

        ``sort_by`` names a column per table to range-partition and sort the
        files by, which keeps Parquet min/max statistics tight for point lookups.
        ``written`` adds tables already written by :meth:`write_tables`.
        """
        base = self.manifest()
        version = (base["version"] or 0) + 1
        tables = dict(base["tables"])
        run = uuid.uuid4().hex[:8]
        planned = {name: f"{self.root}/data/{name}/v{version}-{run}" for name in frames}

        def write(item: tuple[str, DataFrame]) -> None:
            name, frame = item
            out = frame
            if sort_by and name in sort_by:
                key = sort_by[name]
                out = frame.repartitionByRange(key).sortWithinPartitions(key)
            out.write.mode("errorifexists").parquet(planned[name])

        try:
            # Independent tables are written as concurrent Spark jobs, so a
            # multi-table version fills the cluster instead of queueing job by job.
            with ThreadPoolExecutor(max_workers=max(1, min(self.WRITERS, len(frames)))) as pool:
                list(pool.map(write, frames.items()))
            base = self.manifest()
            version, tables = (base["version"] or 0) + 1, dict(base["tables"])
            if since is not None:
                old = self.manifest(since)["tables"]
                used = {*planned, *(written or {}), *reads}
                used |= {x for pair in RECENT.items() if used & {*pair} for x in pair}
                changed = {n for n in used if old.get(n) != tables.get(n)}
                if changed:
                    raise StaleRead(f"changed after version {since}: {sorted(changed)}")
            for name in {*planned, *(written or {})} & {*RECENT}:
                tables.pop(RECENT[name], None)
            tables.update(planned)
            tables.update(dict(written or {}))
            streams = dict(base.get("streams", {}))
            for mark in marks or []:
                label, batch = mark.rsplit(":", 1)
                streams[label] = max(int(batch), int(streams.get(label, -1)))
            self._publish(version, tables, list(marks or []), streams)
        except BaseException:
            # Nothing was published: remove the folders written for this version.
            for folder in [*planned.values(), *(written or {}).values()]:
                self._fs.delete(self._path_cls(folder), True)
            raise
        return version
