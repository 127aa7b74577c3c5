"""A folder of published tables with all-or-nothing publishing.

Layout under the store root::

    tables/<table>.json        declared columns, written once (create_tables)
    runs/<run_id>/<table>/     Parquet files staged by one load run
    runs/<run_id>/_audits/...  that run's audit results
    state/v<version>.json      a published state: the list of live runs

A run writes its six tables into its own folder, where no reader looks. It
becomes visible only when a new state file naming it is added; readers open the
newest state file. So readers see all six tables of a run or none of them, a
failed or stopped run leaves nothing visible, and a rerun never doubles rows.
Appending adds the run to the list, a full refresh lists only the new run, and
truncating lists none. The state file is written to a temporary name and then
renamed; this assumes a single writer per store.

Files go through Hadoop's FileSystem API, so the root may be any file system
URI the cluster can reach.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowsieve.schemas import PUBLISHED_TABLES, TABLES_BY_NAME


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jpath(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def local_part(spark: SparkSession, path: str) -> str:
    """A folder's path without file system and host, as it stands inside the paths of its files."""
    return _jpath(spark, path).toUri().getPath()


def first_line(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class PublishedState:
    version: int
    runs: tuple[str, ...]


class TableStore:
    """Published tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------
    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def staged_path(self, run_id: str, table: str) -> str:
        return f"{self.run_dir(run_id)}/{table}"

    # -- table definitions ---------------------------------------------------
    def create_tables(self) -> list[str]:
        """Write the definition of each table that has none yet; return the names
        created. Existing definitions and rows are left as they are."""
        created = []
        for t in PUBLISHED_TABLES:
            path = f"{self.root}/tables/{t.name}.json"
            if not _exists(self.spark, path):
                _write_text(self.spark, path, t.schema.json())
                created.append(t.name)
        return created

    def table_schema(self, table: str) -> T.StructType:
        path = f"{self.root}/tables/{table}.json"
        if _exists(self.spark, path):
            return T.StructType.fromJson(json.loads(_read_text(self.spark, path)))
        return TABLES_BY_NAME[table].schema

    # -- published state -----------------------------------------------------
    def state(self) -> PublishedState:
        """The newest published state; version 0 with no runs if none exists."""
        versions = []
        for name in _list_names(self.spark, f"{self.root}/state"):
            if name.startswith("v") and name.endswith(".json"):
                try:
                    versions.append(int(name[1:-5]))
                except ValueError:
                    continue
        if not versions:
            return PublishedState(0, ())
        latest = max(versions)
        body = json.loads(_read_text(self.spark, self._state_path(latest)))
        return PublishedState(latest, tuple(body["runs"]))

    def _state_path(self, version: int) -> str:
        return f"{self.root}/state/v{version:012d}.json"

    def publish(self, runs: tuple[str, ...], expected_version: int) -> PublishedState:
        """Make ``runs`` the published state. Fails if another state was published
        since ``expected_version`` was read."""
        current = self.state()
        if current.version != expected_version:
            raise RuntimeError(
                f"store {self.root} changed during the run (state {current.version}, expected {expected_version})"
            )
        version = current.version + 1
        body = json.dumps({"version": version, "runs": list(runs), "published_at": datetime.now(timezone.utc).isoformat()})
        tmp = f"{self.root}/state/_tmp-{uuid.uuid4().hex}"
        _write_text(self.spark, tmp, body)
        fs, src = _fs(self.spark, tmp)
        dst = _jpath(self.spark, self._state_path(version))
        if fs.exists(dst) or not fs.rename(src, dst):
            raise RuntimeError(f"could not publish state {version} in {self.root}")
        return PublishedState(version, tuple(runs))

    def truncate(self) -> PublishedState:
        """Publish an empty state: all six tables empty at once, definitions kept."""
        return self.publish((), self.state().version)

    # -- notes kept with a run ---------------------------------------------------
    def write_note(self, run_id: str, name: str, body: dict) -> None:
        _write_text(self.spark, f"{self.run_dir(run_id)}/_{name}.json", json.dumps(body))

    def read_note(self, run_id: str, name: str) -> dict | None:
        path = f"{self.run_dir(run_id)}/_{name}.json"
        return json.loads(_read_text(self.spark, path)) if _exists(self.spark, path) else None

    # -- reading ---------------------------------------------------------------
    def read_run_table(self, run_id: str, table: str) -> DataFrame:
        return self.spark.read.schema(self.table_schema(table)).parquet(self.staged_path(run_id, table))

    def read_table(self, table: str, state: PublishedState | None = None) -> DataFrame:
        """A published table: the union of its parts in the live runs."""
        state = state or self.state()
        schema = self.table_schema(table)
        if not state.runs:
            return self.spark.createDataFrame([], schema)
        paths = [self.staged_path(r, table) for r in state.runs]
        return self.spark.read.schema(schema).parquet(*paths)

    def read_all(self, state: PublishedState | None = None) -> dict[str, DataFrame]:
        state = state or self.state()
        return {t.name: self.read_table(t.name, state) for t in PUBLISHED_TABLES}


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
