"""Warehouse layout on shared storage.

A warehouse is a folder of Parquet tables. Every run that resets the warehouse
gets a fresh folder, so nothing written by an earlier run is ever deleted.
Inside a run a table is replaced with ``overwrite``.

Ingest jobs never rewrite a base table. They append *batches*: each batch of a
table goes to its own partition ``batch_id=<id>`` of ``<table>__batches`` and is
written with dynamic partition overwrite, so a retried batch replaces its own
files and nothing else. A batch becomes visible only after a commit row for it
is added to the ``_commits`` table; readers union the base table with the
committed batches. A batch that failed halfway is therefore invisible, and a
replay of the same batch id changes nothing.

A warehouse can sit on top of a ``base`` warehouse: tables it has not written
itself are read from the base. Ingest runs use this to work on a shared,
already-loaded state without touching it.

Every table written is recorded, with its schema, in a small ``_manifest``
table, so empty tables read back with their columns and a warehouse can be
reopened from its folder by a later session (for example a restarted stream).
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.session import shared_dir

COMMITS = "_commits"
MANIFEST = "_manifest"


def gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of equal ``columns`` together in few tasks, in their order; adaptive execution splits large groups."""
    return df.hint("rebalance", *(F.col(c) for c in columns)).sortWithinPartitions(*columns)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: "Warehouse | None" = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._own: set[str] = set()
        self._batched: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        self._unrecorded: list[tuple[str, str, str]] = []
        self._commits: list[tuple[str, str]] | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, base: "Warehouse | None" = None) -> "Warehouse":
        """Reopen a warehouse written earlier, from its manifest."""
        wh = cls(spark, root, base)
        try:
            entries = spark.read.parquet(wh.path(MANIFEST)).collect()
        except AnalysisException:
            entries = []
        for entry in entries:
            (wh._own if entry["kind"] == "base" else wh._batched).add(entry["table_name"])
            wh._schemas[wh._schema_key(entry["table_name"], entry["kind"])] = StructType.fromJson(
                json.loads(entry["schema"]))
        if entries:
            wh._own.add(MANIFEST)
        try:
            spark.read.parquet(wh.path(COMMITS)).limit(1).collect()
            wh._own.add(COMMITS)
        except AnalysisException:
            pass
        return wh

    @staticmethod
    def _schema_key(table: str, kind: str) -> str:
        return table if kind == "base" else f"{table}__batches"

    def _record(self, table: str, kind: str, schema: StructType) -> None:
        known = self._own if kind == "base" else self._batched
        key = self._schema_key(table, kind)
        if table in known and self._schemas.get(key) == schema:
            return
        self._schemas[key] = schema
        self._unrecorded.append((table, kind, schema.json()))

    def flush_manifest(self) -> None:
        """Write buffered manifest entries: at every commit, and at the end of a run."""
        if not self._unrecorded:
            return
        rows, self._unrecorded = self._unrecorded, []
        (self.spark.createDataFrame(rows, "table_name string, kind string, schema string")
         .write.mode("append").parquet(self.path(MANIFEST)))

    def _read(self, path: str, key: str) -> DataFrame:
        schema = self._schemas.get(key)
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(path)
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)

    @classmethod
    def fresh(cls, spark: SparkSession, parent: str | None = None,
              base: "Warehouse | None" = None) -> "Warehouse":
        """A new, empty warehouse namespace (the reset of a rerun)."""
        folder = parent or f"{shared_dir(spark)}/salesmart"
        return cls(spark, f"{folder}/warehouse-{uuid.uuid4().hex}", base=base)

    def overlay(self) -> "Warehouse":
        """A new warehouse that reads this one's tables and writes its own."""
        return Warehouse.fresh(self.spark, parent=self.root.rsplit("/", 1)[0], base=self)

    # base tables -------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def save(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table, replacing this run's earlier version.

        A task writes one file for each partition that it has rows of, so with many
        partitions ``df`` should have the rows of each together (``gathered``).
        """
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            # A full replace, not a per-partition one.
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        writer.parquet(self.path(table))
        self._record(table, "base", df.schema)
        self._own.add(table)
        return self.read_base(table)

    def has(self, table: str) -> bool:
        return table in self._own or (self.base is not None and self.base.has(table))

    def read_base(self, table: str) -> DataFrame:
        if table in self._own:
            return self._read(self.path(table), table)
        if self.base is not None:
            return self.base.read_base(table)
        raise KeyError(f"table {table!r} has not been written")

    # batches -----------------------------------------------------------
    def save_batch(self, df: DataFrame, table: str, batch_id: str) -> None:
        """Write one batch of rows for ``table``; invisible until committed."""
        tagged = df.withColumn("batch_id", F.lit(batch_id))
        (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path(f"{table}__batches")))
        self._record(table, "batch", tagged.schema)
        self._batched.add(table)

    def commit(self, job: str, batch_id: str) -> None:
        self.flush_manifest()
        commits = self._commit_rows()
        rows = self.spark.createDataFrame([(job, batch_id)], "job string, batch_id string")
        rows.write.mode("append").parquet(self.path(COMMITS))
        self._own.add(COMMITS)
        commits.append((job, batch_id))

    def _commit_rows(self) -> list[tuple[str, str]]:
        """This warehouse's commit rows, read once and then kept current (one writer per warehouse)."""
        if self._commits is None:
            self._commits = []
            if COMMITS in self._own:
                self._commits = [(r["job"], r["batch_id"]) for r in
                                 self.spark.read.parquet(self.path(COMMITS)).collect()]
        return self._commits

    def committed(self, job: str | None = None) -> list[str]:
        """Committed batch ids, here and in the base."""
        ids: list[str] = []
        if self.base is not None:
            ids.extend(self.base.committed(job))
        ids.extend(b for j, b in self._commit_rows() if job is None or j == job)
        return sorted(set(ids))

    def batch_frames(self, table: str, ids: list[str]) -> list[DataFrame]:
        """Rows of the given batches of ``table``, here and in the base, one frame per folder."""
        frames = []
        if self.base is not None:
            frames.extend(self.base.batch_frames(table, ids))
        if table in self._batched and ids:
            batches = self._read(self.path(f"{table}__batches"), f"{table}__batches")
            frames.append(batches.where(F.col("batch_id").isin(ids)).drop("batch_id"))
        return frames

    def read(self, table: str) -> DataFrame:
        """The table as readers see it: base rows plus committed batches."""
        df = self.read_base(table) if self.has(table) else None
        frames = self.batch_frames(table, self.committed())
        for frame in frames:
            df = frame if df is None else df.unionByName(frame)
        if df is None:
            raise KeyError(f"table {table!r} has no rows in this warehouse")
        return df

    def read_batches(self, table: str, ids: list[str]) -> DataFrame | None:
        """Rows of the given committed batches of ``table``, or None if there are none."""
        frames = self.batch_frames(table, ids)
        if not frames:
            return None
        df = frames[0]
        for frame in frames[1:]:
            df = df.unionByName(frame)
        return df

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """Rows of one batch, committed or not (used to finish a batch)."""
        batches = self._read(self.path(f"{table}__batches"), f"{table}__batches")
        return batches.where(F.col("batch_id") == batch_id).drop("batch_id")

    # publishing --------------------------------------------------------
    def _sources(self, table: str, ids: list[str]) -> list[tuple[str, list[str] | None]]:
        """(folder, batch ids or None for a base table) pairs that make up ``table``."""
        found = [] if self.base is None else self.base._sources(table, ids)
        if table in self._own:
            found = [(self.path(table), None)]
        if table in self._batched and ids:
            found.append((self.path(f"{table}__batches"), ids))
        return found

    def publish_catalog(self, database: str, tables: dict[str, str]) -> list[str]:
        """Register tables of this warehouse in the session catalog as ``database.name``.

        ``tables`` maps catalog names to warehouse tables. Each entry is a view
        over the table's folders (base rows plus committed batches), so
        dropping it never deletes data and readers see exactly what
        ``read`` returns. All views are planned before the first is replaced,
        and views of earlier runs that are no longer wanted go last.
        """
        ids = self.committed()
        views = {}
        for name, table in tables.items():
            columns = ", ".join(f"`{c}`" for c in self.read(table).columns)
            parts = []
            for folder, batch_ids in self._sources(table, ids):
                select = f"SELECT {columns} FROM parquet.`{folder}`"
                if batch_ids is not None:
                    quoted = ", ".join(f"'{i}'" for i in batch_ids)
                    select += f" WHERE batch_id IN ({quoted})"
                try:
                    self.spark.sql(select)
                except AnalysisException:
                    if batch_ids is None:
                        raise
                    continue  # No batch has written a row yet, so the folder has no file to take a schema from.
                parts.append(select)
            views[name] = " UNION ALL ".join(parts)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, query in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
        session_views = {row["viewName"] for row in self.spark.sql(f"SHOW VIEWS IN {database}").collect() if not row["isTemporary"]}
        for name in session_views - set(views):
            self.spark.sql(f"DROP VIEW {database}.{name}")
        return [f"{database}.{name}" for name in views]

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` and register it as a session view called ``name``."""
        stored = self.save(df, f"marts/{name}")
        stored.createOrReplaceTempView(name)
        return stored
