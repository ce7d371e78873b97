"""The warehouse: the seven tables stored as Parquet catalog tables.

A :class:`Warehouse` owns one folder (on a cluster: shared storage) and one
catalog database.  Each table is registered as an external Parquet table with
the layout of its :class:`~tunestar.tables.TableSpec`:

* ``ByKey``: ``CLUSTERED BY (key) [SORTED BY (sort)] INTO n BUCKETS``.  Two
  tables bucketed on the same key with the same count join without an
  Exchange.  Rows are rebalanced by the key before writing, so each task writes
  few bucket files, and adaptive execution splits a bucket made huge by a
  popular key over several tasks.
* ``Replicated``: few files, sorted by the sort column; joins copy the table to
  every task when its size is proven small.
* ``Even``: round-robin spread over ``parts`` tasks.

Every append goes through :meth:`Warehouse.append`: select the table's columns
by position, materialise the rows once in the shared checkpoint folder, run
the NOT NULL and length rules as one aggregate (a violation fails the write and
nothing is written), then insert.  Appends never replace or merge, as
``INSERT INTO`` does.

Nothing stored is deleted but for what :meth:`Warehouse.empty_folder` is asked
to erase.  :meth:`reset` registers every table at a new,
empty folder and leaves earlier folders untouched; a manifest (itself a small
Parquet table under the warehouse folder) records which folder each table
uses, so :meth:`open` can re-attach a warehouse in a new session.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.checks import enforce
from tunestar.operators.keys import number_stored
from tunestar.session import read_stored, reliable_checkpoint
from tunestar.tables import ALL_TABLES, BY_NAME, ByKey, Even, Replicated, TableSpec


# A part of an evenly spread table has about so many rows, where the tasks that store it read enough.
ROWS_PER_PART = 1_000_000
MANIFEST_SCHEMA = "table_name string, folder string, registered_at timestamp_ntz"


def _stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    """Catalog tables of the seven specs under ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        specs=ALL_TABLES,
        buckets: int | None = None,
    ):
        """``buckets`` overrides the bucket count of every bucketed table (one count
        for all, so bucketed tables stay joinable without a shuffle); size it so a
        bucket file stays around a few hundred MB at the data's scale."""
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or "tunestar_" + re.sub(r"[^0-9a-z]", "_", uuid.uuid4().hex[:12])
        self.buckets = buckets
        self.specs = {s.name: self._sized(s) for s in specs}
        self.made: set[str] = set()  # folders this object has created
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/_db'")

    # -- naming -----------------------------------------------------------------

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _sized(self, spec: TableSpec) -> TableSpec:
        if self.buckets and isinstance(spec.layout, ByKey):
            return spec.with_layout(ByKey(spec.layout.column, self.buckets))
        return spec

    def spec(self, name: str) -> TableSpec:
        return self.specs.get(name) or self._sized(BY_NAME[name])

    @property
    def manifest_path(self) -> str:
        return f"{self.location}/_manifest"

    # -- lifecycle --------------------------------------------------------------

    def _register(self, spec: TableSpec, folder: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(spec.name)}")
        layout = ""
        if isinstance(spec.layout, ByKey):
            sort = f" SORTED BY (`{spec.sort_key}`)" if spec.sort_key else ""
            layout = f" CLUSTERED BY (`{spec.layout.column}`){sort} INTO {spec.layout.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(spec.name)} ({spec.ddl}) USING parquet{layout} LOCATION '{folder}'"
        )

    def create(self, spec: TableSpec) -> None:
        """Register ``spec`` at a new empty folder unless the table is already registered."""
        self.create_all([spec])

    def create_all(self, specs: list[TableSpec]) -> None:
        """Register each missing table at a new empty folder; one manifest write for all."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entries = []
        for spec in specs:
            if self.exists(spec.name):
                continue
            folder = self._new_folder(spec.name)
            self._register(spec, folder)
            entries.append((spec.name, folder, now))
        if entries:
            self._record(entries)

    def _new_folder(self, name: str) -> str:
        folder = f"{self.location}/{name}/{_stamp()}"
        self.made.add(folder)
        return folder

    def _record(self, entries: list[tuple]) -> None:
        """Note in the manifest which folder each table uses from now on."""
        self.spark.createDataFrame(
            entries, MANIFEST_SCHEMA
        ).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def drop(self, spec: TableSpec) -> None:
        """Unregister ``spec``; its files stay where they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(spec.name)}")

    def reset(self, names: list[str] | None = None) -> None:
        """Drop, then create, each table: leaves empty tables (old folders untouched)."""
        names = names or list(self.specs)
        for n in names:
            self.drop(self.spec(n))
        self.create_all([self.spec(n) for n in names])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, database: str | None = None, buckets: int | None = None
    ) -> "Warehouse":
        """Re-attach the tables a manifest under ``location`` names (latest folder per table).

        These are all tables the warehouse has had: the seven main ones, and the
        ledgers and quarantine tables that restarts and incremental loads read.
        """
        wh = cls(spark, location, database, buckets=buckets)
        manifest = read_stored(spark, wh.manifest_path, MANIFEST_SCHEMA)
        if manifest is None:
            return wh
        latest = manifest.groupBy("table_name").agg(F.max_by("folder", "registered_at").alias("folder"))
        for row in latest.collect():
            if row["table_name"] in wh.specs or row["table_name"] in BY_NAME:
                wh._register(wh.spec(row["table_name"]), row["folder"])
        return wh

    # -- reads ------------------------------------------------------------------

    def scan(self, name: str) -> DataFrame:
        """Read table ``name``; the file listing is refreshed, as another session
        (a streaming micro-batch, say) may have appended to it."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(self.table(name))

    def row_count(self, name: str) -> int:
        return self.scan(name).count()

    def counts(self, names: list[str] | None = None) -> DataFrame:
        """(table_name, row_count) for each table, as one union of count aggregates."""
        names = names or list(self.specs)
        parts = [
            self.scan(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes -----------------------------------------------------------------

    def positional(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """``df``'s columns matched to ``spec`` by position and cast to its types."""
        if len(df.columns) != len(spec.columns):
            raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
        return df.select(*[F.col(f"`{src}`").cast(c.dtype).alias(c.name) for src, c in zip(df.columns, spec.columns)])

    def laid_out(self, df: DataFrame, spec: TableSpec, in_place: bool = False) -> DataFrame:
        """Rows arranged for the table's layout before the insert; with ``in_place`` they come from its own bucket files."""
        layout = spec.layout
        if isinstance(layout, ByKey) and in_place:
            return df  # the bucketed writer sorts each file
        if isinstance(layout, ByKey):
            # Hash by the bucket key; adaptive execution splits a partition made
            # huge by one popular key.  The bucketed writer sorts each file.
            return df.hint("rebalance", layout.column)
        if isinstance(layout, Replicated):
            # A shuffle into few partitions keeps the upstream stages parallel
            # (coalescing would pull them into as few tasks); with a sort
            # column and a file count the ranges make the files globally ordered.
            if layout.files is None:
                out = df.hint("rebalance")
            elif spec.sort_key:
                out = df.repartitionByRange(layout.files, F.asc_nulls_last(spec.sort_key))
            else:
                out = df.repartition(layout.files)
        elif isinstance(layout, Even):
            # Any row may lie in any part, so none has to move.
            out = df.repartition(layout.parts) if layout.parts else df.coalesce(df.count() // ROWS_PER_PART + 1)
        else:
            out = df
        if spec.sort_key:
            out = out.sortWithinPartitions(F.asc_nulls_last(spec.sort_key))
        return out

    def next_id(self, spec: TableSpec) -> int:
        """The stored maximum of the key plus one (0 for an empty table)."""
        top = self.scan(spec.name).agg(F.max(spec.key)).first()[0]
        return 0 if top is None else int(top) + 1

    def append(
        self,
        name: str,
        df: DataFrame,
        check: bool = True,
        materialize: bool = True,
        identity: str | None = None,
    ) -> None:
        """Check, lay out and append ``df`` to table ``name``.

        With ``identity``, ``df`` lacks that (first) column and it is filled by
        numbering the rows from the stored maximum plus one.
        """
        spec = self.spec(name)
        created = not self.exists(name)
        if created:
            self.create(spec)
        target_cols = [c for c in spec.columns if c.name != identity]
        body_spec = TableSpec(spec.name, tuple(target_cols), None, spec.layout, spec.sort_key)
        rows = self.positional(df, body_spec)
        if materialize or identity:
            rows = reliable_checkpoint(rows)
        if check:
            enforce(rows, body_spec)
        if identity:
            rows = number_stored(rows, identity, 0 if created else self.next_id(spec))
        self.laid_out(rows.select(*spec.names), spec).write.insertInto(self.table(name))

    def renew(self, name: str) -> str:
        """Register table ``name`` at a new empty folder; returns the folder.

        A write that was interrupted leaves its files in the previous folder,
        which is no longer read.
        """
        spec = self.spec(name)
        self.drop(spec)
        self.create(spec)
        return self.folder(name)

    def folder(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def attach(self, name: str, folder: str) -> None:
        """Register table ``name`` at an existing ``folder``, also for later sessions."""
        self._record([(name, folder, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))])
        self._register(self.spec(name), folder)

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the whole content of the unbucketed table ``name``, then point the table to it."""
        spec = self.spec(name)
        folder = self._new_folder(name)
        self.laid_out(self.positional(df, spec), spec).write.parquet(folder)
        self.attach(name, folder)

    def append_missing(self, name: str, df: DataFrame) -> int:
        """Append those rows of ``df`` that table ``name`` doesn't hold yet; returns how many.

        Rows are compared whole, NULLs are equal, and ``df`` must not repeat any.
        """
        spec = self.spec(name)
        rows, stored = self.positional(df, spec).alias("r"), self.scan(name).alias("s")
        same = reduce(and_, (F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in spec.names))
        missing = reliable_checkpoint(rows.join(stored, same, "left_anti"))
        count = missing.count()
        if count:
            self.append(name, missing, materialize=False)
        return count

    def files(self, name: str) -> int:
        """Stored files with rows of table ``name``."""
        return self.scan(name).select("_metadata.file_path").distinct().count()

    def rewrite(self, name: str, rows: DataFrame, only_if_fewer_files: bool = False, in_place: bool = False) -> str | None:
        """Store ``rows`` as the whole content of table ``name``, laid out as before; returns the folder it leaves.

        ``rows`` may come from the table itself.  They are written to a new
        folder first, and the table points there only once all are in.  With
        ``only_if_fewer_files`` the table stays as it is, and None is returned,
        if it wouldn't have fewer files.  With ``in_place``, rows of a bucketed
        table are stored by the tasks that read them, without a shuffle: use it
        for rows filtered from the table itself, whose files hold one bucket each.
        """
        spec, left = self.spec(name), self.folder(name)
        draft = TableSpec(f"{name}_draft", spec.columns, spec.key, spec.layout, spec.sort_key)
        folder = self._new_folder(name)
        self._register(draft, folder)
        self.laid_out(rows.select(*spec.names), spec, in_place).write.insertInto(self.table(draft.name))
        worse = only_if_fewer_files and self.files(draft.name) >= self.files(name)
        self.drop(draft)
        if worse:
            return None
        self.attach(name, folder)
        return left

    def empty_folder(self, folder: str) -> bool:
        """Remove the files in a table folder that this object has created and no longer uses; False for any other folder."""
        mine = next((f for f in self.made if folder.rstrip("/").endswith(f.split("://")[-1])), None)
        if mine is None:
            return False
        self.spark.createDataFrame([], "emptied boolean").write.mode("overwrite").parquet(mine)
        return True
