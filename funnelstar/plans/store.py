"""A folder of Parquet tables whose writes become visible only when committed.

Every write lands in a new folder of its own (``<root>/<layer>/<table>/<version>``)
and a one-row commit record is appended to ``<root>/_commits`` afterwards.
Readers see committed versions only, so a stopped job leaves nothing visible,
a rerun never doubles rows, and a replaced table is swapped as a whole. Old
versions are kept: nothing is ever deleted.

Two kinds of layer:

* *replaced* layers (silver, gold, ...) publish a complete set of tables per
  version; readers take the newest committed version.
* *appended* layers (bronze) add one batch per commit under a caller-chosen
  batch key; a batch key already committed is never written again, so a
  replayed batch is a no-op. Readers take the union of committed batches.
  A table of an appended layer can also be *rewritten* as a whole (for
  example to erase a field): the rewrite commit names the versions it
  supersedes, which readers then skip, so a batch committed while the
  rewrite ran stays visible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.session import checkpoint_dir

COMMIT_SCHEMA = ("layer string, batch_key string, version string, tables string, committed_at timestamp_ntz, "
                 "replaces string")
#: Tables of one commit that are written side by side.
TABLES_AT_ONCE = 4
#: Two appends to one folder at the same time would clear each other's unfinished files.
_committing = Lock()


def new_version() -> str:
    """A unique version name that sorts in creation order."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    Its lineage ends there, and the planner knows its real size in later joins.
    """
    path = f"{checkpoint_dir(table.sparkSession).rstrip('/')}/{name}-{new_version()}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def side_by_side(spark: SparkSession, job, items) -> list:
    """``job(item)`` for each item, a few at a time; the results in order."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TableStore":
        """A new empty store inside the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_dir(spark).rstrip('/')}/funnelstar-store-{new_version()}")

    # Commit log -------------------------------------------------------------------------------
    def commits(self, layer: str) -> list:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return []
        return sorted(log.where(F.col("layer") == layer).collect(), key=lambda commit: commit.version)

    def _commit(self, layer: str, batch_key: str, version: str, tables: list[str],
                replaces: list[str] | None = None) -> None:
        row = [(layer, batch_key, version, ",".join(tables), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                ",".join(replaces) if replaces is not None else None)]
        with _committing:
            (self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_commits"))

    def _write(self, layer: str, version: str, tables: dict[str, DataFrame], partition_by: str | None = None) -> None:
        """Write tables a few at a time, so that small ones do not leave the cluster waiting."""
        def write(name: str) -> None:
            folders = partition_by if partition_by in tables[name].columns else None
            tables[name].write.parquet(f"{self.root}/{layer}/{name}/{version}", partitionBy=folders)

        side_by_side(self.spark, write, tables)

    # Replaced layers --------------------------------------------------------------------------
    def publish(self, layer: str, tables: dict[str, DataFrame], partition_by: str | None = None) -> str:
        """Write a complete new version of the layer's tables, then make them visible together.

        Tables with the column ``partition_by`` get one folder per value of it.
        """
        version = new_version()
        self._write(layer, version, tables, partition_by)
        self._commit(layer, version, version, list(tables))
        return version

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The table in the newest committed version of the layer that holds it, else None."""
        for c in reversed(self.commits(layer)):
            if name in c.tables.split(","):
                return self.read_version(layer, name, c.version)
        return None

    def read_version(self, layer: str, name: str, version: str) -> DataFrame:
        """The table as one committed version of the layer holds it."""
        return self.spark.read.parquet(f"{self.root}/{layer}/{name}/{version}")

    # Appended layers --------------------------------------------------------------------------
    def append(self, layer: str, batch_key: str, tables: dict[str, DataFrame]) -> bool:
        """Add one batch of rows to each table; False (and nothing written) if the batch is already committed."""
        if any(c.batch_key == batch_key for c in self.commits(layer)):
            return False
        version = new_version()
        self._write(layer, version, tables)
        self._commit(layer, batch_key, version, list(tables))
        return True

    def visible_versions(self, layer: str, name: str, commits: list | None = None) -> list[str]:
        """Committed versions holding rows of an appended table, minus those a rewrite superseded.

        A caller that asks for many tables can read the layer's ``commits`` once and pass them.
        """
        holding = [c for c in (self.commits(layer) if commits is None else commits) if name in c.tables.split(",")]
        superseded = {v for c in holding if c.replaces for v in c.replaces.split(",")}
        return [c.version for c in holding if c.version not in superseded]

    def read_appended(self, layer: str, name: str) -> DataFrame | None:
        """All committed batches of an appended table."""
        return self.read_parts(layer, name, self.visible_versions(layer, name))

    def read_parts(self, layer: str, name: str, parts: list[str]) -> DataFrame | None:
        """The named versions of a table, or folders inside them, as one table; None if there are none."""
        return self.spark.read.parquet(*[f"{self.root}/{layer}/{name}/{part}" for part in parts]) if parts else None

    def rewrite(self, layer: str, name: str, change) -> DataFrame:
        """Replace an appended table by ``change(current table)``, written as one new version.

        The versions read are fixed before the change runs and recorded in
        the commit, so only they are superseded. Returns the table as readers
        now see it.
        """
        versions = self.visible_versions(layer, name)
        if not versions:
            raise RuntimeError(f"no committed rows of {layer}/{name} to rewrite")
        current = self.spark.read.parquet(*[f"{self.root}/{layer}/{name}/{v}" for v in versions])
        self.replace(layer, {name: change(current)}, versions)
        return self.read_appended(layer, name)

    def replace(self, layer: str, tables: dict[str, DataFrame], versions: list[str]) -> None:
        """Swap in new contents of several appended tables together, in place of the named versions of them."""
        version = new_version()
        self._write(layer, version, tables)
        self._commit(layer, f"rewrite-{version}", version, list(tables), replaces=versions)
