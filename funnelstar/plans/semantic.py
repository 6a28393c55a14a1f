"""Published report tables and lineage lookups, made from one version of the stored star.

Consumers read these tables instead of the fact. All of them come from the same commit
of the gold layer, so they agree with one another also while the star is being rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelstar.operators import reports
from funnelstar.operators.conform import KEY
from funnelstar.plans.jobs import GOLD, stars_from_fact
from funnelstar.plans.store import TableStore, stored
from funnelstar.session import shuffle_partitions
from funnelstar.spec import UNKNOWN_MEMBER

SEMANTIC, LINEAGE = "semantic", "lineage"
FACT = "fact_subscriber_checkpoint"
#: Folders of the lineage table. A lookup reads one of them.
LOOKUP_FOLDERS = 64


class StoredStar:
    """The tables of the gold layer as they stood at its newest fact."""

    def __init__(self, store: TableStore):
        self.store = store
        commits = store.commits(GOLD)
        pinned = max((c.version for c in commits if FACT in c.tables.split(",")), default=None)
        if pinned is None:
            raise RuntimeError("no published star; run the gold refresh first")
        self.commits = [c for c in commits if c.version <= pinned]

    def table(self, name: str) -> DataFrame:
        version = max(c.version for c in self.commits if name in c.tables.split(","))
        return self.store.read_version(GOLD, name, version)

    def lineage(self) -> DataFrame:
        """Fact rows per business key, checkpoint, reason and status; orphans stand under the unknown member."""
        counted = self.table(FACT).groupBy("subscriber_sk", "checkpoint_key", "reason_key", "event_status").agg(
            F.count(F.lit(1)).alias("copies"))
        keys = self.table("dim_subscriber").select("subscriber_sk", KEY)
        return (counted.join(keys, "subscriber_sk").groupBy(KEY, "checkpoint_key", "reason_key", "event_status")
                .agg(F.sum("copies").alias("copies")))


def publish_reports(store: TableStore) -> DataFrame:
    """Write the nine business reports from the stored star; one row per report with its number of rows."""
    star = StoredStar(store)
    checkpoints, reasons = star.table("dim_checkpoint"), star.table("dim_reason")
    stars = stored(stars_from_fact(star.table(FACT)), "star-counts")
    reconciliation = stored(reports.funnel_reconciliation(reports.checkpoint_summary(stars, checkpoints)), "reconciliation")
    tables = {
        "funnel_by_stage": reports.funnel_by_stage(stars, checkpoints),
        "loss_by_reason": reports.loss_by_reason(stars, checkpoints, reasons),
        "loss_by_owner_type": reports.loss_by_owner_type(stars, reasons),
        "loss_without_reason": reports.loss_without_reason(stars, checkpoints),
        "subscriber_lineage": reports.subscriber_lineage(star.lineage(), checkpoints, reasons),
        "funnel_reconciliation": reconciliation,
        "executive_summary": reports.executive_summary(reconciliation),
        "compliance_loss": reports.compliance_loss(stars, checkpoints, reasons),
        "brand_ops_loss": reports.brand_ops_loss(stars, checkpoints, reasons),
    }
    version = store.publish(SEMANTIC, tables)
    counts = [(name, store.read_version(SEMANTIC, name, version).count()) for name in tables]
    return store.spark.createDataFrame(counts, "view_name string, row_count long")


def folder_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(LOOKUP_FOLDERS)).cast("int")


def publish_lineage(store: TableStore) -> DataFrame:
    """Store every provider's lineage for lookups by key; one row per key with its number of lineage rows.

    The rows lie in folders by a hash of their key and are sorted by key there. The
    orphans, which all share one key, are spread over many files of their folder.
    """
    star = StoredStar(store)
    rows = reports.lineage_rows(star.lineage(), star.table("dim_checkpoint"), star.table("dim_reason"))
    parts = shuffle_partitions(store.spark)
    spread = F.when(F.col(KEY) == UNKNOWN_MEMBER, F.pmod(F.col("_copy"), F.lit(parts))).otherwise(0)
    placed = (rows.withColumn("folder", folder_of(F.col(KEY))).repartition(parts, "folder", spread)
              .sortWithinPartitions("folder", KEY, "step_sequence").select(*reports.LINEAGE_COLUMNS, "folder"))
    store.publish(LINEAGE, {"subscriber_lineage": placed}, partition_by="folder")
    return store.read(LINEAGE, "subscriber_lineage").groupBy(KEY).agg(F.count(F.lit(1)).alias("lineage_rows"))


def stored_lineage_lookup(store: TableStore, key: str) -> DataFrame:
    """The stored lineage of one key typed by a user, in step order. Reads the one folder that can hold it."""
    table = store.read(LINEAGE, "subscriber_lineage")
    if table is None:
        raise RuntimeError("no published lineage; publish it first")
    wanted = F.lit(key.strip())
    folder = store.spark.range(1).select(folder_of(wanted).alias("folder")).first().folder
    return (table.where((F.col("folder") == folder) & (F.col(KEY) == wanted))
            .orderBy(F.col("step_sequence").asc_nulls_last()).select(*reports.LINEAGE_COLUMNS))
