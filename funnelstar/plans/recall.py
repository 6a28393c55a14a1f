"""Recall of wrongly delivered files from every stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.operators.funnel import expand
from funnelstar.plans import jobs
from funnelstar.plans.store import TableStore, stored
from funnelstar.sources import bronze
from funnelstar.sources.feeds import FEEDS, FeedSet

RECALLED = "recalled_files"
STAR_TABLES = ("dim_subscriber", "fact_subscriber_checkpoint")


def without_lines(table: DataFrame, lines: DataFrame) -> DataFrame:
    """The table with each of the given lines taken out once.

    Only rows landed at the same times as those lines are compared; all others pass untouched.
    Equal rows are counted before they are shuffled.
    """
    times = stored(lines.select("load_timestamp").distinct(), "recalled-times")
    near = table.join(times, "load_timestamp", "left_semi").select(*table.columns, F.lit(1).alias("_copies"))
    left = near.unionByName(lines.withColumn("_copies", F.lit(-1))).groupBy(*table.columns).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
    return table.join(times, "load_timestamp", "left_anti").select(*table.columns).unionByName(expand(left, copies="_copies"))


def recall_raw(store: TableStore, feeds: FeedSet, files: DataFrame) -> None:
    """Take the lines of loaded files out of the raw tables, all tables in one commit.

    ``files`` has the column source_file. Files that were never loaded, were rejected or are recalled
    already change nothing. The load audit keeps naming recalled files, so later loads leave them alone.
    """
    audit = store.read_appended(jobs.BRONZE, jobs.AUDIT).where(F.col("load_status") == bronze.SUCCESS)
    before = store.read_appended(jobs.BRONZE, RECALLED)
    wanted = audit.join(files.select("source_file").distinct(), "source_file", "left_semi").select("source_file", "target_table").distinct()
    if before is not None:
        wanted = wanted.join(before, ["source_file", "target_table"], "left_anti")
    wanted = stored(wanted, "files-to-recall")
    affected = {row.target_table for row in wanted.select("target_table").distinct().collect()}
    if not affected:
        return
    tables, read = {RECALLED: wanted if before is None else before.unionByName(wanted)}, store.visible_versions(jobs.BRONZE, RECALLED)
    for name, feed in FEEDS.items():
        if feed.raw_table not in affected:
            continue
        names = wanted.where(F.col("target_table") == feed.raw_table).select("source_file")
        read += store.visible_versions(jobs.BRONZE, feed.raw_table)
        table = jobs.raw(store, name)
        if feed.keeps_file_name:
            tables[feed.raw_table] = table.join(names.toDF("source_file_name"), "source_file_name", "left_anti").select(*table.columns)
        else:
            # Only accepted files are recalled, so they are not judged again.
            lines = bronze.typed_lines(feeds.lines(name).join(names, "source_file", "left_semi"), feed)
            tables[feed.raw_table] = without_lines(table, stored(lines, f"recalled-{name}"))
    store.replace(jobs.BRONZE, tables, sorted(set(read)))


def row_counts(store: TableStore) -> dict[str, int]:
    """Rows of every raw and silver table and of the star's subscriber dimension and fact."""
    tables = {feed.raw_table: jobs.raw(store, name) for name, feed in FEEDS.items()}
    tables |= {name: store.read(jobs.SILVER, name) for name in jobs.SILVER_TABLES}
    tables |= {name: store.read(jobs.GOLD, name) for name in STAR_TABLES}
    return {name: table.count() for name, table in tables.items()}


def recall_files(store: TableStore, feeds: FeedSet, files: DataFrame) -> DataFrame:
    """Take files back out of the raw tables, silver and the star; rows per table before and after.

    Silver and the star are rebuilt from the raw tables left, so a recalled bounce brings its sends'
    REACHED events back. A job stopped halfway can be run again.
    """
    before = row_counts(store)
    recall_raw(store, feeds, files)
    jobs.refresh_silver(store)
    jobs.refresh_gold(store)
    after = row_counts(store)
    return store.spark.createDataFrame([(name, rows, after[name]) for name, rows in before.items()], "table_name string, rows_before long, rows_after long")
