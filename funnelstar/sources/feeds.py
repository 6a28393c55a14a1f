"""The ten delivered feeds: declared field order, typed fields and raw tables.

A feed's lines arrive as the raw text of delivered CSV files plus the name of
the file (``source_file``) and when it landed (``load_ts``). They can come from
a Parquet copy of the lines (:func:`read_feed`) or straight from the landed
CSV files (:func:`read_landing_csv`); both give the same columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME = "time"
COUNT = "count"


@dataclass(frozen=True)
class Feed:
    name: str
    raw_table: str
    fields: tuple[str, ...]
    typed: tuple[tuple[str, str], ...] = ()
    keeps_file_name: bool = False

    @property
    def typed_fields(self) -> dict[str, str]:
        return dict(self.typed)

    @property
    def can_reject(self) -> bool:
        return bool(self.typed)


FEEDS: dict[str, Feed] = {f.name: f for f in [
    Feed("hcp_roster", "raw_hcp_subscriber",
         ("subscriber_key", "npi", "first_name", "last_name", "specialty", "hcp_tier", "license_state",
          "institution_name", "consent_status", "do_not_contact_flag", "business_unit_id", "brand_id",
          "import_date"),
         keeps_file_name=True),
    Feed("email_accounts", "raw_subscribers",
         ("subscriber_id", "subscriber_key", "email_address", "subscriber_status", "date_joined")),
    Feed("list_memberships", "raw_listsubscribers",
         ("subscriber_key", "list_id", "list_status", "status_reason")),
    Feed("journey_entries", "raw_journey_status",
         ("subscriber_key", "journey_name", "journey_version", "journey_status", "entry_timestamp"),
         typed=(("entry_timestamp", TIME),)),
    Feed("send_log", "raw_sent",
         ("job_id", "list_id", "batch_id", "subscriber_id", "subscriber_key", "event_date"),
         typed=(("event_date", TIME),)),
    Feed("bounce_log", "raw_bounce",
         ("job_id", "subscriber_key", "event_date", "bounce_category", "bounce_subcategory", "smtp_code",
          "smtp_bounce_reason"),
         typed=(("event_date", TIME),)),
    Feed("unsub_log", "raw_unsubscribe",
         ("subscriber_key", "unsub_date_utc", "unsub_reason"),
         typed=(("unsub_date_utc", TIME),)),
    Feed("open_log", "raw_open",
         ("job_id", "subscriber_key", "event_date", "is_unique"),
         typed=(("event_date", TIME),)),
    Feed("click_log", "raw_click",
         ("job_id", "subscriber_key", "event_date", "is_unique", "link_name"),
         typed=(("event_date", TIME),)),
    Feed("automation_runs", "raw_automation_activity_log",
         ("automation_name", "activity_name", "activity_type", "target_data_extension", "sql_text", "run_id",
          "input_count", "output_count", "excluded_count", "run_timestamp"),
         typed=(("input_count", COUNT), ("output_count", COUNT), ("excluded_count", COUNT),
                ("run_timestamp", TIME))),
]}

# Feeds in the order the daily load processes them.
FEED_ORDER = tuple(FEEDS)
EVENT_FEEDS = ("send_log", "bounce_log", "unsub_log", "open_log", "click_log")


def line_schema(feed: Feed) -> T.StructType:
    """Every business field as text, in file order."""
    return T.StructType([T.StructField(name, T.StringType()) for name in feed.fields])


def table_schema(feed: Feed) -> T.StructType:
    """Layout of a feed's Parquet copy: the text fields, the file name and the naive landing time."""
    return T.StructType(line_schema(feed).fields + [T.StructField("source_file", T.StringType()),
                                                    T.StructField("load_ts", T.TimestampNTZType())])


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Lines of one feed from ``<base_dir>/<feed>.parquet``, in declared field order.

    The layout is declared (:func:`table_schema`) rather than inferred, so no
    file footers are read while the plan is built.
    """
    spec = FEEDS[feed]
    return spark.read.schema(table_schema(spec)).parquet(f"{base_dir.rstrip('/')}/{feed}.parquet")


def read_landing_csv(spark: SparkSession, path: str | list[str], feed: str, load_ts=None, multi_line: bool = True) -> DataFrame:
    """Lines of landed CSV files of one feed.

    Fields bind by position to the declared order: one header row, optional
    double quotes, empty as null; short rows are padded with nulls and long
    rows cut. ``source_file`` is the file name, and ``load_ts`` the given load
    time or else the file's modification time. Files without line breaks inside
    quotes can be read with ``multi_line`` off, and then by several tasks each.
    """
    spec = FEEDS[feed]
    df = (spark.read.schema(line_schema(spec))
          .option("header", True).option("mode", "PERMISSIVE").option("multiLine", multi_line)
          .option("escape", '"').option("enforceSchema", True)
          .csv(path))
    from funnelstar.functions.parsing import ntz_literal, utc_wall_clock
    stamp = (ntz_literal(load_ts) if load_ts is not None
             else utc_wall_clock(F.col("_metadata.file_modification_time")))
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in spec.fields],
                     F.col("_metadata.file_name").alias("source_file"), stamp.alias("load_ts"))


def landed_text(text: DataFrame) -> DataFrame:
    """The lines of landed files, read as text, with the path and name of their file."""
    return text.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("source_file"))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in a feed's landing folder, as :func:`files_of` describes them."""
    return files_of(landed_text(spark.read.text(folder)))


def files_of(text: DataFrame) -> DataFrame:
    """The files some :func:`landed_text` comes from, and whether a quoted value of theirs runs over a line break.

    It does exactly if some line of the file holds an odd number of quotes. The text is
    read line by line for that, so a large file is shared out among tasks.
    """
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return text.groupBy("path", "source_file").agg(F.max(F.col("value").contains('"') & (quotes % 2 == 1)).alias("multi_line"))


def read_landed_files(spark: SparkSession, files: list, feed: str, load_ts=None) -> DataFrame | None:
    """Lines of some landed files of a feed, given as rows of :func:`files_of`; None without files.

    Only files with line breaks inside quotes are read by one task each.
    """
    def exact(path: str) -> str:
        """The path as a pattern that matches this file only."""
        return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(path))

    parts = [read_landing_csv(spark, paths, feed, load_ts, multi_line) for multi_line in (False, True)
             if (paths := [exact(f.path) for f in files if f.multi_line == multi_line])]
    return reduce(DataFrame.unionByName, parts) if parts else None


class FeedSet:
    """The lines of all ten feeds, read on first use and shared by every job built on them."""

    def __init__(self, frames: dict | None = None, loader=None):
        self._frames = dict(frames or {})
        self._loader = loader
        missing = [name for name in FEEDS if name not in self._frames]
        if missing and loader is None:
            raise ValueError(f"feeds missing: {missing}")
        self._accepted: dict[str, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "FeedSet":
        return cls(loader=lambda name: read_feed(spark, base_dir, name))

    def lines(self, feed: str) -> DataFrame:
        if feed not in self._frames:
            self._frames[feed] = self._loader(feed)
        return self._frames[feed]

    def accepted(self, feed: str) -> DataFrame:
        """Lines of the feed's accepted files (whole-file rejection applied)."""
        if feed not in self._accepted:
            from funnelstar.sources.bronze import accepted_lines
            self._accepted[feed] = accepted_lines(self.lines(feed), FEEDS[feed])
        return self._accepted[feed]

    def raw(self, feed: str) -> DataFrame:
        """The feed's typed raw table."""
        if feed not in self._raw:
            from funnelstar.sources.bronze import raw_table
            self._raw[feed] = raw_table(self.lines(feed), FEEDS[feed])
        return self._raw[feed]

    def replace(self, **frames: DataFrame) -> "FeedSet":
        """A copy with some feeds' lines replaced (for example a new roster version)."""
        return FeedSet({**{n: self.lines(n) for n in FEEDS if n not in frames}, **frames})

    def map(self, fn) -> "FeedSet":
        """A copy with ``fn(feed_name, lines)`` applied to every feed."""
        return FeedSet({name: fn(name, self.lines(name)) for name in FEEDS})
