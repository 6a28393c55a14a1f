"""Gold dimensions: seeded checkpoint, reason and brand tables, and the numbered subscriber dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelstar.operators.conform import KEY
from funnelstar.operators.funnel import expand
from funnelstar.session import checkpoint_dir
from funnelstar.spec import DEFAULT_SPEC, UNKNOWN_KEY, UNKNOWN_MEMBER, FunnelSpec

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("checkpoint_key", T.LongType()), T.StructField("checkpoint_id", T.StringType()),
    T.StructField("checkpoint_name", T.StringType()), T.StructField("funnel_stage", T.StringType()),
    T.StructField("step_sequence", T.LongType()), T.StructField("built_from", T.StringType()),
])
REASON_SCHEMA = T.StructType([
    T.StructField("reason_key", T.LongType()), T.StructField("reason_code", T.StringType()),
    T.StructField("reason_description", T.StringType()), T.StructField("reason_category", T.StringType()),
    T.StructField("is_intentional", T.BooleanType()), T.StructField("responsible_party", T.StringType()),
    T.StructField("responsible_party_type", T.StringType()),
])
BU_BRAND_SCHEMA = T.StructType([
    T.StructField("bu_brand_key", T.LongType()), T.StructField("business_unit_id", T.StringType()),
    T.StructField("bu_name", T.StringType()), T.StructField("brand_id", T.StringType()),
    T.StructField("brand_name", T.StringType()),
])
DIM_SUBSCRIBER_COLUMNS = ("subscriber_sk", "subscriber_key", "npi", "specialty", "hcp_tier", "license_state",
                          "institution_name", "business_unit_id", "brand_id", "subscriber_status")


def dim_checkpoint(spark: SparkSession, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The funnel checkpoints plus the unknown member."""
    return spark.createDataFrame(spec.checkpoints, CHECKPOINT_SCHEMA)


def dim_reason(spark: SparkSession, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Loss reasons with their owning team, plus the unknown member."""
    return spark.createDataFrame(spec.reasons, REASON_SCHEMA)


def dim_bu_brand(spark: SparkSession, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Business unit and brand pairs, plus the unknown member."""
    return spark.createDataFrame(spec.bu_brands, BU_BRAND_SCHEMA)


def seed_missing(existing: DataFrame | None, seed: DataFrame, key: str) -> DataFrame:
    """Seed rows whose key is absent from ``existing``; existing rows are never updated.

    The caller appends the result, so re-seeding an up-to-date table adds nothing.
    """
    if existing is None:
        return seed
    return seed.join(F.broadcast(existing.select(key)), key, "left_anti")


def seeded(existing: DataFrame | None, seed: DataFrame, key: str) -> DataFrame:
    """The table after seeding: existing rows plus the missing seed rows."""
    added = seed_missing(existing, seed, key)
    return added if existing is None else existing.unionByName(added)


def number_by_key(rows: DataFrame, order: list[str], number_col: str) -> DataFrame:
    """Number rows 1..N in ascending binary order of the ``order`` columns (nulls last).

    A global ``row_number`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted, the sorted result is checkpointed
    so partition boundaries cannot move between evaluations, and each row's
    number is its partition's offset, from a running total over the
    per-partition counts, plus its position inside the partition.

    A range partition holds every row of one sort key, so the sort key must
    tell all rows apart: ties on ``order`` are broken by the remaining
    columns, and fully identical rows (which are interchangeable) are counted
    map-side and expanded with a copy number that ends the sort key. A key or
    a group of repeated rows holding a large share of the data is therefore
    split across tasks.
    """
    checkpoint_dir(rows.sparkSession)
    sort_cols = list(order) + [c for c in rows.columns if c not in order]
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = expand(counted, copies="_copies", position="_copy")
    ordered = (copies.orderBy(*[F.col(c).asc_nulls_last() for c in sort_cols], "_copy")
               .checkpoint(eager=True))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*rows.columns, (F.col("_offset") + position + 1).alias(number_col))


def unknown_subscriber(spark: SparkSession) -> DataFrame:
    """The unknown member of the subscriber dimension."""
    schema = T.StructType([T.StructField("subscriber_sk", T.LongType())] +
                          [T.StructField(c, T.StringType()) for c in DIM_SUBSCRIBER_COLUMNS[1:]])
    row = {c: None for c in DIM_SUBSCRIBER_COLUMNS}
    row.update(subscriber_sk=UNKNOWN_KEY, subscriber_key=UNKNOWN_MEMBER, business_unit_id=UNKNOWN_MEMBER,
               brand_id=UNKNOWN_MEMBER, subscriber_status=UNKNOWN_MEMBER)
    return spark.createDataFrame([tuple(row[c] for c in DIM_SUBSCRIBER_COLUMNS)], schema)


def dim_subscriber(conformed: DataFrame) -> DataFrame:
    """Every conformed subscriber row numbered densely by key, plus the unknown member (-1).

    Names, consent and the do-not-contact flag are not kept, and no history:
    numbers shift when an earlier key arrives.
    """
    kept = conformed.select(*DIM_SUBSCRIBER_COLUMNS[1:])
    # Rows of one key are numbered in the order of their other columns, so the numbering is repeatable.
    numbered = number_by_key(kept, list(DIM_SUBSCRIBER_COLUMNS[1:]), "subscriber_sk")
    return (numbered.select(*DIM_SUBSCRIBER_COLUMNS)
            .unionByName(unknown_subscriber(conformed.sparkSession)))
