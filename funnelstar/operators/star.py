"""The checkpoint fact: checkpoint rows with subscriber and brand surrogate keys resolved.

Reports read :func:`star_counts`, which carries per weighted row how many fact
rows it stands for, so counting the fact never materialises it. The literal
fact (:func:`fact_checkpoint`) joins the weighted rows to the numbered
subscriber dimension on the business key before expanding them, so the join
sees one row per key and checkpoint outcome rather than one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.operators.conform import KEY
from funnelstar.operators.funnel import (FunnelInputs, account_counts, bu_brand_key, expand, outcome_flags)
from funnelstar.spec import UNKNOWN_KEY, UNKNOWN_MEMBER

FACT_COLUMNS = ("subscriber_sk", "bu_brand_key", "checkpoint_key", "reason_key", "event_status", "passed_flag",
                "excluded_flag", "failed_flag")


def star_counts(weighted: DataFrame) -> DataFrame:
    """Weighted rows with the number of fact rows each becomes, and how many resolve to unknown members."""
    c = F.col("copies")
    return weighted.select(
        KEY, "checkpoint_key", "reason_key", "event_status",
        (c * F.col("w_all")).alias("fact_rows"),
        (c * F.col("w_unknown_subscriber")).alias("unknown_subscriber_rows"),
        (c * F.col("w_unknown_brand")).alias("unknown_brand_rows"),
        *outcome_flags(F.col("event_status")),
    )


def brand_lines(inputs: FunnelInputs, bu_brand_dim: DataFrame) -> DataFrame:
    """(key, bu_brand_key, combos): how many conformed rows of each non-null key have which brand key.

    Conformed rows of a key are its roster lines times its account lines, so
    their brand keys are counted per roster line and scaled by the account count.
    """
    lines = (bu_brand_key(inputs.roster.where(F.col(KEY).isNotNull())
                          .select(KEY, "business_unit_id", "brand_id"), bu_brand_dim)
             .groupBy(KEY, "bu_brand_key").agg(F.count(F.lit(1)).alias("_lines")))
    accounts = account_counts(inputs.accounts)
    lines = lines.withColumn("a_n", F.lit(0).cast("long")) if accounts is None else lines.join(accounts, KEY, "left")
    return lines.select(KEY, "bu_brand_key",
                        (F.col("_lines") * F.greatest(F.coalesce(F.col("a_n"), F.lit(0)), F.lit(1))).alias("combos"))


def subscriber_resolver(dim_subscriber: DataFrame, inputs: FunnelInputs, bu_brand_dim: DataFrame) -> DataFrame:
    """(key, subscriber_sk, bu_brand_key, combos): every pairing of a dimension row with the key's conformed rows."""
    dims = dim_subscriber.where(F.col(KEY).isNotNull()).select(KEY, "subscriber_sk")
    return dims.join(brand_lines(inputs, bu_brand_dim), KEY, "left").select(
        KEY, "subscriber_sk", F.coalesce(F.col("bu_brand_key"), F.lit(UNKNOWN_KEY).cast("long")).alias("bu_brand_key"),
        F.coalesce(F.col("combos"), F.lit(1).cast("long")).alias("combos"))


def fact_outcomes(weighted: DataFrame, brands: DataFrame) -> DataFrame:
    """Fact rows per business key and brand key, before subscribers are numbered."""
    rows = weighted.select(KEY, "checkpoint_key", "reason_key", "event_status", "copies").join(brands, KEY, "left")
    return rows.select(
        KEY, F.coalesce(F.col("bu_brand_key"), F.lit(UNKNOWN_KEY).cast("long")).alias("bu_brand_key"),
        "checkpoint_key", "reason_key", "event_status",
        (F.col("copies") * F.coalesce(F.col("combos"), F.lit(1).cast("long"))).alias("copies"))


def fact_weighted(weighted: DataFrame, resolver: DataFrame) -> DataFrame:
    """Fact rows as (surrogate keys, checkpoint, reason, status, copies); unmatched keys resolve to -1."""
    joined = weighted.select(KEY, "checkpoint_key", "reason_key", "event_status", "copies").join(
        resolver, KEY, "left")
    minus_one = F.lit(UNKNOWN_KEY).cast("long")
    return joined.select(
        F.coalesce(F.col("subscriber_sk"), minus_one).alias("subscriber_sk"),
        F.coalesce(F.col("bu_brand_key"), minus_one).alias("bu_brand_key"),
        "checkpoint_key", "reason_key", "event_status",
        (F.col("copies") * F.coalesce(F.col("combos"), F.lit(1).cast("long"))).alias("copies"))


def fact_checkpoint(weighted: DataFrame, resolver: DataFrame) -> DataFrame:
    """The factless checkpoint fact, one literal row per fact row."""
    rows = expand(fact_weighted(weighted, resolver))
    return rows.select("subscriber_sk", "bu_brand_key", "checkpoint_key", "reason_key", "event_status",
                       *outcome_flags(F.col("event_status")))


def lineage_counts(stars: DataFrame) -> DataFrame:
    """Fact rows per displayed business key: orphans (subscriber -1) all show under 'UNKNOWN'."""
    known = stars.select(KEY, "checkpoint_key", "reason_key", "event_status",
                         (F.col("fact_rows") - F.col("unknown_subscriber_rows")).alias("copies"))
    orphans = stars.select(F.lit(UNKNOWN_MEMBER).alias(KEY), "checkpoint_key", "reason_key", "event_status",
                           F.col("unknown_subscriber_rows").alias("copies"))
    both = known.unionByName(orphans).where(F.col("copies") > 0)
    return (both.groupBy(KEY, "checkpoint_key", "reason_key", "event_status")
            .agg(F.sum("copies").alias("copies")))
