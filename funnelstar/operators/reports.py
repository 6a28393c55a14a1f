"""Semantic reports over the star: funnel, losses, lineage and reconciliation.

Every report reads :func:`funnelstar.operators.star.star_counts` (weighted fact
rows), aggregates on checkpoint and reason keys first (partial aggregation, a
handful of rows per task) and only then joins the seeded dimensions, which are
broadcast. Counts are fact rows, not distinct people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelstar.operators.conform import KEY
from funnelstar.operators.funnel import expand
from funnelstar.spec import BRAND_OPS_TEAM, COMPLIANCE_TEAM, UNKNOWN_KEY

RECON_COLUMNS = ("from_checkpoint_key", "to_checkpoint_key", "from_checkpoint_name", "to_checkpoint_name",
                 "input_count", "output_count", "raw_difference", "explained_difference",
                 "unexplained_difference", "unexplained_pct")
LINEAGE_COLUMNS = (KEY, "step_sequence", "checkpoint_name", "event_status", "reason_description",
                   "responsible_party")
SLA_PCT = 5
#: Equal lineage rows that are sorted as one.
LINEAGE_BLOCK = 8


def _sum_if(cond: Column, value: str = "fact_rows") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0).cast("long"))


def _lost() -> Column:
    return F.col("excluded_flag") | F.col("failed_flag")


def funnel_by_stage(stars: DataFrame, dim_cp: DataFrame) -> DataFrame:
    """Rows, exclusions and failures per checkpoint present in the fact, in step order."""
    per_cp = stars.groupBy("checkpoint_key").agg(
        F.sum("fact_rows").alias("hcps_at_checkpoint"),
        _sum_if(F.col("excluded_flag")).alias("excluded"),
        _sum_if(F.col("failed_flag")).alias("failed"))
    return (per_cp.join(F.broadcast(dim_cp), "checkpoint_key")
            .select("step_sequence", "checkpoint_name", "built_from", "hcps_at_checkpoint", "excluded", "failed")
            .orderBy(F.col("step_sequence").asc_nulls_last()))


def _losses_by_reason(stars: DataFrame) -> DataFrame:
    return (stars.where(_lost() & (F.col("reason_key") != UNKNOWN_KEY))
            .groupBy("checkpoint_key", "reason_key").agg(F.sum("fact_rows").alias("hcps_affected")))


def loss_by_reason(stars: DataFrame, dim_cp: DataFrame, dim_rsn: DataFrame, party: str | None = None) -> DataFrame:
    """Known-reason losses by checkpoint, reason and owner, labelled Intentional or Unexpected; largest first."""
    joined = (_losses_by_reason(stars)
              .join(F.broadcast(dim_cp), "checkpoint_key")
              .join(F.broadcast(dim_rsn), "reason_key"))
    if party is not None:
        joined = joined.where(F.col("responsible_party") == F.lit(party))
    grouped = joined.groupBy("checkpoint_name", "reason_description", "responsible_party",
                             "responsible_party_type", "is_intentional").agg(
        F.sum("hcps_affected").alias("hcps_affected"))
    return (grouped.select(
        "checkpoint_name", "reason_description", "responsible_party", "responsible_party_type",
        F.when(F.col("is_intentional"), F.lit("Intentional")).otherwise(F.lit("Unexpected")).alias(
            "loss_classification"),
        "hcps_affected")
        .orderBy(F.col("hcps_affected").desc()))


def compliance_loss(stars: DataFrame, dim_cp: DataFrame, dim_rsn: DataFrame) -> DataFrame:
    """Where-and-why losses owned by the compliance team."""
    return loss_by_reason(stars, dim_cp, dim_rsn, COMPLIANCE_TEAM)


def brand_ops_loss(stars: DataFrame, dim_cp: DataFrame, dim_rsn: DataFrame) -> DataFrame:
    """Where-and-why losses owned by brand operations."""
    return loss_by_reason(stars, dim_cp, dim_rsn, BRAND_OPS_TEAM)


def loss_by_owner_type(stars: DataFrame, dim_rsn: DataFrame) -> DataFrame:
    """Known-reason losses per type of owning team, largest first."""
    per_reason = (stars.where(_lost() & (F.col("reason_key") != UNKNOWN_KEY))
                  .groupBy("reason_key").agg(F.sum("fact_rows").alias("n")))
    return (per_reason.join(F.broadcast(dim_rsn), "reason_key")
            .groupBy("responsible_party_type").agg(F.sum("n").alias("hcps_affected"))
            .orderBy(F.col("hcps_affected").desc()))


def loss_without_reason(stars: DataFrame, dim_cp: DataFrame) -> DataFrame:
    """Excluded or failed fact rows with no reason captured, per checkpoint."""
    per_cp = (stars.where(_lost() & (F.col("reason_key") == UNKNOWN_KEY))
              .groupBy("checkpoint_key").agg(F.sum("fact_rows").alias("n")))
    return (per_cp.join(F.broadcast(dim_cp), "checkpoint_key")
            .groupBy("checkpoint_name").agg(F.sum("n").alias("unknown_hcp_count")))


def unresolved_members(stars: DataFrame) -> DataFrame:
    """Per checkpoint: fact rows, and those that fell to the unknown subscriber or brand."""
    return stars.groupBy("checkpoint_key").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("unknown_subscriber_rows").alias("unknown_subscriber_rows"),
        F.sum("unknown_brand_rows").alias("unknown_brand_rows"))


def checkpoint_summary(stars: DataFrame, dim_cp: DataFrame) -> DataFrame:
    """Per real checkpoint: total fact rows and rows lost with a flag set."""
    per_cp = stars.where(F.col("checkpoint_key") != UNKNOWN_KEY).groupBy("checkpoint_key").agg(
        F.sum("fact_rows").alias("total_at_checkpoint"),
        _sum_if(_lost()).alias("explained_loss"))
    return per_cp.join(F.broadcast(dim_cp), "checkpoint_key").select(
        "checkpoint_key", "step_sequence", "checkpoint_name", "total_at_checkpoint", "explained_loss")


def percent_hundredths(part: Column, whole: Column) -> Column:
    """100 * part / whole in hundredths, halves rounded away from zero, exactly (integer arithmetic)."""
    num = F.lit(20000).cast("long") * F.abs(part) + whole
    den = F.lit(2).cast("long") * whole
    # num - (num mod den) is a multiple of den, so the decimal division is exact.
    floor_div = ((num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    return F.signum(part).cast("long") * floor_div


def unexplained_pct(unexplained: Column, total: Column) -> Column:
    """Unexplained share of the input in percent, decimal(18,2); null when the input is 0."""
    return F.when(total != 0, (percent_hundredths(unexplained, total).cast("decimal(20,0)") / F.lit(100))
                  .cast("decimal(18,2)")).otherwise(F.lit(None).cast("decimal(18,2)"))


def funnel_reconciliation(summary: DataFrame) -> DataFrame:
    """Step n against step n+1 for every pair of consecutive present steps.

    An absent step removes both transitions around it; differences may be
    negative; losses at the last step are never reconciled.
    """
    a = summary.alias("a")
    b = summary.alias("b")
    pairs = a.join(b, F.col("b.step_sequence") == F.col("a.step_sequence") + 1)
    raw = F.col("a.total_at_checkpoint") - F.col("b.total_at_checkpoint")
    unexplained = raw - F.col("a.explained_loss")
    return pairs.select(
        F.col("a.checkpoint_key").alias("from_checkpoint_key"),
        F.col("b.checkpoint_key").alias("to_checkpoint_key"),
        F.col("a.checkpoint_name").alias("from_checkpoint_name"),
        F.col("b.checkpoint_name").alias("to_checkpoint_name"),
        F.col("a.total_at_checkpoint").alias("input_count"),
        F.col("b.total_at_checkpoint").alias("output_count"),
        raw.alias("raw_difference"),
        F.col("a.explained_loss").alias("explained_difference"),
        unexplained.alias("unexplained_difference"),
        unexplained_pct(unexplained, F.col("a.total_at_checkpoint")).alias("unexplained_pct"),
    )


def unexplained_loss_by_provider(stars: DataFrame, dim_cp: DataFrame) -> DataFrame:
    """Per pair of consecutive present steps the keys whose rows do not add up, and how they differ.

    VANISHED keys left no trace at the next step, APPEARED ones are there without having
    passed, and REPEATED ones only have another number of rows.
    """
    rows = stars.groupBy(KEY, "checkpoint_key").agg(F.sum("fact_rows").alias("n"), _sum_if(_lost()).alias("lost"))
    steps = dim_cp.where("step_sequence is not null").select("checkpoint_key", "step_sequence")
    present = F.broadcast(stars.select("checkpoint_key").distinct().join(F.broadcast(steps), "checkpoint_key"))
    pairs = present.select(F.col("checkpoint_key").alias("from_checkpoint_key"), (F.col("step_sequence") + 1).alias("next")).join(
        present.select(F.col("checkpoint_key").alias("to_checkpoint_key"), F.col("step_sequence").alias("next")), "next").drop("next")
    nothing = F.lit(0).cast("long")
    sides = (rows.join(F.broadcast(pairs), F.col("checkpoint_key") == F.col("from_checkpoint_key"))
             .select(*pairs.columns, KEY, F.col("n").alias("input"), "lost", nothing.alias("output"))
             .unionByName(rows.join(F.broadcast(pairs), F.col("checkpoint_key") == F.col("to_checkpoint_key"))
                          .select(*pairs.columns, KEY, nothing.alias("input"), nothing.alias("lost"), F.col("n").alias("output"))))
    totals = sides.groupBy(*pairs.columns, KEY).agg(
        F.sum("input").alias("input_rows"), F.sum("lost").alias("lost_rows"), F.sum("output").alias("output_rows"))
    cause = (F.when(F.col("output_rows") == 0, "VANISHED").when(F.col("input_rows") == F.col("lost_rows"), "APPEARED")
             .otherwise("REPEATED"))
    return (totals.withColumn("unexplained_rows", F.col("input_rows") - F.col("lost_rows") - F.col("output_rows"))
            .where("unexplained_rows != 0").withColumn("cause", cause))


def reconciliation_exceptions(recon: DataFrame) -> DataFrame:
    """Transitions with non-zero unexplained loss (the contract wants none)."""
    return recon.where(F.col("unexplained_difference") != 0)


def sla_verdict(pct: Column) -> Column:
    return F.coalesce(pct > SLA_PCT, F.lit(False))


def executive_summary(recon: DataFrame) -> DataFrame:
    """One plain-English sentence per transition with counts, percent and SLA verdict."""
    verdict = F.when(sla_verdict(F.col("unexplained_pct")),
                     F.lit("this exceeds the quality SLA and needs investigation.")).otherwise(
        F.lit("this is within the acceptable quality SLA."))
    sentence = F.concat(
        F.col("from_checkpoint_name"), F.lit(" started with "), F.col("input_count").cast("string"),
        F.lit(" HCPs, passed "), F.col("output_count").cast("string"),
        F.lit(" through, explained the loss of "), F.col("explained_difference").cast("string"),
        F.lit(" via known policy/consent reasons, and left "), F.col("unexplained_difference").cast("string"),
        F.lit(" ("), F.col("unexplained_pct").cast("string"), F.lit("%) unexplained -- "), verdict)
    return recon.orderBy("from_checkpoint_key").select(sentence.alias("summary_sentence"))


def quality_sla(recon: DataFrame) -> DataFrame:
    """Unexplained percent per transition with SLA_BREACH above five percent; worst first."""
    return (recon.select("from_checkpoint_name", "to_checkpoint_name", "unexplained_pct",
                         F.when(sla_verdict(F.col("unexplained_pct")), F.lit("SLA_BREACH"))
                         .otherwise(F.lit("OK")).alias("quality_status"))
            .orderBy(F.col("unexplained_pct").desc_nulls_last()))


def labelled_lineage(lineage: DataFrame, dim_cp: DataFrame, dim_rsn: DataFrame) -> DataFrame:
    """Counted fact rows with their step, reason and owner."""
    return (lineage.join(F.broadcast(dim_cp.select("checkpoint_key", "step_sequence", "checkpoint_name")),
                         "checkpoint_key")
            .join(F.broadcast(dim_rsn.select("reason_key", "reason_description", "responsible_party")),
                  "reason_key", "left")
            .select(*LINEAGE_COLUMNS, "reason_key", "copies"))


def lineage_rows(lineage: DataFrame, dim_cp: DataFrame, dim_rsn: DataFrame) -> DataFrame:
    """Every fact row with its step, reason and owner, in no order; ``_copy`` tells equal rows apart."""
    return expand(labelled_lineage(lineage, dim_cp, dim_rsn), position="_copy")


def subscriber_lineage(lineage: DataFrame, dim_cp: DataFrame, dim_rsn: DataFrame) -> DataFrame:
    """Every fact row with business key, step, status, reason and owner, by key then step.

    Equal rows are sorted in blocks of a few, which are written out afterwards, so
    far fewer rows are shuffled than returned. Order within a (key, step) tie is
    free, so ties are broken by a hash of the row's reason, status and block number.
    Every sort key is then distinct, and the range partitioning of the global sort
    can split even the orphan rows collected under 'UNKNOWN' across many tasks.
    """
    counted = labelled_lineage(lineage, dim_cp, dim_rsn).withColumn("_blocks", F.ceil(F.col("copies") / LINEAGE_BLOCK))
    blocks = expand(counted, copies="_blocks", position="_block")
    tiebreak = F.xxhash64("reason_key", "event_status", "_block")
    ordered = blocks.orderBy(F.col(KEY).asc_nulls_last(), F.col("step_sequence").asc_nulls_last(), tiebreak)
    size = F.least(F.lit(LINEAGE_BLOCK), F.col("copies") - F.col("_block") * LINEAGE_BLOCK).cast("int")
    return ordered.select(*LINEAGE_COLUMNS, F.explode(F.array_repeat(F.lit(0), size)).alias("_i")).drop("_i")
