"""Providers who stand on the roster under several keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.operators.conform import KEY
from funnelstar.plans.store import stored

NPI = r"^[0-9]{10}$"


def connected(links: DataFrame) -> DataFrame:
    """Columns node and group: the smallest node that each linked node can be reached from.

    Takes links (a, b). Each pass takes over the smallest group among a node's neighbours and
    then that group's own group, so the passes needed grow with the logarithm of a chain's length.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("group"), F.lit(True).alias("moved")), "groups")
    while not groups.where("moved").isEmpty():
        near = both.join(groups.select(F.col("node").alias("b"), "group"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        via = groups.join(near, "node").select("node", "group", F.least("group", "near").alias("via"))
        beyond = groups.select(F.col("node").alias("via"), F.col("group").alias("beyond"))
        found = F.least("via", "beyond")
        groups = stored(via.join(beyond, "via").select("node", found.alias("group"), (found != F.col("group")).alias("moved")), "groups")
    return groups.select("node", "group")


def same_provider_links(roster: DataFrame) -> DataFrame:
    """Links (a, b) between keys equal but for case and surrounding spaces, or with an NPI in common.

    Every key is linked to the smallest key that shares the value, not to all of them, so an
    NPI that very many keys share gives one link per key.
    """
    npi = F.replace(F.trim("npi"), F.lit("-"), F.lit(""))
    values = F.array(F.struct(F.lit("key").alias("kind"), F.upper(F.trim(KEY)).alias("value")),
                     F.struct(F.lit("npi").alias("kind"), F.when(npi.rlike(NPI) & (F.length(npi) == 10), npi).alias("value")))
    shared = stored(roster.where(F.col(KEY).isNotNull()).select(KEY, F.inline(values)).where("value is not null").distinct(), "identities")
    smallest = stored(shared.groupBy("kind", "value").agg(F.min(KEY).alias("b"), F.max(KEY).alias("last")).where("b < last"), "shared-identities")
    return shared.join(smallest, ["kind", "value"]).where(F.col(KEY) != F.col("b")).select(F.col(KEY).alias("a"), "b")


def duplicate_providers(roster: DataFrame, unsubs: DataFrame) -> DataFrame:
    """The keys of every provider who has several, and whether this key or another of them opted out.

    Takes roster lines, old ones too, and the accepted unsubscribes.
    """
    left = unsubs.select(F.col(KEY).alias("node")).distinct().withColumn("opted_out", F.lit(True))
    keys = stored(connected(same_provider_links(roster)).join(left, "node", "left")
                  .select("group", "node", F.coalesce("opted_out", F.lit(False)).alias("opted_out")), "provider-keys")
    # Providers with an opt-out only: a short list, written so that the planner knows its size.
    out = stored(keys.where("opted_out").groupBy("group").agg(F.count(F.lit(1)).alias("n")), "opted-out-providers")
    others = F.coalesce("n", F.lit(0)) - F.col("opted_out").cast("int")
    return keys.join(out, "group", "left").select(
        F.col("group").alias("provider_key"), F.col("node").alias(KEY), "opted_out", (others > 0).alias("opted_out_elsewhere"))
