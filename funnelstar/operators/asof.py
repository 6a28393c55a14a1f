"""Point-in-time join: for each event the latest state of its key at that time.

A key may hold a large share of all events or states, so its rows are never ordered in
one task. They are ordered within single minutes only. What held before a minute comes
from the latest state of each earlier minute, of which a key has few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelstar.functions.parsing import ntz_literal


def minute_of(time: Column) -> Column:
    return F.timestamp_diff("MINUTE", ntz_literal("1970-01-01 00:00:00"), time)


def latest_state(events: DataFrame, event_time: str, states: DataFrame, state_time: str, key: str) -> DataFrame:
    """The events with a column ``state``: the columns of their key's latest state at or before their time, else null.

    Keys match as exact text. Events without a key or time have no state; states
    without one never hold. Of several states at one time the greatest by its other columns counts.
    """
    fields = [c for c in states.columns if c not in (key, state_time)]
    state = F.struct(F.col(state_time).alias("since"), *fields)
    event = F.struct(*events.columns)
    nothing = F.lit(None)
    happened = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_at"), event.alias("_event"))
    known = (states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull())
             .select(F.col(key).alias("_key"), F.col(state_time).alias("_at"), state.alias("_state")))
    stacked = (happened.withColumn("_state", nothing.cast(known.schema["_state"].dataType))
               .unionByName(known.withColumn("_event", nothing.cast(happened.schema["_event"].dataType)))
               .withColumn("_minute", minute_of(F.col("_at"))))
    dated = stacked.where(F.col("_key").isNotNull() & F.col("_at").isNotNull())

    # Events only add their minutes here. They are many, and a greatest state is found by sorting.
    asked = dated.where("_event is not null").select("_key", "_minute").distinct()
    minutes = (dated.where("_state is not null").groupBy("_key", "_minute").agg(F.max("_state").alias("_newest"), F.lit(False).alias("_asked"))
               .unionByName(asked.select("*", nothing.cast(known.schema["_state"].dataType).alias("_newest"), F.lit(True).alias("_asked"))))
    earlier = Window.partitionBy("_key").orderBy("_minute").rangeBetween(Window.unboundedPreceding, -1)
    before = (minutes.withColumn("_before", F.max("_newest").over(earlier)).where("_asked and _before is not null")
              .select("_key", "_minute", "_before"))
    in_minute = Window.partitionBy("_key", "_minute").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (dated.withColumn("_now", F.max("_state").over(in_minute)).where("_event is not null")
             .join(before, ["_key", "_minute"], "left")
             .select("_event.*", F.coalesce("_now", "_before").alias("state")))
    undated = (stacked.where("_event is not null and (_key is null or _at is null)")
               .select("_event.*", F.col("_state").alias("state")))
    return found.unionByName(undated)
