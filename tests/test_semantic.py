"""Reports and lineage published from the stored star equal those computed from the feeds."""

import pytest

from compare import rows
from funnelstar.operators import dimensions, reports, star
from funnelstar.plans import jobs, semantic
from funnelstar.plans.store import TableStore
from test_golden_funnel import campaign


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    plan = campaign(spark)
    store = TableStore(spark, str(tmp_path_factory.mktemp("star")))
    jobs.load_bronze(store, plan.feeds)
    jobs.refresh_silver(store)
    jobs.refresh_gold(store)
    return plan, store


def test_reports_come_from_one_version_of_the_star(spark, built):
    plan, store = built
    counts = rows(semantic.publish_reports(store))
    want = {
        "funnel_by_stage": plan.funnel_by_stage(), "subscriber_lineage": plan.lineage(), "funnel_reconciliation": plan.reconciliation,
        "loss_by_reason": reports.loss_by_reason(plan.stars, plan.dim_checkpoint, plan.dim_reason),
        "compliance_loss": reports.compliance_loss(plan.stars, plan.dim_checkpoint, plan.dim_reason),
        "brand_ops_loss": reports.brand_ops_loss(plan.stars, plan.dim_checkpoint, plan.dim_reason),
        "loss_by_owner_type": reports.loss_by_owner_type(plan.stars, plan.dim_reason),
        "loss_without_reason": reports.loss_without_reason(plan.stars, plan.dim_checkpoint),
        "executive_summary": reports.executive_summary(plan.reconciliation),
    }
    for name, table in want.items():
        assert rows(store.read("semantic", name)) == rows(table), name
    assert set(counts) == {(name, table.count()) for name, table in want.items()}

    # A star that is published while reports are made is left for the next run.
    pinned = semantic.StoredStar(store)
    store.publish(jobs.GOLD, {name: pinned.table(name).limit(0) for name in jobs.GOLD_TABLES})
    assert pinned.table(semantic.FACT).count() > 0 and semantic.StoredStar(store).table(semantic.FACT).count() == 0
    store.publish(jobs.GOLD, {name: pinned.table(name) for name in jobs.GOLD_TABLES})


def test_lineage_lookup_reads_one_folder(built):
    plan, store = built
    per_key = {r.subscriber_key: r.lineage_rows for r in semantic.publish_lineage(store).collect()}
    assert sum(per_key.values()) == plan.fact_checkpoint().count()
    for key in ("H01", "UNKNOWN", "nobody"):
        found = semantic.stored_lineage_lookup(store, f" {key} ")
        lineage = star.lineage_counts(plan.stars).where(f"subscriber_key = '{key}'")
        want = reports.subscriber_lineage(lineage, plan.dim_checkpoint, plan.dim_reason)
        assert rows(found) == rows(want) and found.count() == per_key.get(key, 0)
        assert [r.step_sequence for r in found.collect()] == [r.step_sequence for r in want.collect()]
    plan_text = semantic.stored_lineage_lookup(store, "H01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan_text


def test_equal_lineage_rows_are_sorted_together(spark):
    counts = {("B", 9): 21, ("A", 9): 8, ("A", 1): 1}
    lineage = spark.createDataFrame([(key, step, -1, "OPENED", n) for (key, step), n in counts.items()],
                                    "subscriber_key string, checkpoint_key long, reason_key long, event_status string, copies long")
    found = reports.subscriber_lineage(lineage, dimensions.dim_checkpoint(spark), dimensions.dim_reason(spark))
    assert [(r.subscriber_key, r.step_sequence + 1) for r in found.collect()] == [row for row in sorted(counts) for _ in range(counts[row])]
    plan_text = found._jdf.queryExecution().executedPlan().toString()
    assert plan_text.index("Generate explode") < plan_text.index("Sort [")
