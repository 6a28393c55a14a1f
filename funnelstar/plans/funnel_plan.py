"""One funnel build over a set of feeds: the shared lazy DataFrames every report starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from funnelstar.operators import conform, dimensions, funnel, reports, star
from funnelstar.sources.feeds import FeedSet
from funnelstar.spec import DEFAULT_SPEC, FunnelSpec


class FunnelPlan:
    """Builds silver, star and reports from the lines of the ten feeds.

    Properties are lazy DataFrames built once per plan, so reports that share
    an input share its plan (and Spark reuses identical exchanges).
    """

    def __init__(self, spark: SparkSession, feeds: FeedSet, spec: FunnelSpec = DEFAULT_SPEC,
                 newest_subscriber_lines: bool = False, only_key: str | None = None):
        self.spark = spark
        self.only_key = only_key
        self.feeds = feeds
        self.spec = spec
        self.newest_subscriber_lines = newest_subscriber_lines

    # Inputs and silver -------------------------------------------------------------------
    @cached_property
    def inputs(self) -> funnel.FunnelInputs:
        inputs = funnel.FunnelInputs.from_feeds(self.feeds)
        if self.newest_subscriber_lines:
            inputs = inputs.newest_subscriber_lines()
        return inputs if self.only_key is None else inputs.for_key(self.only_key)

    @cached_property
    def subscriber(self) -> DataFrame:
        return conform.conform_subscriber(self.inputs.roster, self.inputs.accounts, self.spec)

    # Dimensions ---------------------------------------------------------------------------
    @cached_property
    def dim_checkpoint(self) -> DataFrame:
        return dimensions.dim_checkpoint(self.spark, self.spec)

    @cached_property
    def dim_reason(self) -> DataFrame:
        return dimensions.dim_reason(self.spark, self.spec)

    @cached_property
    def dim_bu_brand(self) -> DataFrame:
        return dimensions.dim_bu_brand(self.spark, self.spec)

    @cached_property
    def dim_subscriber(self) -> DataFrame:
        return dimensions.dim_subscriber(self.subscriber)

    # Funnel and star ----------------------------------------------------------------------
    @cached_property
    def weighted(self) -> DataFrame:
        return funnel.weighted_checkpoint_rows(self.inputs, self.dim_bu_brand, self.spec)

    @cached_property
    def stars(self) -> DataFrame:
        return star.star_counts(self.weighted)

    @cached_property
    def gate_profile(self) -> DataFrame:
        """Per roster key the rows passing each gate before the lists; reads roster and accounts only."""
        return funnel.gate_counts(funnel.roster_profile(self.inputs, self.dim_bu_brand, self.spec, with_lists=False))

    @cached_property
    def gate_stars(self) -> DataFrame:
        """Report input for the gates alone; reads no event feed."""
        return star.star_counts(funnel.gate_rows(self.inputs, self.dim_bu_brand, self.spec))

    def checkpoint_rows(self) -> DataFrame:
        return funnel.checkpoint_rows_from(self.weighted)

    def checkpoint_rows_at(self, checkpoint: int) -> DataFrame:
        return funnel.plain_rows(funnel.rows_of_checkpoint(self.inputs, self.dim_bu_brand, checkpoint, self.spec))

    def fact_checkpoint(self, dim_subscriber: DataFrame | None = None) -> DataFrame:
        dim = self.dim_subscriber if dim_subscriber is None else dim_subscriber
        resolver = star.subscriber_resolver(dim, self.inputs, self.dim_bu_brand)
        return star.fact_checkpoint(self.weighted, resolver)

    # Reports ------------------------------------------------------------------------------
    def funnel_by_stage(self) -> DataFrame:
        return reports.funnel_by_stage(self.stars, self.dim_checkpoint)

    def checkpoint_summary(self) -> DataFrame:
        return reports.checkpoint_summary(self.stars, self.dim_checkpoint)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return reports.funnel_reconciliation(self.checkpoint_summary())

    def lineage(self) -> DataFrame:
        return reports.subscriber_lineage(star.lineage_counts(self.stars), self.dim_checkpoint, self.dim_reason)
