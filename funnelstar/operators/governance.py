"""Governance as data transforms: masks, row scoping, governed reads, coverage and anonymisation.

These are applied when a table is read, for an explicit ``role``. They are not
a security boundary: anyone who can read the stored files bypasses them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelstar.functions.masking import ADMIN_ROLE, mask_email, mask_npi
from funnelstar.operators.conform import KEY

# Row access grants: (role_name, business_unit_id).
DEFAULT_GRANTS = [("BRAND_OPS_ADMIN", "BU_PHARMA")]
# Policy bindings in force: (table_name, column_name, policy_name).
DEFAULT_BINDINGS = [
    ("raw_hcp_subscriber", "npi", "MASK_NPI"),
    ("raw_subscribers", "email_address", "MASK_EMAIL"),
    ("subscriber", "npi", "MASK_NPI"),
    ("subscriber", "business_unit_id", "RAP_BUSINESS_UNIT"),
    ("dim_subscriber", "npi", "MASK_NPI"),
]
# Bindings the data contract requires.
REQUIRED_BINDINGS = [
    ("subscriber", "npi", "MASK_NPI"),
    ("subscriber", "business_unit_id", "RAP_BUSINESS_UNIT"),
]
ANONYMIZED = "ANONYMIZED"
UNSUBSCRIBED = "Unsubscribed"
PII = "PII"

GRANT_SCHEMA = T.StructType([T.StructField("role_name", T.StringType()),
                             T.StructField("business_unit_id", T.StringType())])
BINDING_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("column_name", T.StringType()),
                               T.StructField("policy_name", T.StringType())])


def masked_roster(roster: DataFrame, role: str) -> DataFrame:
    """Roster lines with the NPI as ``role`` sees it."""
    return roster.select(KEY, mask_npi(F.col("npi"), role).alias("npi"))


def masked_accounts(accounts: DataFrame, role: str) -> DataFrame:
    """Account lines with the email address as ``role`` sees it."""
    return accounts.select(KEY, mask_email(F.col("email_address"), role).alias("email_address"))


def filter_by_grants(df: DataFrame, role: str, grants: Iterable[tuple[str, str]] = DEFAULT_GRANTS) -> DataFrame:
    """Rows whose business unit is granted to ``role``; the admin role sees every row.

    The grants list is a small parameter, so it is broadcast into a semi join.
    """
    if role == ADMIN_ROLE:
        return df
    granted = [(r, bu) for r, bu in grants if r == role]
    if not granted:
        return df.where(F.lit(False))
    units = (df.sparkSession.createDataFrame(granted, GRANT_SCHEMA)
             .select(F.col("business_unit_id").alias("_unit")).distinct())
    return df.join(F.broadcast(units), df.business_unit_id == units._unit, "left_semi")


def governed_subscriber_view(subscriber: DataFrame, role: str,
                             grants: Iterable[tuple[str, str]] = DEFAULT_GRANTS) -> DataFrame:
    """The bound row filter, then the bound NPI mask, with the NPI tagged as personal data."""
    scoped = filter_by_grants(subscriber, role, grants)
    cols = [mask_npi(F.col("npi"), role).alias("npi", metadata={"classification": PII}) if c == "npi"
            else F.col(c) for c in subscriber.columns]
    return scoped.select(*cols)


def governed_tables(raw_roster: DataFrame, raw_accounts: DataFrame, subscriber: DataFrame, dim_subscriber: DataFrame, role: str,
                    grants: Iterable[tuple[str, str]] = DEFAULT_GRANTS) -> dict[str, tuple[DataFrame, str]]:
    """Every policy-bound table whole, as ``role`` may see it, with the name of its masked column.

    Column ``_stored`` keeps the value before masking; drop it before handing a table out.
    """
    def shown(table: DataFrame, column: str, mask) -> tuple[DataFrame, str]:
        value = mask(F.col(column), role).alias(column, metadata={"classification": PII})
        return table.select(*[value if c == column else F.col(c) for c in table.columns], F.col(column).alias("_stored")), column
    return {
        "raw_hcp_subscriber": shown(raw_roster, "npi", mask_npi),
        "raw_subscribers": shown(raw_accounts, "email_address", mask_email),
        "subscriber": shown(filter_by_grants(subscriber, role, grants), "npi", mask_npi),
        "dim_subscriber": shown(dim_subscriber, "npi", mask_npi),
    }


def policy_coverage(spark: SparkSession, bindings: Iterable[tuple[str, str, str]] = DEFAULT_BINDINGS,
                    required: Iterable[tuple[str, str, str]] = REQUIRED_BINDINGS) -> DataFrame:
    """Every distinct binding in force or required, and whether it is attached."""
    bound = spark.createDataFrame(list(bindings), BINDING_SCHEMA).distinct().withColumn("_bound", F.lit(True))
    needed = spark.createDataFrame(list(required), BINDING_SCHEMA).distinct()
    keys = ["table_name", "column_name", "policy_name"]
    return (bound.join(needed, keys, "full_outer")
            .select(*keys, F.coalesce(F.col("_bound"), F.lit(False)).alias("attached")))


def anonymize_unsubscribed(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """The roster with the NPI replaced by 'ANONYMIZED' on every line whose key has an Unsubscribed account.

    Only the NPI is erased; names and email addresses stay, so this is not a
    full erasure. Idempotent.
    """
    marked = (accounts.where(F.col(KEY).isNotNull() & (F.col("subscriber_status") == F.lit(UNSUBSCRIBED)))
              .select(F.col(KEY).alias("_unsub_key")).distinct())
    joined = roster.join(marked, roster[KEY] == marked["_unsub_key"], "left")
    cols = [F.when(F.col("_unsub_key").isNotNull(), F.lit(ANONYMIZED)).otherwise(F.col("npi")).alias("npi")
            if c == "npi" else F.col(c) for c in roster.columns]
    return joined.select(*cols)
