"""Role-dependent masks for personal data columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles cleared to read personal data in clear (exact, case-sensitive).
PRIVILEGED_ROLES = ("PII_VIEWER", "BRAND_OPS_ADMIN", "ACCOUNTADMIN")
# Role that sees every row whatever the grants say.
ADMIN_ROLE = "ACCOUNTADMIN"
NPI_MASK_PREFIX = "XXXXXXXXXX"


def is_privileged(role: str) -> bool:
    return role in PRIVILEGED_ROLES


def mask_npi(npi: Column, role: str) -> Column:
    """Ten X's and the last four characters (the whole value when shorter)."""
    if is_privileged(role):
        return npi
    return F.when(npi.isNotNull(), F.concat(F.lit(NPI_MASK_PREFIX), F.right(npi, F.lit(4))))


def mask_email(email: Column, role: str) -> Column:
    """First character, '***', then everything from the last '@' on.

    Applies only when an '@' follows the first character; other values, and
    any value holding a line break, are returned unchanged.
    """
    if is_privileged(role):
        return email
    from_end = F.instr(F.reverse(email), "@")
    last_at = F.length(email) - from_end + 1
    maskable = (from_end > 0) & (last_at >= 2) & ~email.contains("\n")
    return F.when(maskable, F.concat(F.substring(email, 1, 1), F.lit("***@"),
                                     F.substring_index(email, "@", -1))).otherwise(email)
