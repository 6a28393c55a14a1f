"""The campaign funnel as data: checkpoints, loss reasons, brands and gate rules.

A new checkpoint, reason or eligibility rule is a change to these tables, not
to the jobs that evaluate them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

UNKNOWN_KEY = -1
UNKNOWN_MEMBER = "UNKNOWN"

# Checkpoint dimension rows:
# (checkpoint_key, checkpoint_id, checkpoint_name, funnel_stage, step_sequence, built_from)
CHECKPOINTS = [
    (-1, "UNKNOWN", "Unknown Checkpoint", "UNKNOWN", None, "n/a"),
    (1, "CP_001", "DE_Entry", "AUTOMATION_STUDIO", 0, "SILVER.SUBSCRIBER (as landed)"),
    (2, "CP_002", "Consent_DNC_Filter", "AUTOMATION_STUDIO", 1,
     "SILVER.SUBSCRIBER (CONSENT_STATUS / DO_NOT_CONTACT_FLAG)"),
    (3, "CP_003", "Specialty_Eligibility_Filter", "AUTOMATION_STUDIO", 2, "SILVER.SUBSCRIBER (SPECIALTY)"),
    (4, "CP_004", "Tier_Engagement_Filter", "AUTOMATION_STUDIO", 3, "SILVER.SUBSCRIBER (HCP_TIER)"),
    (5, "CP_005", "Final_Send_Ready_Filter", "AUTOMATION_STUDIO", 4, "SILVER.SUPPRESSION_STATE"),
    (6, "CP_006", "Journey_Entry", "JOURNEY", 5, "SILVER.JOURNEY_STATUS"),
    (7, "CP_007", "Outreach_Attempt", "OUTREACH", 6, "SILVER.OUTREACH_ATTEMPT"),
    (8, "CP_008", "Contact_Outcome", "CONTACT", 7, "SILVER.OUTREACH_EVENT"),
    (9, "CP_009", "Post_Contact_Engagement", "ENGAGEMENT", 8, "SILVER.OUTREACH_EVENT"),
]

# Reason dimension rows:
# (reason_key, reason_code, reason_description, reason_category, is_intentional,
#  responsible_party, responsible_party_type)
REASONS = [
    (-1, "UNKNOWN", "No reason captured", "UNKNOWN", False, "UNASSIGNED", "UNKNOWN"),
    (1, "NO_CONSENT", "ConsentStatus is not Opted-In", "CONSENT", True, "Compliance_Team", "COMPLIANCE_RULE"),
    (2, "DO_NOT_CONTACT", "DoNotContactFlag is set", "CONSENT", True, "Compliance_Team", "COMPLIANCE_RULE"),
    (3, "SPECIALTY_INELIGIBLE", "Specialty not on approved list", "ELIGIBILITY", True, "Brand_Ops",
     "BUSINESS_RULE"),
    (4, "TIER3_LOW_ENGAGEMENT", "Tier 3 HCP with no recent engagement", "ELIGIBILITY", True, "Brand_Ops",
     "BUSINESS_RULE"),
    (5, "DUPLICATE_OR_PRIOR_BOUNCE", "Duplicate record or prior hard bounce on file", "SUPPRESSION", False,
     "Data_Quality_Team", "DATA_QUALITY"),
    (6, "CONTACT_FAILURE", "Email bounced on send", "CONTACT", False, "Deliverability_Team",
     "DELIVERY_BEHAVIOR"),
    (7, "OPT_OUT_AFTER_CONTACT", "HCP unsubscribed after being reached", "ENGAGEMENT", True, "Compliance_Team",
     "COMPLIANCE_RULE"),
]

# Business unit and brand dimension rows:
# (bu_brand_key, business_unit_id, bu_name, brand_id, brand_name)
BU_BRANDS = [
    (-1, "UNKNOWN", "Unknown BU", "UNKNOWN", "Unknown Brand"),
    (1, "BU_PHARMA", "Pharma Business Unit", "BRAND_CARDIOMET", "CardioMet"),
]

# Outcome flags by event status; any other status sets none of them.
PASSED_STATUSES = ("ENTERED", "PASSED", "SENT", "REACHED", "OPENED", "CLICKED")
EXCLUDED_STATUSES = ("EXCLUDED",)
FAILED_STATUSES = ("FAILED", "OPTED_OUT")


@dataclass(frozen=True)
class GateRules:
    """Eligibility rules of the four subscriber gates and the suppression gate.

    Values compare exactly: case, white space and Unicode form matter.
    """

    consent_value: str = "Opted-In"
    do_not_contact_text: str = "TRUE"  # compared with the upper-cased flag, untrimmed
    allowed_specialties: tuple[str, ...] = ("Oncology", "Cardiology", "Endocrinology")
    blocked_tier: str = "Tier3"
    held_status: str = "Held"


@dataclass(frozen=True)
class FunnelSpec:
    """Checkpoints, reasons, brands and rules of one campaign funnel."""

    checkpoints: list = field(default_factory=lambda: list(CHECKPOINTS))
    reasons: list = field(default_factory=lambda: list(REASONS))
    bu_brands: list = field(default_factory=lambda: list(BU_BRANDS))
    rules: GateRules = field(default_factory=GateRules)


DEFAULT_SPEC = FunnelSpec()

# Loss-owning teams with their own loss reports.
COMPLIANCE_TEAM = "Compliance_Team"
BRAND_OPS_TEAM = "Brand_Ops"
