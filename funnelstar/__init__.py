"""Outreach funnel analytics on Spark.

Loads delivered audience and email-platform extracts, conforms them, passes
every provider through a chain of eligibility and delivery checkpoints and
records who dropped out, where, why and which team owns the loss, as a star
schema with reports, reconciliation, governance and health checks on top.
"""

from funnelstar.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
