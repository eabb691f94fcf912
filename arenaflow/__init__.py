"""arenaflow: game and server telemetry analytics on Spark.

Records from the four source topics become canonical facts (decode, validate,
deduplicate, flag excessively late events). Curated relations, dashboard
marts, data-quality tests, metrics and maintenance jobs are all DataFrame
functions over those facts, so Catalyst plans each one as a whole.
"""

from arenaflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
