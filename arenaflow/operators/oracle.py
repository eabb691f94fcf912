"""Reference SQL (DuckDB dialect) stating what some queries return, over
views named like the input tables. Used to test those queries."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STATED = ("committed_lag", "checkpoint_health", "batch_status", "metric_rollups", "ingest_series", "latest_metrics",
          "counter_rate")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    clean = (SQL_DIR / "clean_metric_samples.sql").read_text()
    clean_body = "\n".join(line for line in clean.splitlines() if not line.startswith("--"))
    return text.replace("{clean_metric_samples}", clean_body)


def reference_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in STATED}
