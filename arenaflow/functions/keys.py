"""Surrogate keys of the modelling layer: lower-case hex MD5 of '/'-joined parts.

A key is NULL when any part is NULL (concat, not concat_ws, which would skip
NULL parts and silently change keys).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column | str) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit("/"))
        pieces.append(c.cast("string"))
    return F.md5(F.concat(*pieces))


def window_text(ts: Column | str) -> Column:
    """Window start as text for window_key, e.g. 2026-03-02 10:00:10+00."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd HH:mm:ssx")


def event_key() -> Column:
    return surrogate_key("namespace", "run_id", "event_id")


def player_match_key() -> Column:
    return surrogate_key("namespace", "run_id", "match_id", "player_id")


def server_key() -> Column:
    return surrogate_key("namespace", "run_id", "server_id")


def session_key() -> Column:
    return surrogate_key("namespace", "run_id", "server_id", "player_id", "session_id")


def window_key() -> Column:
    return surrogate_key("namespace", "run_id", "server_id", window_text("window_start"))
