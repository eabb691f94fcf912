"""Record validation as column expressions over wire rows.

Each body is parsed once to VARIANT. Its JSON type signature
(schema_of_variant: keys sorted, one type per value) is matched against a
pattern generated from the contract's rule table for the record's event
type, which checks every key, every JSON type and that no other key exists.
All fields are then extracted in one typed struct, so ranges, sizes and the
payload rules are plain comparisons. The first failing rule in contract
order is the record's reason code; everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.contract import Field

# JSON type names in a variant signature.
_INT = r"(?:TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))"
_NUM = r"(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"
KIND_PATTERN = {
    "string": "STRING",
    "nonempty": "STRING",
    "bool": "BOOLEAN",
    "const_true": "BOOLEAN",
    "int": _INT,
    "const_int": _INT,
    "number": _NUM,
    "strings": "ARRAY<STRING>",
    "numbers": f"ARRAY<{_NUM}>",
}
_KIND_DDL = {
    "string": "STRING", "nonempty": "STRING", "bool": "BOOLEAN", "const_true": "BOOLEAN", "int": "BIGINT",
    "const_int": "BIGINT", "number": "DOUBLE", "strings": "ARRAY<STRING>", "numbers": "ARRAY<DOUBLE>",
}


def _object_pattern(entries: list[tuple[str, str, bool]]) -> str:
    """Signature pattern of an object with exactly these (key, type, optional) entries."""
    out = ""
    for key, pattern, optional in sorted(entries):
        if optional:
            if not out:
                raise ValueError("an optional key cannot sort first")
            out += f"(?:, {key}: {pattern})?"
        else:
            out += (", " if out else "") + f"{key}: {pattern}"
    return f"OBJECT<{out}>"


def _field_pattern(f: Field) -> str:
    if f.kind == "outcomes":
        inner = _object_pattern([(o.name, KIND_PATTERN[o.kind], False) for o in C.OUTCOME_FIELDS])
        return f"ARRAY<{inner}>"
    return KIND_PATTERN[f.kind]


def signature_pattern(event_type: str) -> str:
    """Anchored pattern of every valid document signature of an event type."""
    payload = _object_pattern([(f.name, _field_pattern(f), False) for f in C.PAYLOAD_FIELDS[event_type]])
    entries = [(f.name, payload if f.name == "payload" else _field_pattern(f), False) for f in C.ENVELOPE_FIELDS]
    if event_type in C.PLAYER_REQUIRED:
        entries.append(("player_id", "STRING", False))
    else:
        entries.append(("player_id", "(?:STRING|VOID)", True))
    return r"\A" + _object_pattern(entries) + r"\z"


def _payload_union() -> dict[str, Field]:
    fields: dict[str, Field] = {}
    for group in C.PAYLOAD_FIELDS.values():
        for f in group:
            fields.setdefault(f.name, f)
    return fields


def _check_ddl() -> str:
    """Struct type extracting every envelope and payload field for checking."""
    payload = []
    for name, f in _payload_union().items():
        if f.kind == "outcomes":
            ddl = "ARRAY<STRUCT<" + ", ".join(f"{o.name}: {_KIND_DDL[o.kind]}" for o in C.OUTCOME_FIELDS) + ">>"
        else:
            ddl = _KIND_DDL[f.kind]
        payload.append(f"{name}: {ddl}")
    env = [f"{f.name}: {_KIND_DDL[f.kind]}" for f in C.ENVELOPE_FIELDS if f.name != "payload"]
    return "STRUCT<" + ", ".join(env + ["player_id: STRING", "payload: STRUCT<" + ", ".join(payload) + ">"]) + ">"


CHECK_DDL = _check_ddl()


def _bounds(x: Column, f: Field) -> Column:
    ok = x.isNotNull()
    if f.low is not None:
        ok = ok & ((x > F.lit(f.low)) if f.exclusive_low else (x >= F.lit(f.low)))
    if f.high is not None:
        ok = ok & (x <= F.lit(f.high))
    return ok


def _value_ok(x: Column, f: Field) -> Column:
    """Ranges, sizes and constants of one field whose JSON type already matched."""
    if f.kind in ("string", "bool"):
        return x.isNotNull()
    if f.kind == "nonempty":
        return F.length(x) >= 1
    if f.kind == "const_true":
        return x == F.lit(True)
    if f.kind in ("int", "const_int", "number"):
        return _bounds(x, f)
    if f.kind in ("strings", "numbers", "outcomes"):
        ok = x.isNotNull()
        if f.min_items is not None:
            ok = ok & (F.size(x) >= f.min_items)
        if f.max_items is not None:
            ok = ok & (F.size(x) <= f.max_items)
        if f.kind == "outcomes":
            for o in C.OUTCOME_FIELDS:
                values = x.getField(o.name)
                ok = ok & (F.size(F.array_compact(values)) == F.size(x))
                if o.low is not None:
                    ok = ok & (F.array_min(values) >= F.lit(o.low))
                if o.high is not None:
                    ok = ok & (F.array_max(values) <= F.lit(o.high))
            return ok
        return ok & (F.size(F.array_compact(x)) == F.size(x))
    raise ValueError(f"unknown field kind {f.kind}")


def schema_ok(sig: Column, e: Column) -> Column:
    """The document satisfies the version-1 contract: keys, JSON types,
    ranges, sizes and constants. sig is its signature, e its CHECK_DDL struct."""
    etype = e.getField("event_type")
    envelope = F.lit(True)
    for f in C.ENVELOPE_FIELDS:
        if f.name not in ("payload", "event_type"):
            envelope = envelope & _value_ok(e.getField(f.name), f)
    by_type = None
    for name, fields in C.PAYLOAD_FIELDS.items():
        pred = sig.rlike(signature_pattern(name))
        for f in fields:
            pred = pred & _value_ok(e.getField("payload").getField(f.name), f)
        by_type = F.when(etype == name, pred) if by_type is None else by_type.when(etype == name, pred)
    return F.coalesce(by_type.otherwise(F.lit(False)) & envelope, F.lit(False))


def _instant_ok(text: Column) -> Column:
    return F.coalesce(text.rlike(C.INSTANT_PATTERN) & F.try_to_timestamp(text).isNotNull(), F.lit(False))


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant with zone as a timestamp; NULL otherwise."""
    return F.when(_instant_ok(text), F.try_to_timestamp(text))


def expected_topic(event_type: Column) -> Column:
    out = None
    for name, topic in C.EVENT_TOPICS.items():
        out = F.when(event_type == name, F.lit(topic)) if out is None else out.when(event_type == name, F.lit(topic))
    return out


MAX_INT = 2**31 - 1  # what the stored payload's whole numbers can hold


def _fails(pred_ok: Column) -> Column:
    """A rule fails unless its predicate is true; NULL counts as failure."""
    return ~F.coalesce(pred_ok, F.lit(False))


def reason(sig: Column, e: Column) -> Column:
    """Reason code of the first failing rule, NULL when the record is valid.

    Needs the wire columns namespace, body, topic and ingested_at; sig is the
    document's type signature (NULL when the body is not one JSON value) and
    e its fields as a CHECK_DDL struct.
    """
    etype = e.getField("event_type")
    p = e.getField("payload")
    body_units = F.octet_length(F.encode(F.col("body"), "UTF-16BE")) / 2

    outcomes = p.getField("outcomes")
    n = F.size(outcomes)
    placements = outcomes.getField("placement")
    players = outcomes.getField("player_id")
    outcomes_ok = (
        (F.array_max(placements) <= n)
        & (F.size(F.array_distinct(placements)) == n)
        & (F.size(F.array_distinct(players)) == n)
    )
    kills = F.aggregate(outcomes.getField("kills"), F.lit(0).cast("bigint"), lambda acc, k: F.try_add(acc, k))
    ids = p.getField("expected_event_ids")
    n_ids = F.size(F.array_distinct(ids))
    manifest_ok = (
        (kills == n - 1)
        & (F.array_max(outcomes.getField("damage")) <= MAX_INT)
        & (n_ids == F.size(ids))
        & (n_ids == p.getField("expected_gameplay_count"))
        & (n_ids == p.getField("gameplay_sequence_max"))
    )
    event_time = e.getField("event_time")
    emitted_at = e.getField("emitted_at")
    ingest_ms = F.unix_millis(F.col("ingested_at"))

    def ahead(t: Column) -> Column:
        return F.unix_millis(F.try_to_timestamp(t)) > ingest_ms + C.MAX_CLOCK_AHEAD_MS

    identity = e.getField("run_id").rlike(C.IDENTITY_PATTERN) & e.getField("event_id").rlike(C.IDENTITY_PATTERN)
    return (
        F.when(_fails(F.col("namespace").rlike(C.NAMESPACE_PATTERN)), F.lit("invalid_namespace"))
        .when(body_units > C.MAX_BODY_UNITS, F.lit("too_large"))
        .when(sig.isNull(), F.lit("malformed_json"))
        .when(~schema_ok(sig, e), F.lit("schema"))
        .when(_fails(identity), F.lit("invalid_identity"))
        .when(_fails(expected_topic(etype) == F.col("topic")), F.lit("wrong_topic"))
        .when(
            (etype == "damage_dealt")
            & _fails(p.getField("health_before") - p.getField("damage") == p.getField("health_after")),
            F.lit("inconsistent_health"),
        )
        .when(
            (etype == "server_sample") & _fails(p.getField("packets_lost") <= p.getField("packets_sent")),
            F.lit("invalid_packet_counts"),
        )
        .when((etype == "server_sample") & (F.array_min(p.getField("latency_ms")) < 0), F.lit("negative_latency"))
        .when(
            etype.isin(*C.SESSION_TYPES) & _fails(p.getField("connected") == (etype != "player_disconnected")),
            F.lit("invalid_session_transition"),
        )
        .when((etype == "match_finished") & _fails(outcomes_ok), F.lit("invalid_outcomes"))
        .when((etype == "match_finished") & _fails(manifest_ok), F.lit("invalid_manifest"))
        .when(_fails(_instant_ok(event_time) & _instant_ok(emitted_at)), F.lit("invalid_timestamp"))
        .when(ahead(event_time) | ahead(emitted_at), F.lit("clock_ahead"))
    )


def with_document(wire: DataFrame) -> DataFrame:
    """Add _sig (type signature) and _e (typed fields) of the body.

    A body must hold exactly one JSON value, with any JSON white space around
    it: syntax errors, repeated keys and further text give NULL. The parser
    stops after the first value, so the body is parsed as the only element of
    an array and as the only field of an object: text that ends the one early
    is an error in the other. Bodies over the size limit are still parsed:
    their event time may advance the watermark although the record is
    rejected.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}")))
    whole = wire.withColumn("_list", listed)
    alone = F.try_variant_get("_list", "$[1]", "variant").isNull() & named.isNotNull()
    whole = whole.withColumn("_v", F.when(alone, F.try_variant_get("_list", "$[0]", "variant")))
    whole = whole.withColumn("_sig", F.schema_of_variant("_v"))
    return whole.withColumn(
        "_e", F.when(F.col("_sig").startswith("OBJECT<"), F.try_variant_get(F.col("_v"), "$", CHECK_DDL))
    ).drop("_v", "_list")


def with_reason(doc: DataFrame) -> DataFrame:
    return doc.withColumn("reason", reason(F.col("_sig"), F.col("_e")))


def usable_event_time() -> Column:
    """Event time that may advance the watermark: an instant with zone at most
    30 s after ingest, from any JSON object body, valid or not; else NULL."""
    et = parse_instant(F.col("_e").getField("event_time"))
    ok = F.unix_millis(et) <= F.unix_millis(F.col("ingested_at")) + C.MAX_CLOCK_AHEAD_MS
    return F.when(ok, et)


def _int(x: Column) -> Column:
    return x.try_cast("int")


def typed_payload(p: Column) -> Column:
    """The checked payload in the facts' payload type (PAYLOAD_DDL)."""
    outcomes = p.getField("outcomes").try_cast("array<struct<player_id: string, kills: int, damage: int, placement: int>>")
    cols = {
        "players": p.getField("players"), "region": p.getField("region"), "map": p.getField("map"),
        "duration_seconds": _int(p.getField("duration_seconds")), "alive": _int(p.getField("alive")),
        "phase": _int(p.getField("phase")), "radius_m": p.getField("radius_m"), "outcomes": outcomes,
        "expected_gameplay_count": _int(p.getField("expected_gameplay_count")),
        "gameplay_sequence_max": _int(p.getField("gameplay_sequence_max")),
        "expected_event_ids": p.getField("expected_event_ids"), "victim_id": p.getField("victim_id"),
        "damage": _int(p.getField("damage")), "health_before": _int(p.getField("health_before")),
        "health_after": _int(p.getField("health_after")), "placement": _int(p.getField("placement")),
        "x": p.getField("x"), "y": p.getField("y"), "session_id": p.getField("session_id"),
        "connected": p.getField("connected"), "cpu_pct": p.getField("cpu_pct"), "memory_pct": p.getField("memory_pct"),
        "latency_ms": p.getField("latency_ms"), "packets_sent": p.getField("packets_sent"),
        "packets_lost": p.getField("packets_lost"), "tick_ms": p.getField("tick_ms"),
        "target_tick_ms": p.getField("target_tick_ms"), "online_players": _int(p.getField("online_players")),
        "incident": p.getField("incident"),
    }
    return F.struct(*[c.alias(k) for k, c in cols.items()])


def event_fields() -> dict[str, Column]:
    """Typed envelope columns and payload of a record, from _e, by name."""
    e = F.col("_e")
    return {
        "run_id": e.getField("run_id"),
        "event_id": e.getField("event_id"),
        "event_type": e.getField("event_type"),
        "match_id": e.getField("match_id"),
        "server_id": e.getField("server_id"),
        "player_id": e.getField("player_id"),
        "sequence": e.getField("sequence"),
        "event_time": F.try_to_timestamp(e.getField("event_time")),
        "emitted_at": F.try_to_timestamp(e.getField("emitted_at")),
        "payload": typed_payload(e.getField("payload")),
    }
