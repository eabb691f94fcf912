"""Every place at which a record breaks the event contract, as a message to its producer.

Bodies are taken apart into rows, one for each place in them, and meet the contract as a small table of
rules. The plan so stays small however many fields the contract has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.contract import Field
from arenaflow.functions import json as J
from arenaflow.operators.validate import KIND_PATTERN

COORDINATES = ["topic", "partition_id", "kafka_offset"]
RULE = ("STRUCT<name: STRING, kind: STRING, pattern: STRING, required: BOOLEAN, low: DOUBLE, high: DOUBLE, exclusive_low: BOOLEAN, "
        "min_items: INT, max_items: INT, item_kind: STRING>")
ITEM_KINDS = {"strings": "string", "numbers": "number", "outcomes": "object"}
# JSON types that each kind of field allows, as patterns of a type signature.
PATTERNS = KIND_PATTERN | {"object": "OBJECT<.*", "event_type": "STRING", "optional": "STRING|VOID"} | dict.fromkeys(ITEM_KINDS, "ARRAY<.*")


def _rule(f: Field) -> tuple:
    low, high = (None if bound is None else float(bound) for bound in (f.low, f.high))
    return (f.name, f.kind, PATTERNS[f.kind], f.kind != "optional", low, high, f.exclusive_low, f.min_items, f.max_items, ITEM_KINDS.get(f.kind))


def rule_table(spark: SparkSession) -> DataFrame:
    """The fields of each kind of object: a payload by its event type, an outcome, and the envelope with and without a player."""
    envelope = [Field("event_type", "event_type") if f.name == "event_type" else f for f in C.ENVELOPE_FIELDS]
    objects = {**C.PAYLOAD_FIELDS, "outcome": C.OUTCOME_FIELDS, "envelope": [*envelope, Field("player_id", "optional")],
               "player envelope": [*envelope, Field("player_id", "string")]}
    rows = [(name, [_rule(f) for f in fields]) for name, fields in objects.items()]
    return spark.createDataFrame(rows, f"object STRING, rules ARRAY<{RULE}>")


def _below(path: Column, key: Column) -> Column:
    """JSON Pointer of an object's key or an array's item."""
    return F.concat(path, F.lit("/"), F.replace(F.replace(key.cast("string"), F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))


def _members(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _rule_of_kind(kind: Column, pattern: Column) -> Column:
    """A rule that asks for a type only."""
    given = {"kind": kind, "pattern": pattern, "required": F.lit(True)}
    names = [part.split(":")[0] for part in RULE[len("STRUCT<"):].split(", ")]
    return F.struct(*[given.get(n, F.lit(None)).alias(n) for n in names]).cast(RULE)


def _fields(objects: DataFrame, rules: DataFrame) -> DataFrame:
    """Each object (path, object, v) as its expected fields, absent ones with a NULL v, and its unknown keys."""
    members = objects.join(F.broadcast(rules), "object").withColumn("members", _members(F.col("v")))
    expected = F.transform("rules", lambda r: F.struct(
        _below(F.col("path"), r["name"]).alias("path"), F.try_element_at("members", r["name"]).alias("v"), r.alias("rule")))
    unknown = F.array_except(F.map_keys("members"), F.col("rules.name"))
    others = F.transform(unknown, lambda k: F.struct(
        _below(F.col("path"), k).alias("path"), F.try_element_at("members", k).alias("v"),
        _rule_of_kind(F.lit("unexpected"), F.lit(None)).alias("rule")))
    return members.select(*COORDINATES, F.inline(F.concat(expected, others)))


def _items(fields: DataFrame) -> DataFrame:
    """The items of all arrays among the fields, each with the rule of its own type."""
    arrays = fields.where(F.col("rule.item_kind").isNotNull() & J.is_array(F.col("v")))
    items = arrays.select(*COORDINATES, F.col("path").alias("array"), F.col("rule.item_kind").alias("kind"), F.posexplode(J.as_array(F.col("v"))).alias("i", "v"))
    patterns = F.create_map(*[F.lit(x) for kind in ITEM_KINDS.values() for x in (kind, PATTERNS[kind])])
    return items.select(*COORDINATES, _below(F.col("array"), F.col("i")).alias("path"), "v",
                        _rule_of_kind(F.col("kind"), patterns[F.col("kind")]).alias("rule"))


def _problem(v: Column, rule: Column) -> Column:
    """What is wrong with one value, NULL when it keeps its rule."""
    kind = rule["kind"]
    size = (F.when(kind.isin("int", "const_int"), J.as_long(v).cast("double")).when(kind == "number", J.as_double(v)))
    length = F.size(J.as_array(v))
    outside = (F.when(kind.isin("int", "const_int", "number"), size.isNull() | (size < rule["low"]) | (size > rule["high"])
                      | (rule["exclusive_low"] & (size == rule["low"])))
               .when(kind == "nonempty", J.as_string(v) == "")
               .when(kind == "const_true", J.as_string(v) != "true")
               .when(kind == "event_type", ~J.as_string(v).isin(*C.EVENT_TYPES))
               .when(kind.isin(*ITEM_KINDS), (length < rule["min_items"]) | (length > rule["max_items"])))
    return (F.when(kind == "unexpected", F.lit("unexpected"))
            .when(v.isNull(), F.when(rule["required"], F.lit("missing")))
            .when(~F.rlike(J.jtype(v), F.concat(F.lit(r"(?s)\A(?:"), rule["pattern"], F.lit(r")\z"))), F.lit("type"))
            .when(outside, F.lit("value")))


def contract_violations(wire: DataFrame) -> DataFrame:
    """One row per record rejected for its schema and place that breaks the contract.

    wire holds checked wire rows, stored beforehand, as they are read several times. path is a JSON
    Pointer, empty for the whole body. problem is 'missing', 'unexpected', 'type' or 'value'. Nothing is
    reported within a faulty place, except for items of an array of the wrong length. Without a known event
    type, neither the payload's fields nor a null or absent player are judged.
    """
    rules = rule_table(wire.sparkSession)
    doc = wire.where("reason = 'schema'").select(*COORDINATES, F.try_parse_json("body").alias("doc"))
    named = doc.withColumn("event_type", F.try_variant_get("doc", "$.event_type", "string")).withColumn("payload", F.try_variant_get("doc", "$.payload", "variant"))
    envelope = F.when(F.col("event_type").isin(*C.PLAYER_REQUIRED), "player envelope").otherwise("envelope")
    objects = named.select(*COORDINATES, F.inline(F.array(
        F.struct(F.lit("").alias("path"), envelope.alias("object"), F.col("doc").alias("v")),
        F.struct(F.lit("/payload").alias("path"), F.when(F.col("event_type").isin(*C.EVENT_TYPES), F.col("event_type")).alias("object"), F.col("payload").alias("v")))))
    fields = _fields(objects.where(J.is_object(F.col("v"))), rules)
    items = _items(fields)
    outcomes = items.where((F.col("rule.kind") == "object") & J.is_object(F.col("v"))).select(*COORDINATES, "path", F.lit("outcome").alias("object"), "v")
    whole = doc.where(~J.is_object(F.col("doc"))).select(
        *COORDINATES, F.lit("").alias("path"), F.col("doc").alias("v"), _rule_of_kind(F.lit("object"), F.lit(PATTERNS["object"])).alias("rule"))
    places = fields.unionByName(items).unionByName(_fields(outcomes, rules)).unionByName(whole)
    found = places.select(*COORDINATES, "path", _problem(F.col("v"), F.col("rule")).alias("problem")).where("problem is not null")
    producer = F.try_variant_get("doc", "$.producer_id", "variant")
    producers = doc.select(*COORDINATES, F.when(J.is_string(producer), J.as_string(producer)).alias("producer_id"))
    return found.join(producers, COORDINATES).select(*COORDINATES, "path", "problem", "producer_id")
