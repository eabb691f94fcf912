"""License notices in documents: MinHash bands retrieve templates for windows of a text, exact containment verifies them."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.common import small_side, table
from arenaflow.llm.windows import shingles
from arenaflow.session import stage

GNU = {"GPL": ("General", ["1", "2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
GNU_VERSIONS = [(f"{short}-{v if '.' in v else v + '.0'}", f"GNU {name} Public License", v) for short, (name, versions) in GNU.items() for v in versions]
GNU_VERSIONS.append(("LGPL-2.0", "GNU Library General Public License", "2"))
# Creative Commons licenses, version 4.0, by the short and the long form of their conditions.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Common notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    *((f"{spdx}-only", f"This work is licensed under the {name}, version {v}.") for spdx, name, v in GNU_VERSIONS),
    *((f"{spdx}-only", f"under the terms of the {name} version {v} as published by the Free Software Foundation") for spdx, name, v in GNU_VERSIONS),
    *((f"{spdx}-or-later", f"under the terms of the {name} as published by the Free Software Foundation, either version {v} of the License")
      for spdx, name, v in GNU_VERSIONS),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in COMMONS),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in COMMONS.items()),
]
PLACE = ["doc_id", "content", "template"]
BANDS, BAND_ROWS = 16, 2  # a window with 0.8 of a template's shingles shows no whole band in one of ten million cases


def licensed(docs: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """Find license templates(license, text) in docs(doc_id, text).

    Returns one row per document and license: doc_id, license, the first place of the best matching
    template (start_shingle, counted from 0) and containment, the share of that template's distinct
    five-word shingles that a window of its length holds, at least `least`. Windows overlap, and every
    one counts in which a band of the template's MinHash is whole: with a share c held, that fails with
    probability (1 - c^BAND_ROWS)^BANDS. Where
    templates match the same words, the one that explains most of them is kept, so a notice is not also
    reported as a similar license. Texts without words match nothing, a template with fewer than five
    words only a text with the same words. Repeated doc_ids count as one document; null ids and licenses
    are kept as null.
    """
    own = templates.select("license", shingles(F.col("text")).alias("own")).where(F.size("own") > 0)
    marks = stage(own.select(F.xxhash64("license", "own").alias("template"), "license", F.size("own").alias("n"),
                             F.size(F.array_distinct("own")).alias("size"), F.explode(F.array_distinct("own")).alias("hash")).distinct(), "marks")
    marks = stage(marks.join(_bands(marks), ["template", "hash"], "left"), "banded-marks")
    words = docs.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(shingles(F.col("text"))).alias("at", "hash"))
    hits = stage(words.join(small_side(marks), "hash"), "hits")
    places = stage(_places(hits, least), "places")

    # Places and hits meet in stretches of a template's length; a place reaches into two of them.
    reach = places.withColumn("stretch", F.explode(F.array(F.floor(F.col("start") / F.col("n")), F.floor(F.col("start") / F.col("n")) + 1)))
    at = hits.select(*(F.col(c).alias(f"hit_{c}") for c in PLACE), "at", F.floor(F.col("at") / F.col("n")).alias("hit_stretch")).distinct()
    same = F.col("stretch") == F.col("hit_stretch")
    for c in PLACE:
        same = same & F.col(c).eqNullSafe(F.col(f"hit_{c}"))
    held = reach.join(at, same).where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + F.col("n")))
    rank = F.struct("held", "containment")
    best = F.max(rank).over(Window.partitionBy("doc_id", "content", "at"))
    kept = (held.withColumn("best", (best == rank).cast("int")).groupBy(*PLACE, "license", "start", "containment")
            .agg(F.avg("best").alias("share")).where("share >= 0.5"))
    return (kept.groupBy("doc_id", "license")
            .agg(F.max_by(F.col("start"), F.struct("containment", -F.col("start"))).alias("start_shingle"), F.max("containment").alias("containment")))


def _bands(marks: DataFrame) -> DataFrame:
    """The MinHash of each template in marks(template, hash), as (template, hash, bands).

    Each of BANDS x BAND_ROWS hash functions picks the template's shingle with the smallest value. bands
    lists the bands that a shingle was picked for, each with the number of different shingles in it.
    """
    orders = marks.select("template", "hash", F.explode(F.sequence(F.lit(0), F.lit(BANDS * BAND_ROWS - 1))).alias("order"))
    picked = orders.groupBy("template", "order").agg(F.min_by("hash", F.xxhash64("hash", "order")).alias("hash"))
    rows = picked.select("template", "hash", F.floor(F.col("order") / BAND_ROWS).cast("int").alias("band")).distinct()
    sized = rows.withColumn("whole", F.count("*").over(Window.partitionBy("template", "band")))
    return sized.groupBy("template", "hash").agg(F.collect_list(F.struct("band", "whole")).alias("bands"))


def _retrieved(hits: DataFrame) -> DataFrame:
    """Hits in those stretches of a text where a band of the template is whole.

    The stretches are two template lengths long, and one starts at every template length, so each window
    of a template's length lies within one of them.
    """
    stretch = F.floor(F.col("at") / F.col("n")).cast("int")
    rows = hits.select(*PLACE, "hash", F.inline("bands"), stretch.alias("last"))
    rows = rows.select("*", F.explode(F.array(F.col("last"), F.col("last") - 1)).alias("first"))
    whole = rows.groupBy(*PLACE, "first", "band", "whole").agg(F.count_distinct("hash").alias("held")).where("held = whole")
    found = whole.select(*(F.col(c).alias(f"found_{c}") for c in PLACE), F.explode(F.array(F.col("first"), F.col("first") + 1)).alias("stretch"))
    same = stretch == F.col("stretch")
    for c in PLACE:
        same = same & F.col(c).eqNullSafe(F.col(f"found_{c}"))
    return hits.join(found.distinct(), same, "left_semi")


def _places(hits: DataFrame, least: float) -> DataFrame:
    """Windows that hold more of a template than those beside them, and at least the share `least`.

    A shingle counts once in a window, at its last occurrence there. So each hit counts for one range of
    window starts, and a running sum over the ends of these ranges gives the count of every window.
    """
    following = F.lead("at").over(Window.partitionBy(*PLACE, "hash").orderBy("at"))
    first = F.greatest(F.lit(0), F.col("at") - F.col("n") + 1)
    after = F.greatest(F.lit(0), F.least(F.col("at"), F.col("following") - F.col("n")) + 1)
    ends = _retrieved(hits).withColumn("following", following).select(*PLACE, "license", "n", "size", F.inline(F.array(
        F.struct(first.alias("start"), F.lit(1).alias("change")), F.struct(after.alias("start"), F.lit(-1).alias("change")))))
    steps = ends.groupBy(*PLACE, "license", "n", "size", "start").agg(F.sum("change").alias("change")).where("change <> 0")
    order = Window.partitionBy(*PLACE).orderBy("start")
    counted = steps.withColumn("held", F.sum("change").over(order)).withColumn("next", F.lead("start").over(order))
    peak = (F.col("change") > 0) & (F.lead("change").over(order) < 0)
    return (counted.withColumn("peak", peak).withColumn("containment", F.col("held") / F.col("size"))
            .where(F.col("peak") & (F.col("containment") >= least))
            .select(*PLACE, "license", "n", "held", "containment", (F.col("next") - 1).cast("int").alias("start")))


def known_templates() -> list[tuple[str, str]]:
    """The common notices and the whole license texts, each with its SPDX identifier."""
    texts = [f for f in resources.files("arenaflow.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return NOTICES + sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and texts found in every document."""
    return licensed(table(spark, folder, "documents").select("doc_id", "text"), spark.createDataFrame(known_templates(), "license string, text string"))
