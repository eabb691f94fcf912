"""Exact continuous percentiles that survive hot groups.

A sketch of each group brackets the wanted rank first. Values below the
bracket are only counted and those above it left out, so that of a group
holding a third of all observations a few thousandths are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.session import stage

ACCURACY = 10_000  # a sketched rank is off by at most n / ACCURACY
MARGIN = 0.002  # the bracket reaches so far to either side of p, 20 times the sketch's error
SMALL = 10_000  # groups up to this size, where the margin is a few rows, are sorted whole


def exact_percentile(df: DataFrame, groups: Sequence[str], value: str, p: float, out: str,
                     count_out: str | None = None, small: int = SMALL) -> DataFrame:
    """Per group: the p-th continuous percentile of value, interpolating
    linearly at position p x (n - 1) of the sorted values (repeats kept).

    Rows are counted first. Groups of up to `small` values are aggregated whole; only larger ones are
    bracketed.
    """
    values = df.filter(F.col(value).isNotNull()).select(*groups, value)
    large = stage(values.groupBy(*groups).agg(F.count("*").alias("_n")).where(F.col("_n") > small), "large-groups")
    count = [F.count("*").alias(count_out)] if count_out else []

    def whole(part: DataFrame) -> DataFrame:
        return part.groupBy(*groups).agg(F.percentile(value, F.lit(p)).cast("double").alias(out), *count)

    if large.isEmpty():
        return whole(values)
    same = reduce(and_, (F.col(f"v.{g}").eqNullSafe(F.col(f"l.{g}")) for g in groups))

    def part(how: str) -> DataFrame:
        return values.alias("v").join(large.alias("l"), same, how).select("v.*")

    return whole(part("left_anti")).unionByName(_bracketed(part("left_semi"), groups, value, p, out, count_out))


def _bracketed(values: DataFrame, groups: Sequence[str], value: str, p: float, out: str, count_out: str | None) -> DataFrame:
    """exact_percentile of large groups."""
    sketch = F.percentile_approx(value, [max(0.0, p - MARGIN), min(1.0, p + MARGIN)], ACCURACY)
    bounds = values.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(
        F.count("*").alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"), sketch.alias("_q")
    ).withColumns({
        "_low": F.when(F.lit(p > MARGIN), F.col("_q")[0]).otherwise(F.col("_min")),
        "_high": F.when(F.lit(p < 1 - MARGIN), F.col("_q")[1]).otherwise(F.col("_max")),
    })
    same = reduce(and_, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups))
    near = values.join(bounds, same).filter(F.col(value) <= F.col("_high"))
    # All values below the bracket become one NULL entry, which sorts first and carries their count.
    kept = F.when(F.col(value) >= F.col("_low"), F.col(value)).alias(value)
    counted = near.groupBy(*groups, "_n", kept).agg(F.count("*").alias("_c"))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select(*groups, value, "_c", "_n", F.sum("_c").over(ordered).alias("_cum"))
    pos = F.lit(p) * (F.col("_n") - 1)
    lo, hi = F.floor(pos), F.ceil(pos)

    def holds(rank):
        return (F.col("_cum") - F.col("_c") <= rank) & (rank < F.col("_cum"))

    agg = ranked.groupBy(*groups).agg(
        F.max(F.when(holds(lo), F.col(value))).alias("_lo"),
        F.max(F.when(holds(hi), F.col(value))).alias("_hi"),
        F.max(pos - lo).alias("_frac"),
        F.max("_n").alias("_n"),
    )
    result = (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).cast("double")
    cols = [*groups, result.alias(out)]
    if count_out:
        cols.append(F.col("_n").cast("bigint").alias(count_out))
    return agg.select(*cols)


def _values_at_ranks(values: DataFrame, ranks: list[int], bins: int, small: int) -> list[float]:
    """The values at the given 0-based ranks of the sorted column v, found by narrowing.

    While more than `small` candidates remain, they are cut into `bins`
    equal-width buckets and only the buckets holding the ranks are kept, the
    ranks becoming ranks inside them. Each pass reads the survivors once for
    their count and range and once for at most `bins` bucket counts; the last
    pass returns at most `small` (value, count) pairs. No group ever holds all
    the values.
    """
    n, low, high = values.agg(F.count("*"), F.min("v"), F.max("v")).first()
    if low == high:
        return [low for _ in ranks]
    if n <= small:
        found, seen = {}, 0
        for row in values.groupBy("v").agg(F.count("*").alias("c")).orderBy("v").collect():
            for r in ranks:
                if r not in found and r < seen + row["c"]:
                    found[r] = row["v"]
            seen += row["c"]
        return [found[r] for r in ranks]
    width = (high - low) / bins
    bucket = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(bucket.alias("b")).agg(F.count("*").alias("c")).orderBy("b").collect()
    homes: dict[int, list[int]] = {}
    seen = 0
    starts = {}
    for row in counts:
        for r in ranks:
            if seen <= r < seen + row["c"]:
                homes.setdefault(row["b"], []).append(r)
                starts[row["b"]] = seen
        seen += row["c"]
    result = {}
    for b, rs in homes.items():
        inner = _values_at_ranks(values.filter(bucket == b), [r - starts[b] for r in rs], bins, small)
        result.update(dict(zip(rs, inner)))
    return [result[r] for r in ranks]


def global_percentile(df: DataFrame, value: str, p: float, bins: int = 4096, small: int = 10_000) -> float | None:
    """Exact continuous percentile of one column over all rows, interpolating
    at p x (n - 1); None when there are no values.

    For a single group, where a grouped aggregate would hold every value in
    one task: the two ranks are found by narrowing equal-width buckets.
    """
    values = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    pos = p * (n - 1)
    lo = int(pos // 1)
    if pos == lo:
        return _values_at_ranks(values, [lo], bins, small)[0]
    low_value, high_value = _values_at_ranks(values, [lo, lo + 1], bins, small)
    return low_value + (pos - lo) * (high_value - low_value)
