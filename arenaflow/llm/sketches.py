"""Document fingerprints that keep a fixed fraction of all shingle hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.windows import once, shingles

FRACTION = 1 / 8


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """Sorted distinct five-word shingle hashes below a fixed fraction of the hash range.

    The threshold is the same for all texts, so sketches merge by union and two of them are comparable
    however unequal the texts. A text of so few shingles that none is below it keeps its smallest hash,
    which a merge may drop again. Null and empty texts have an empty sketch.
    """
    limit = int(fraction * 2**64) - 2**63
    kept = once(shingles(text), lambda all_: F.when(F.exists(all_, lambda h: h < limit), F.filter(all_, lambda h: h < limit))
                .when(F.size(all_) > 0, F.array(F.array_min(all_))).otherwise(all_))
    return F.sort_array(F.array_distinct(kept))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the larger has; 1 for two empty sketches."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def text_form(hashes: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def compared(versions: DataFrame) -> DataFrame:
    """Fingerprint each text of versions(doc_id, text, edited, next_text) and its edited version.

    near_edited tells how alike the fingerprints of the text and its edited version are, near_next how
    alike those of the text and another document's are. Null texts count as empty; every row is kept.
    """
    texts = versions.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "next_text")))
    sketched = texts.select("*", *(sketch(F.col(c)).alias(f"{c}_sketch") for c in ("text", "edited", "next_text")))
    own, edited, following = (F.col(f"{c}_sketch") for c in ("text", "edited", "next_text"))
    return sketched.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        text_form(own).alias("fingerprint"), text_form(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"))
