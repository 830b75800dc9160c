"""Bottom-k fingerprints of documents, in Spark's own functions.

A fingerprint holds the k smallest distinct hashes of a text's word shingles. Two
of them merge into that of both texts together, and estimate how alike the texts
are, how much one holds of the other, and how many shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5
_SPAN = float(2**64)
_ORDER = "PARTITION BY range ORDER BY copy, doc_id NULLS LAST, text"


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """Sorted array of up to ``size`` hashes. A text of fewer than five words has
    one shingle, its word sequence; null, empty and blank texts have none."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # Each shingle joins the hashes of its words; get() is null past the end.
    shingle = lambda h, i: F.xxhash64(*(F.get(h, i + j) for j in range(SHINGLE_WORDS)))
    ends = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    # One-element transform: binds the hashes once for all shingles.
    all_hashes = F.flatten(F.transform(F.array(hashes), lambda h: F.transform(ends, lambda i: shingle(h, i))))
    kept = F.slice(F.sort_array(F.array_distinct(all_hashes)), 1, size)
    return F.when(F.size(words) > 0, kept).otherwise(F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two texts, or two parts of one, taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; 1 for two empty ones."""
    union = merged(a, b, size)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(_SPAN / 2)) / F.lit(_SPAN)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    own = distinct_shingles(a, size)
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / own))


def _with_next_text(documents: DataFrame, rows_each: int = 500, most_ranges: int = 1 << 14) -> DataFrame:
    """doc_id, text and next_text, that of the following document by doc_id; the
    first follows the last. Rows marked ``copy`` only serve the window and are to
    be dropped. Null texts count as empty.

    Documents are dealt into ranges of doc_id, each starting at an existing one.
    A copy of every range's first document is added at the end of the range
    before, so that each range is ordered on its own. Documents that share a
    doc_id follow in order of text; those without one come last.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, first = rows.agg(F.count("*"), F.min("doc_id")).first()
    ranges = max(1, min(most_ranges, n // rows_each))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = sorted({first, *(cuts if ranges > 1 else ())}) if first is not None else [0]
    # Two short searches instead of one long one.
    step = max(1, int(len(cuts) ** 0.5))
    groups = F.array(*(F.array(*map(F.lit, cuts[i : i + step])) for i in range(0, len(cuts), step)))
    outer = F.size(F.filter(F.array(*map(F.lit, cuts[::step])), lambda c: c <= F.col("doc_id")))
    inner = F.size(F.filter(F.get(groups, F.greatest(outer - 1, F.lit(0))), lambda c: c <= F.col("doc_id")))
    placed = rows.withColumn("range", F.when(F.col("doc_id").isNull(), len(cuts) - 1).otherwise((outer - 1) * step + inner - 1))
    heads = placed.where(F.col("doc_id").isin(cuts)) if first is not None else placed
    heads = heads.groupBy("doc_id", "range").agg(F.min("text").alias("text"))
    if first is None:
        heads = heads.orderBy("text").limit(1)
    heads = heads.select("doc_id", "text", F.pmod(F.col("range") - 1, F.lit(len(cuts))).alias("range"), F.lit(True).alias("copy"))
    return placed.withColumn("copy", F.lit(False)).unionByName(heads).withColumn("next_text", F.expr(f"lead(text) OVER ({_ORDER})"))


def fingerprinted_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of its edited text, whose last quarter
    is replaced by as much of the next document's start.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex
    hashes, comma-joined), near_edited and near_next (estimated resemblance to the
    edited text and to the next document).
    """
    rows = _with_next_text(documents).withColumn("own", fingerprint(F.col("text")))
    rows = rows.withColumn("next", F.expr(f"lead(own) OVER ({_ORDER})")).where("NOT copy")
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "own", "next", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", "own", "next", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("changed"))
    text = lambda a: F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), ",")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        text("own").alias("fingerprint"), text("changed").alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
