"""Benchmark passages inside documents: MinHash containment search by size class.

A short test item shares almost nothing with a long document as a whole, so
MinHash signatures of the two can't be compared. Items are therefore partitioned
by their number of shingles, and for each size class the document is searched in
overlapping windows a few times as long as the class's items. Windows whose
signature agrees with an item's are candidates; exact shingle containment decides.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shingles import MinHash, distinct, shingle_hashes, text_blocks

#: An item that lies in a window agrees with it in none of 64 hash functions with
#: probability 1e-6, at the least favourable sizes.
HASHES = 64
#: Most items in one broadcast index; more items make more indexes.
INDEX_ITEMS = 50_000
LEAKS = "array<struct<item_id: bigint, containment: double>>"


class ItemIndex:
    """Shingle sets and signatures of at most INDEX_ITEMS items, by size class."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = pa.array([text for _, text in items], pa.string())
        self.hashing = MinHash(HASHES, seed=11)
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        for first, data, offsets in text_blocks(pc.utf8_lower(texts)):
            hashes, begins = shingle_hashes(data, offsets)
            for i in np.flatnonzero(np.diff(begins)):
                self.ids.append(items[first + i][0])
                self.sets.append(distinct(hashes[begins[i] : begins[i + 1]]))
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        signatures = self._signed(np.concatenate([*self.sets, np.zeros(0, np.uint64)]), np.cumsum(sizes) - sizes)
        # An item's minimum is the hash of one of its shingles; only windows that
        # hold such a shingle can agree with the item.
        pivots = [
            own[np.isin(self._signed(own, np.arange(len(own))), signatures[i]).any(axis=1)] for i, own in enumerate(self.sets)
        ]
        self.pivots = distinct(np.concatenate([*pivots, np.zeros(0, np.uint64)]))
        self.shift = np.uint64(64 - max(12, int(len(self.pivots) * 16).bit_length()))
        self.filter = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.filter[self.pivots >> self.shift] = True
        classes = np.frexp(sizes)[1]
        self.classes = {}
        for c in np.unique(classes):
            own = np.flatnonzero(classes == c)
            keys = signatures[own].ravel()
            order = np.argsort(keys, kind="stable")
            self.classes[int(c)] = keys[order], np.repeat(own, HASHES)[order]

    def _signed(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Signatures with the number of the hash function in the upper bits."""
        if not len(starts):
            return np.zeros((0, HASHES), np.uint64)
        return self.hashing.of_runs(hashes, starts).astype(np.uint64) | (np.arange(HASHES, dtype=np.uint64) << np.uint64(32))

    def _candidates(self, hashes: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs where a window of the text agrees with the item."""
        found: set[tuple[int, int]] = set()
        hits = np.flatnonzero(self.filter[hashes >> self.shift])
        hits = hits[np.isin(hashes[hits], self.pivots)]
        if not len(hits):
            return found
        text = np.searchsorted(begins, hits, "right") - 1
        for c, (keys, items) in self.classes.items():
            step = 1 << c  # no item of the class has more shingles
            number = (hits - begins[text]) // step
            windows = np.unique(np.concatenate([np.stack([text, number]), np.stack([text, np.maximum(number - 1, 0)])], axis=1), axis=1)
            starts = begins[windows[0]] + windows[1] * step
            lengths = np.minimum(begins[windows[0] + 1] - starts, 2 * step)
            offsets = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)
            signed = self._signed(hashes[at], offsets)
            lo, hi = np.searchsorted(keys, signed), np.searchsorted(keys, signed, "right")
            for w, j in zip(*np.nonzero(hi > lo), strict=True):
                found.update((int(windows[0][w]), int(i)) for i in items[lo[w, j] : hi[w, j]])
        return found

    def search(self, texts: pa.Array, threshold: float) -> list[list[dict]]:
        """For each text the items of which it contains at least ``threshold``."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not self.sets:
            return out
        for first, data, offsets in text_blocks(pc.utf8_lower(texts)):
            hashes, begins = shingle_hashes(data, offsets)
            best: dict[tuple[int, int], float] = {}
            for text, item in self._candidates(hashes, begins):
                part = float(np.isin(self.sets[item], hashes[begins[text] : begins[text + 1]]).mean())
                if part >= threshold:
                    key = text, self.ids[item]
                    best[key] = max(part, best.get(key, 0.0))
            for (text, item_id), part in sorted(best.items()):
                out[first + text].append({"item_id": item_id, "containment": part})
        return out


def _search_of(index: Broadcast, threshold: float) -> Callable[[Column | str], Column]:
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.value.search(texts, threshold), pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()})))

    return F.arrow_udf(search, LEAKS).asNondeterministic()  # so that it isn't planned twice


def leaked_items(benchmark: DataFrame, threshold: float = 0.8) -> Callable[[Column | str], Column]:
    """A column function: the benchmark items that a text contains.

    ``benchmark`` has item_id (long) and text. An item counts as contained if at
    least ``threshold`` of its distinct 5-word shingles occur in the text, in
    any case. Items
    are indexed in blocks of bounded size, one after another, so any number of
    them works. Items without words or item_id are left out; one of fewer than
    five words is contained only in a text of the same words. Of items that share
    an id the best match counts. Null and empty texts contain nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, -(-2 * items.count() // INDEX_ITEMS))
    spark = benchmark.sparkSession
    searches = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        searches.append(_search_of(spark.sparkContext.broadcast(ItemIndex([tuple(x) for x in own.collect()])), threshold))
    return lambda text: F.concat(*(search(text) for search in searches))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row (doc_id, item_id, containment) for each benchmark item found in a
    document; clean documents have none. Repeated documents each have their rows."""
    leaks = leaked_items(benchmark, threshold)
    return documents.select("doc_id", leaks("text").alias("leaks")).select("doc_id", F.inline("leaks"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    leaks = leaked_items(benchmark, threshold)
    return documents.select("*", leaks("text").alias("__leaks")).where(F.size("__leaks") == 0).drop("__leaks")
