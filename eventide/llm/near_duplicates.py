"""Near-duplicate documents with an LSH forest and exact confirmation.

Every distinct set of word shingles gets a MinHash signature, read in several
orders (trees). Sets that share a long prefix in some order are neighbours. A
crowded region of a tree is told apart by a longer prefix, a sparse one by a
shorter. Neighbourhoods joined together form families, and within a family all
links are confirmed on the full sets, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shingles import MinHash, distinct, shingle_hashes, text_blocks
from eventide.llm.storage import stored

SHALLOW, DEEP = 6, 8
#: Greatest chance that two sets just similar enough share no deep prefix in any tree.
MISSED = 5e-4
#: A region of more sets than this is told apart by the deep prefix.
CROWDED = 256
#: Most sets and most shingles compared in one task, on each side.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 2_000_000


def trees_for(percent: int) -> int:
    """Trees that find sets of this similarity: each has a common prefix with
    probability similarity ** DEEP. Equal sets need no tree."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** DEEP)))


def _fingerprints(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    hashing = MinHash(trees * DEEP)
    salt = np.random.default_rng(3).integers(1, 2**63, (trees, DEEP), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    row = TaskContext.get().partitionId() << 36
    for batch in batches:
        counts = np.zeros(len(batch), np.int64)
        keys: list[bytes | None] = [None] * len(batch)
        prefixes: list[tuple | None] = [(None, None)] * len(batch)
        for first, data, offsets in text_blocks(batch.column("text")):
            hashes, begins = shingle_hashes(data, offsets)
            full = np.flatnonzero(np.diff(begins))
            if not len(full):
                continue
            parts = hashing.of_runs(hashes, begins[full]).reshape(len(full), trees, DEEP) * salt
            deep = np.bitwise_xor.accumulate(parts ^ (parts >> np.uint64(29)), axis=2)
            shallow, deep = deep[:, :, SHALLOW - 1].view(np.int64), deep[:, :, -1].view(np.int64)
            for i, at in enumerate(full):
                own = distinct(hashes[begins[at] : begins[at + 1]])
                counts[first + at] = len(own)
                keys[first + at] = hashlib.md5(own.tobytes()).digest()
                prefixes[first + at] = shallow[i], deep[i]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(row, row + len(batch))),
                batch.column("doc_id"),
                pa.array(counts),
                pa.array(keys, pa.binary()),
                pa.array([x for x, _ in prefixes], pa.list_(pa.int64())),
                pa.array([x for _, x in prefixes], pa.list_(pa.int64())),
            ],
            names=["row", "doc_id", "n_shingles", "set_key", "shallow", "deep"],
        )
        row += len(batch)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full sets of the texts whose set is the one asked for."""
    for batch in batches:
        wanted = batch.column("set_key").to_pylist()
        keep, sets = [], []
        for first, data, offsets in text_blocks(batch.column("text")):
            hashes, begins = shingle_hashes(data, offsets)
            for i in range(len(offsets) - 1):
                own = distinct(hashes[begins[i] : begins[i + 1]]).tobytes()
                if hashlib.md5(own).digest() == wanted[first + i]:
                    keep.append(first + i)
                    sets.append(own)
        rows = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(c) for c in ("node", "family", "blocks")), pa.array(sets, pa.binary())],
            names=["node", "family", "blocks", "shingles"],
        )


def _slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of several slices, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def linked_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Labels of the components that links between the two sides make (between
    all sets when there is one side): label i is the index of a set.

    Two sets are linked if 100 * intersection >= percent * union. Candidates share
    one of their rarest shingles, as many as a link needs at least; sets that
    already are in one component aren't compared again.
    """
    n = len(sets)
    label = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    doc = np.repeat(np.arange(n), sizes)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((token, seen[token], doc))
    token, starts = token[order], np.cumsum(sizes) - sizes
    heads = sizes - (percent * sizes + 99) // 100 + 1
    at = _slices(starts, heads)
    by_token = np.argsort(token[at], kind="stable")
    posting, listed = doc[order][at][by_token], token[at][by_token]
    marks = np.zeros(len(seen), dtype=bool)
    one_side = len(np.unique(side)) < 2
    for i in np.argsort(sizes, kind="stable"):
        own = token[starts[i] : starts[i] + sizes[i]]
        head = own[: heads[i]]
        head = head[seen[head] > 1]
        lo, hi = np.searchsorted(listed, head), np.searchsorted(listed, head, "right")
        near, shared = np.unique(posting[_slices(lo, hi - lo)], return_counts=True)
        fits = (sizes[near] * 100 >= percent * sizes[i]) & ((sizes[near] < sizes[i]) | (sizes[near] == sizes[i]) & (near < i))
        fits &= (label[near] != label[i]) & (one_side | (side[near] != side[i]))
        near = near[fits][np.argsort(-shared[fits], kind="stable")]
        marks[own] = True
        step = 4
        while len(near):
            some, near = near[:step], near[step:]
            common = np.add.reduceat(marks[token[_slices(starts[some], sizes[some])]], np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            for j in some[100 * common >= percent * (sizes[some] + sizes[i] - common)]:
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
            near = near[label[near] != label[i]]
            step *= 4
        marks[own] = False
    return label


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups the texts of ``documents`` (doc_id: long, text: string) that links join.

    Returns per row doc_id, n_shingles, component_id (the smallest doc_id in
    reach) and kept (whether that is its own). A text with fewer than five words
    has its word sequence as its one shingle; null, empty and white-space texts
    have none and link with nothing. Equal sets always share a component, so
    repeated rows do. A row without doc_id is counted, but has no component and
    is kept. Other columns are ignored; an empty table gives an empty result.
    """
    columns = "row long, doc_id long, n_shingles long, set_key binary, shallow array<long>, deep array<long>"
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    trees = trees_for(percent)
    found = stored(rows.mapInArrow(lambda batches: _fingerprints(batches, trees), columns), "near_duplicates/found")
    linkable = found.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    sets = linkable.groupBy("set_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))

    # Regions of the forest, and the families that overlapping regions make.
    prefixes = linkable.groupBy("set_key").agg(F.min("row").alias("node"), F.first("shallow").alias("shallow"), F.first("deep").alias("deep"))
    prefixes = prefixes.select("node", F.inline(F.arrays_zip("shallow", "deep")))
    sizes = prefixes.groupBy("shallow").agg(F.count("*").alias("n")).where("n > 1")
    members = prefixes.join(sizes, "shallow").select("node", F.when(F.col("n") <= CROWDED, F.col("shallow")).otherwise(F.col("deep")).alias("region"))
    members = stored(members, "near_duplicates/members")
    edges = members.join(members.groupBy("region").agg(F.min("node").alias("first")), "region")
    families = connected_components(edges.select(F.col("node").alias("u"), F.col("first").alias("v")))

    # Full sets of the families' texts, compared in blocks.
    nodes = families.select("node", F.col("root").alias("family")).join(found.withColumnRenamed("row", "node"), "node")
    blocks = nodes.groupBy("family").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    nodes = nodes.select("doc_id", "node", "family", "set_key").join(blocks, "family")
    texts = rows.join(nodes, "doc_id").select("node", "family", "blocks", "set_key", "text")
    full = texts.mapInArrow(_shingle_sets, "node long, family long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    full = full.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    full = full.withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        node = group["node"].to_numpy()
        label = linked_sets([np.frombuffer(x, np.uint64) for x in group["shingles"]], group["block"].to_numpy(), percent)
        return pd.DataFrame({"u": node, "v": node[label]})

    confirmed = full.select("node", "family", "block", "lo", "hi", "shingles").groupBy("family", "lo", "hi").applyInPandas(links, "u long, v long")
    roots = connected_components(confirmed)

    # The smallest doc_id of each component, back to every row.
    linked = roots.join(sets, "node")
    least = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = linked.join(least, "root").select("set_key", "component_id")
    component = sets.join(linked, "set_key", "left").select("set_key", F.coalesce("component_id", "least_id").alias("component_id"))
    result = found.select("doc_id", "n_shingles", "set_key").join(component, "set_key", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one document of each group: that of the smallest doc_id.

    Rows that share a doc_id are versions of one document, of which the first by
    text stays if any of them is kept. Rows without doc_id all stay.
    """
    groups = stored(near_duplicate_groups(documents, percent), "near_duplicates/groups")
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    left = documents.join(ids.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    repeated = ids.where("kept AND n > 1").select("doc_id")
    if not repeated.isEmpty():
        first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        versions = left.join(repeated, "doc_id", "left_semi").withColumn("__version", first).where("__version = 1").drop("__version")
        left = left.join(repeated, "doc_id", "left_anti").unionByName(versions)
    return left.select(*documents.columns)
