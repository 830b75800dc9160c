"""Packing documents into training sequences of equal length.

Documents are tokenized and counted by length. A linear program over that
histogram finds patterns of lengths that fill a sequence; rounded down, they are
assigned to documents by their rank within each length. What no tight pattern
takes is laid end to end and cut where a sequence is full.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.cutting_stock import patterns
from eventide.llm.storage import stored
from eventide.llm.tokens import word_tokenizer

LENGTH = 4096
END_ID = 2
#: Lengths are rounded up to multiples of this for the linear program.
WIDTH = 16
#: Patterns that leave more of a sequence empty than this aren't used, on average.
MOST_EMPTY = 0.02
TOKENIZER = "word_bpe_49k.json"
#: Most rows, of five numbers each, that are sent to every executor.
BROADCAST_ROWS = 100_000

_PIECES = "part int, row long, doc_id long, start long, length long, doc_tokens long, ids_crc32 long, size int, rank long, ids binary"


def _pieces(tokenizer: str | None):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        end, coder = np.array([END_ID], dtype="<u4").tobytes(), zstandard.ZstdCompressor()
        part, row, ranks = TaskContext.get().partitionId(), 0, [0] * (LENGTH // WIDTH + 1)
        names = [x.split()[0] for x in _PIECES.split(", ")]
        types = [pa.int32(), *[pa.int64()] * 6, pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = words.ids(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * LENGTH):
                    own = ids[at : at + 4 * LENGTH]
                    size = -(-len(own) // (4 * WIDTH))
                    out.append((part, (part << 36) + row, doc_id, at // 4, len(own) // 4, len(ids) // 4, zlib.crc32(own), size, ranks[size], _small(own, coder)))
                    ranks[size] += 1
                    row += 1
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names=names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    return split


def _small(ids: bytes, coder: zstandard.ZstdCompressor) -> bytes:
    """Ids compressed, as 16-bit numbers if they all fit: they are stored and shuffled so."""
    wide = np.frombuffer(ids, "<u4")
    return coder.compress(ids if wide.max() > 0xFFFF else wide.astype("<u2").tobytes())


def _ids(small: Column, length: Column, skip: Column, take: Column) -> Column:
    """From a piece of ``length`` ids the ``take`` after the first ``skip``, as 32-bit numbers."""

    def unpack(small: pa.Array, length: pa.Array, skip: pa.Array, take: pa.Array) -> pa.Array:
        coder, out = zstandard.ZstdDecompressor(), []
        for data, n, at, count in zip(*(column.to_pylist() for column in (small, length, skip, take))):
            ids = coder.decompress(data)
            ids = np.frombuffer(ids, "<u4" if len(ids) == 4 * n else "<u2")
            out.append(ids[at : at + count].astype("<u4").tobytes())
        return pa.array(out, pa.binary())

    return F.arrow_udf(unpack, "binary")(small, length, skip, take)


def _running_start(counts: DataFrame, by: str | None, order: str, amount: str) -> DataFrame:
    """``counts`` with ``before``: the sum of ``amount`` in earlier rows."""
    window = (Window.partitionBy(by) if by else Window.partitionBy()).orderBy(order)
    return counts.withColumn("before", F.sum(amount).over(window) - F.col(amount))


def pack(documents: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Packs every token of ``documents`` (doc_id, text) into sequences of LENGTH.

    A document is its text's ids and then END_ID. Returns per piece: doc_id, start
    (of its document's ids before it), length, ids_crc32, doc_tokens, sequence_id,
    offset (in the sequence, without gaps) and, unless ``with_ids`` is false,
    ids (little-endian unsigned 32-bit).
    Null and empty texts are one END_ID; repeated rows are packed each; an empty
    table gives no pieces. ``tokenizer`` is a file's path on every machine,
    TOKENIZER in the folder TOKENIZER_DIR by default.
    """
    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer), _PIECES), "packing")
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("count"), F.sum("length").alias("tokens"))
    totals = counts.groupBy("size").agg(F.sum("count"), F.sum("tokens")).collect()
    demand = dict(sorted((size, n) for size, n, _ in totals))
    mean_length = {size: tokens / n for size, n, tokens in totals}
    sizes = np.array(list(demand), dtype=np.int64)
    chosen, amounts = patterns(sizes, np.array(list(demand.values()), dtype=float), LENGTH // WIDTH)

    # For each size: ranks from which a pattern takes over, its first sequence, and pieces in each.
    slots: dict[int, list[tuple[int, int, int]]] = {int(size): [] for size in sizes}
    taken, sequences = dict.fromkeys(slots, 0), 0
    for pattern, amount in zip(chosen, np.floor(amounts + 1e-6).astype(int), strict=True):
        own = [(int(size), int(n)) for size, n in zip(sizes, pattern, strict=True) if n]
        amount = min([int(amount), *((demand[size] - taken[size]) // n for size, n in own)])
        if amount and sum(mean_length[size] * n for size, n in own) >= (1 - MOST_EMPTY) * LENGTH:
            for size, n in own:
                slots[size].append((taken[size], sequences, n))
                taken[size] += amount * n
            sequences += amount

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequence of each piece by its size and rank; null if no pattern takes it."""
        for batch in batches:
            size, rank = batch.column("size").to_numpy(), batch.column("overall").to_numpy()
            sequence = np.full(len(batch), -1)
            for one in np.unique(size):
                own = np.flatnonzero((size == one) & (rank < taken[one]))
                if len(own):
                    first, base, each = np.array(slots[one]).T
                    at = np.searchsorted(first, rank[own], "right") - 1
                    sequence[own] = base[at] + (rank[own] - first[at]) // each[at]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("length"), pa.array(sequence)], names=["row", "length", "sequence_id"])

    ranked = pieces.select("row", "length", "size", "part", "rank").join(_running_start(counts.drop("tokens"), "size", "part", "count"), ["size", "part"])
    ranked = ranked.select("row", "length", "size", (F.col("rank") + F.col("before")).alias("overall"))
    placed = stored(ranked.mapInArrow(assign, "row long, length long, sequence_id long"), "packing")
    whole = placed.where("sequence_id >= 0").withColumn("offset", F.expr("sum(length) OVER (PARTITION BY sequence_id ORDER BY row) - length"))

    # The rest, end to end: running totals within stretches of rows, and of the stretches.
    rest = placed.where("sequence_id < 0").withColumn("stretch", F.shiftright("row", 16))
    starts = _running_start(rest.groupBy("stretch").agg(F.sum("length").alias("total")), None, "stretch", "total")
    rest = _running_start(rest, "stretch", "row", "length").withColumnRenamed("before", "within").join(starts, "stretch")
    rest = rest.withColumn("at", F.col("within") + F.col("before"))
    room = F.least("length", LENGTH - F.col("at") % LENGTH)
    sequence, offset = F.floor(F.col("at") / LENGTH) + sequences, F.col("at") % LENGTH
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), room.alias("take"), sequence.alias("sequence_id"), offset.alias("offset")),
        F.struct(room.alias("skip"), (F.col("length") - room).alias("take"), (sequence + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")),
    )
    rest = rest.select("row", "length", F.inline(F.filter(parts, lambda p: p["take"] > 0)))
    skip = F.when(F.col("take") < F.col("length"), F.col("skip"))  # null: the piece isn't cut
    rest = rest.select("row", skip.alias("skip"), "take", "sequence_id", "offset")
    places = whole.select("row", F.lit(None).cast("long").alias("skip"), F.col("length").alias("take"), "sequence_id", "offset").unionByName(rest)

    pieces = pieces.drop("part", "size", "rank")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    uncut = places.where("skip IS NULL").drop("skip", "take").join(pieces if with_ids else pieces.drop("ids"), "row")
    cut = stored(rest.where("skip IS NOT NULL"), "packing")
    # Few pieces are cut, as a rule; then the others' ids needn't be shuffled.
    cut = pieces.join(F.broadcast(cut) if cut.count() <= BROADCAST_ROWS else cut, "row")
    cut = cut.withColumn("ids", _ids(F.col("ids"), F.col("length"), F.col("skip"), F.col("take")))
    cut = cut.withColumns({"start": F.col("start") + F.col("skip"), "length": F.col("take"), "ids_crc32": F.crc32("ids")})
    if with_ids:
        uncut = uncut.withColumn("ids", _ids(F.col("ids"), F.col("length"), F.lit(0), F.col("length")))
    return uncut.select(*columns).unionByName(cut.select(*columns))
