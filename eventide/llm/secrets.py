"""Secrets in text: fixed patterns, and strings that pass for random.

Besides known formats, long tokens that mix letters and digits are put through a
battery of randomness tests over the alphabet of their inferred encoding. How
high a p-value a token must reach is set for each length, from all distinct tokens
of the corpus: truly random tokens spread their p-values evenly, so what lies above that
even share is the expected number of false discoveries.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventide.llm.spans import SPANS, Pattern, pattern_spans
from eventide.llm.storage import stored

KINDS = ["assign", "access", "hex"]
PATTERNS: list[Pattern] = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        lambda m: len(m[2]) >= 6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), lambda m: True),
]
RANDOM = "random"

#: Alphabets from narrow to wide; a token's encoding is the first that holds it.
ENCODINGS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
]
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
#: Thresholds that a length may get, as steps of the p-value.
STEPS = 50


def _tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float:
    """P-value of the hypothesis that the token's symbols are drawn evenly and
    independently from its encoding's alphabet; 0 if no encoding holds it."""
    alphabet = next((x for x in ENCODINGS if set(token) <= set(x)), None)
    if alphabet is None or len(token) < 8:
        return 0.0
    n, size = len(token), len(alphabet)
    codes = np.array([alphabet.index(x) for x in token])
    counts = np.bincount(codes, minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    # Only unevenness counts against a token, so this test looks at one tail.
    uniform = math.erfc((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / n)) / math.sqrt(2)) / 2
    high = codes >= size / 2
    ups = int(high.sum())
    mean = 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = _tail((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread) if 0 < ups < n else 0.0
    centred = codes - codes.mean()
    power = float((centred**2).sum())
    serial = _tail((float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uniform, runs, serial))


def _hash(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode(), digest_size=8).digest(), "little", signed=True)


def _scan(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        text = text.as_py() or ""
        spans = list(pattern_spans(text, PATTERNS))
        tokens = []
        for match in _TOKEN.finditer(text):
            inside = any(s["start"] < match.end() and match.start() < s["end"] for s in spans)
            if not inside and _MIXED.match(match[0]):
                tokens.append({"start": match.start(), "end": match.end(), "p": randomness(match[0]), "hash": _hash(match[0])})
        out.append({"base": spans, "tokens": tokens})
    return pa.array(out, pa.struct({"base": pa.list_(pa.struct({"start": pa.int64(), "rank": pa.int32(), "end": pa.int64(), "kind": pa.string(), "base": pa.bool_()})), "tokens": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "p": pa.float64(), "hash": pa.int64()}))}))


def find_secrets(documents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """doc_id and ``spans`` (see spans.SPANS) of the secrets in every whole text.

    Base spans are leftmost, non-overlapping matches of PATTERNS. Spans of kind
    ``random`` are tokens apart from those, at most an estimated ``false_share``
    of the distinct ones false for each length class. Null and empty texts have no spans;
    repeated rows and ids are scanned one by one; other columns are ignored.
    """
    scan = F.arrow_udf(_scan, f"struct<base: {SPANS}, tokens: array<struct<start: bigint, end: bigint, p: double, hash: bigint>>>").asNondeterministic()
    found = stored(documents.select("doc_id", scan("text").alias("found")), "secrets")
    tokens = found.select(F.explode("found.tokens").alias("t")).select(_length(F.col("t")).alias("length"), F.floor(F.col("t.p") * STEPS).alias("step"), "t.hash")
    # Copies of a token say nothing more about how p-values spread.
    least = _least_p_values(tokens.distinct().groupBy("length", "step").count().collect(), false_share)
    if not least:
        return found.select("doc_id", F.col("found.base").alias("spans"))
    needed = F.create_map(*(F.lit(x) for pair in least.items() for x in pair))
    random = F.filter("found.tokens", lambda t: t["p"] >= needed[_length(t)])
    added = F.transform(random, lambda t: F.struct(t["start"], F.lit(len(KINDS)), t["end"], F.lit(RANDOM), F.lit(False)))
    return found.select("doc_id", F.concat("found.base", added.cast(SPANS)).alias("spans"))


def _length(token: Column) -> Column:
    """Length class of a token: half powers of two."""
    return F.floor(2 * F.log2(token["end"] - token["start"])).cast("int")


def _least_p_values(seen: list[Row], false_share: float) -> dict[int, float]:
    """For each length class the least p-value at which the estimated share of
    distinct tokens that aren't random stays within ``false_share``."""
    counts: dict[int, np.ndarray] = {}
    for length, step, n in seen:
        counts.setdefault(length, np.zeros(STEPS + 1))[step] += n
    least = {}
    for length, own in counts.items():
        above = own[::-1].cumsum()[::-1]
        random = 2 * (above[STEPS // 2] + 1)  # as many as the upper half tells, and one more where tokens are few
        within = (i for i in range(1, STEPS // 2) if above[i] - random * (1 - i / STEPS) <= false_share * above[i])
        least[length] = next(within, STEPS // 2) / STEPS
    return least
