"""Personal data in text: fixed patterns, and candidates judged by boosted trees.

Generous generators propose overlapping spans; boosted trees score them by their
format and the words around them. The threshold is calibrated on examples the
trees haven't seen. What the fixed patterns find always stays.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.spans import SPANS, Pattern, RunPattern, Taken, pattern_spans
from eventide.llm.trees import BoostedTrees

KINDS = ["email", "ip", "card", "phone"]


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def luhn(digits: str) -> bool:
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


PATTERNS: list[Pattern] = [
    ("email", RunPattern(r"A-Za-z0-9._%+-", r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    ("ip", RunPattern("0-9", r"(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(len(x.lstrip("0")) < 4 and int(x[-4:]) <= 255 for x in m[0].split("."))),
    ("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(_digits(m[0])) <= 15),
]

#: Generators of further candidates, by the kind that they would be.
GENERATORS = {
    "email": re.compile(
        r"(?<![\w.+-])[\w.+-]+(?:\s?(?:@|\(at\)|\[at\])\s?[\w-]+(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]+)+|\sat\s[\w-]+(?:\sdot\s[\w-]+)*\sdot\s[a-z]{2,4}\b)", re.I
    ),
    "card": re.compile(r"\b\d{4}(?:[\x20./-]\d{4}){3}\b"),
    "phone": re.compile(r"(?<![\w.])(?:\(\d{2,4}\)|\d{2,5})(?:[\x20./-]\d{2,5}){1,4}(?![\w.])"),
}
_CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|credit|mastercard|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|ring|mobile|fax|cell|whatsapp|my number|reach)\b", re.I),
    "other": re.compile(r"\b(?:isbn|order|version|page|pages|serial|invoice|on|from|since|date|room|price|total|id|code|model|score|until|between|lot|part)\b", re.I),
}
CONTEXT = 24

# Training texts are made up from phrases and formats: N is any digit, A any short name.
# Every phrase of a row goes with every format of it; 1 marks personal data.
EXAMPLES = [
    (1, """call me on {} tonight|phone: {}|tel. {}, ask for me|mobile {}|my number is {}|ring {} after six|my fax is {} today|telephone {}|you can reach A at {}
        |cell {} or home|for help call {}.|Phone {} (work)|whatsapp {}""",
     "NNN-NNN-NNNN|(NNN) NNN-NNNN|0NNN NNN NNNN|NNN NNN NNNN|(0NN) NNNN NNNN|NNN.NNN.NNNN|0NN NN NN NN NN|0NNNN NNNNNN|NNNNN NNNNN"),
    (1, """write to {}|mail {} please|e-mail: {}|contact {}|you find A under {} now|send it to {}, thanks|{} is my address|questions? {}""",
     "A (at) A (dot) org|A.A [at] A [dot] com|A@A . com|A(at)A.net|A at A dot com|A at A dot co dot uk|übA@A.org|A @ A.de"),
    (1, "credit card {} expires|my visa {}|payment card {}|card number: {}|paid with mastercard {} today|card {}, valid until May", "NNNN.NNNN.NNNN.NNNN|NNNN/NNNN/NNNN/NNNN"),
    (0, """on {} it rained|from {} until later|pages {} of the book|order {} has shipped|scores of {} and more|a total of {} people|version {}|the price was {} then
        |invoice {}|numbers {} drawn|rows {} in it|grid {} of the map|room {} upstairs|since {} closed|part {} of the code|lot {} was sold|model {}|id {}|between {} of them""",
     """20NN-NN-NN|NN/NN/19NN|19NN-20NN|NNN-NNN|NNNN-NNNN-NNN|NN-NN|NNN NNN NNN|NN.NN.NN|NNNN-NNNN-NNNN-NNNN|NN NNN|NNNN/NNNN/NNN|NNNN NNNN NNNN NNNN|NN NN NN NN
        |NNN-NNN-NNNN|NN.NN.20NN|978-N-NNNN-NNNN|NNN NNN NNNN"""),
    (0, "phone {}|call {} of us|my number is {}|tel {} in the list|ring {} times|mobile {}", "NN-NN|NN-NN-NN|20NN-NN-NN|NN NN|NN/NN/19NN|NNN NN"),
    (0, "look {} again|we {} then|they {} later|nobody {}", "A @ A.Then|looked at A dot A|meet @ noon.Bring"),
]
NAMES = "ann ben.lee kim mail77 example jo sales info my-shop post lena_b studio x9 north".split()


def _features(text: str, start: int, end: int, kind: str) -> list[float]:
    span, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    groups = [len(x) for x in re.findall(r"\d+", span)]
    return [
        *(float(kind == k) for k in GENERATORS),
        *(float(bool(cue.search(before))) for cue in _CUES.values()),
        float(any(_CUES[k].search(after) for k in ("card", "phone", "email"))),
        len(span), sum(groups), len(groups), max(groups, default=0), min(groups, default=0), groups[-1] if groups else 0,
        float("(" in span), float(span[:2] in ("19", "20")), float(luhn(_digits(span)) if groups else 0),
        float(bool(re.search(r"(?:\(|\[)(?:at|dot)", span, re.I))), len(re.findall(r"\s", span)),
    ]


def _examples(copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels, and the number of the phrase of every candidate in EXAMPLES."""
    random = np.random.default_rng(5)
    fill = {"N": lambda _: str(random.integers(10)), "A": lambda _: NAMES[random.integers(len(NAMES))]}
    rows, labels, phrases, number = [], [], [], 0
    for label, texts, formats in EXAMPLES:
        for text in texts.split("|"):
            number += 1
            for form in formats.split("|") * copies:
                before, after = (re.sub(r"\bA\b", fill["A"], part) for part in text.strip().split("{}"))
                span = re.sub("N", fill["N"], re.sub("A(?![a-z])", fill["A"], form.strip()))
                for kind, generator in GENERATORS.items():
                    for found in generator.finditer(before + span + after):
                        if found.start() < len(before + span) and found.end() > len(before):
                            rows.append(_features(before + span + after, found.start(), found.end(), kind))
                            labels.append(label)
                            phrases.append(number)
    return np.array(rows), np.array(labels, dtype=float), np.array(phrases)


@functools.cache
def candidate_model(copies: int = 4, precision: float = 0.98, held_out: int = 0) -> tuple[BoostedTrees, float]:
    """The trees, and the lowest score from which on examples are right in at least
    ``precision`` of cases. These examples have phrases that the trees never saw: every
    third, of which ``held_out`` (0 to 2) says where to begin."""
    x, y, phrase = _examples(copies)
    out = phrase % 3 == held_out
    trees = BoostedTrees(x[~out], y[~out])
    scores = trees.predict(x[out])
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[out][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return trees, max(0.9, float(scores[order][good[-1]]) if len(good) else 1.1)


def _scanner(trees: BoostedTrees, threshold: float):
    def scan(texts: pa.Array) -> pa.Array:
        out, taken, features, candidates = [], [], [], []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            spans = list(pattern_spans(text, PATTERNS))
            out.append(spans)
            taken.append(Taken(spans))
            for rank, (kind, generator) in enumerate(GENERATORS.items(), len(KINDS)):
                for match in generator.finditer(text):
                    start, end = match.span()
                    if not taken[i].overlaps(start, end):
                        features.append(_features(text, start, end, kind))
                        candidates.append((i, {"start": start, "rank": rank, "end": end, "kind": f"likely_{kind}", "base": False}))
        if features:
            scores = trees.predict(np.array(features))
            for at in np.argsort(-scores, kind="stable"):  # of overlapping candidates the best stays
                i, span = candidates[at]
                if scores[at] >= threshold and not taken[i].overlaps(span["start"], span["end"]):
                    out[i].append(span)
                    taken[i].add(span["start"], span["end"])
        return pa.array(out, pa.list_(pa.struct({"start": pa.int64(), "rank": pa.int32(), "end": pa.int64(), "kind": pa.string(), "base": pa.bool_()})))

    return scan


def private_spans(text: Column | str) -> Column:
    """Spans (see spans.SPANS) of personal data in a whole text.

    Base spans are leftmost, non-overlapping matches of PATTERNS; those of kind
    ``likely_<kind>`` are added by the trees and overlap none of them. Null and
    empty texts have no spans.
    """
    return F.arrow_udf(_scanner(*candidate_model()), SPANS).asNondeterministic()(text)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, as ``[EMAIL]``;
    overlapping spans are replaced as one, by the first one's kind."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(F.regexp_replace(span["kind"], "likely_", "")), F.lit("]"))
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        fresh = span["start"] >= state["at"]
        done = F.when(fresh, F.concat(state["done"], between, label)).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(F.array_sort(spans), start, step, rest))
