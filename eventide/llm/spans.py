"""Spans of text: what scanners return, and short digests of them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points, end exclusive; ``rank`` orders kinds that start together;
#: ``base`` marks what a fixed pattern found.
SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string, base: boolean>>"



class RunPattern:
    """A run of ``chars`` and then ``rest``, which can't start with one of them.

    Finds what the plain expression finds. That tries every start in a long run
    anew; here a run is tried once, for if its start doesn't match, no later one does.
    """

    def __init__(self, chars: str, rest: str, flags: int = 0):
        self.here = re.compile(f"[{chars}]+{rest}", flags)
        self.later = re.compile(f"(?<![{chars}])[{chars}]+{rest}", flags)

    def finditer(self, text: str) -> Iterator[re.Match[str]]:
        at = 0
        # A match may end within a run, whose remainder is then a run of its own.
        while match := self.here.match(text, at) or self.later.search(text, at):
            yield match
            at = match.end()


class Taken:
    """Stretches of a text that are taken already."""

    def __init__(self, spans: list[dict]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def add(self, start: int, end: int) -> None:
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


Pattern = tuple[str, "re.Pattern[str] | RunPattern", Callable[[re.Match[str]], bool]]


def pattern_spans(text: str, patterns: list[Pattern]) -> Iterator[dict]:
    """Leftmost non-overlapping matches of each pattern that pass its test."""
    for rank, (kind, pattern, passes) in enumerate(patterns):
        for match in pattern.finditer(text):
            if passes(match):
                yield {"start": match.start(), "rank": rank, "end": match.end(), "kind": kind, "base": True}


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then rank, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(spans: Column, kinds: list[str]) -> list[Column]:
    """Columns n_<kind> of base spans, base_sha256 over their list, and spans, the list of all."""
    base = F.filter(spans, lambda s: s["base"])
    counts = [F.size(F.array_remove(F.transform(base, lambda s: s["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans")]
