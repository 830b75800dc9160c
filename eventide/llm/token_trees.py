"""Token counts that follow edits: a tree of segment counts for each document.

A text is cut into segments where the tokenizer's pre-tokens always end: before a
single space between two visible characters. Tokens never cross such a cut, so
segment counts add up exactly. After an edit only the segments that it touches
are encoded again, with their neighbours, and the sums above them updated.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256
_CUT = re.compile(r"(?<=\S) (?=\S)")


@functools.cache
def encoding_of(ranks: str | None = None) -> tiktoken.Encoding:
    """Encoding of a .tiktoken file; RANKS in the folder TOKENIZER_DIR by default."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


class TokenTree:
    """Token count of one text, kept through edits."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.encoded_chars = 0
        self._build(self._segments(text))

    def _segments(self, text: str) -> list[str]:
        out, at = [], 0
        while len(text) - at > SEGMENT_CHARS and (cut := _CUT.search(text, at + SEGMENT_CHARS)):
            out.append(text[at : cut.start()])
            at = cut.start()
        return [*out, text[at:]]

    def _count(self, segment: str) -> int:
        self.encoded_chars += len(segment)
        return len(self.encoding.encode_ordinary(segment))

    def _build(self, segments: list[str], counts: list[int] | None = None) -> None:
        """Sums of characters and tokens in a binary tree; leaves come last."""
        self.segments = segments
        counts = counts or [self._count(x) for x in segments]
        self.size = 1 << (len(segments) - 1).bit_length()
        self.sums = [(0, 0)] * self.size + [(len(x), n) for x, n in zip(segments, counts, strict=True)] + [(0, 0)] * (self.size - len(segments))
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        (a, b), (c, d) = self.sums[2 * i], self.sums[2 * i + 1]
        self.sums[i] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def _find(self, position: int) -> tuple[int, int]:
        """Segment that holds a position, and where it begins."""
        i, begin = 1, 0
        while i < self.size:
            i *= 2
            if position >= begin + self.sums[i][0] and self.sums[i + 1][0]:
                begin += self.sums[i][0]
                i += 1
        return i - self.size, begin

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace characters start to end (exclusive) by ``new``."""
        first, begin = self._find(start)
        last, _ = self._find(max(start, end - 1))
        # The cuts on both sides stay cuts only if what surrounds them does.
        if first and start <= begin + 1:
            first -= 1
            begin -= len(self.segments[first])
        last = min(len(self.segments) - 1, last + 1)
        old = "".join(self.segments[first : last + 1])
        changed = self._segments(old[: start - begin] + new + old[end - begin :])
        if len(changed) == last - first + 1:
            for i, segment in enumerate(changed, first):
                self.segments[i] = segment
                self.sums[self.size + i] = len(segment), self._count(segment)
            nodes = {(self.size + i) // 2 for i in range(first, last + 1)}
            while nodes - {0}:
                for i in nodes:
                    self._add_up(i)
                nodes = {i // 2 for i in nodes if i > 1}
        else:
            counts = [n for _, n in self.sums[self.size : self.size + len(self.segments)]]
            counts[first : last + 1] = map(self._count, changed)
            self._build([*self.segments[:first], *changed, *self.segments[last + 1 :]], counts)


def counts_through_edits(text: Column | str, edits: Column | str, ranks: str | None = None) -> Column:
    """struct(before, after, encoded_chars): token counts of a whole text before
    and after ``edits``, an array of struct(start, end, new) applied in order, and
    how many characters were encoded again for them.

    ``ranks`` is the path of a .tiktoken file on every machine. Null texts count
    as empty, null edits as none; positions past the end mean the end.
    """

    def count(texts: pa.Array, edits: pa.Array) -> pa.Array:
        encoding, out = encoding_of(ranks), []
        for text, own in zip(texts.to_pylist(), edits.to_pylist(), strict=True):
            tree = TokenTree(text or "", encoding)
            before, tree.encoded_chars = tree.tokens, 0
            for edit in own or ():
                length = tree.sums[1][0]
                start = min(max(edit["start"] or 0, 0), length)
                tree.replace(start, min(max(edit["end"] or 0, start), length), edit["new"] or "")
            out.append({"before": before, "after": tree.tokens, "encoded_chars": tree.encoded_chars})
        return pa.array(out, pa.struct({"before": pa.int64(), "after": pa.int64(), "encoded_chars": pa.int64()}))

    return F.arrow_udf(count, "before long, after long, encoded_chars long").asNondeterministic()(text, edits)
