"""Time handling that never depends on the session time zone.

Text times are parsed with an explicit UTC offset appended, so the result is
the same instant on any cluster. Windows are computed on epoch microseconds,
aligned to the Unix epoch plus an optional offset, like ``F.window``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime pattern letters -> a regular expression that the text must
# match in full before parsing; this makes parsing strict about widths.
_PATTERN_PARTS = {
    "yyyy": r"[0-9]{4}",
    "MM": r"[0-9]{2}",
    "dd": r"[0-9]{2}",
    "HH": r"[0-9]{2}",
    "mm": r"[0-9]{2}",
    "ss": r"[0-9]{2}",
    "SSS": r"[0-9]{3}",
}

_UNITS = {
    "ms": 1_000,
    "s": 1_000_000,
    "min": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
}


def _strict_regex(pattern: str) -> str:
    out, i = [], 0
    while i < len(pattern):
        for token in ("yyyy", "SSS", "MM", "dd", "HH", "mm", "ss"):
            if pattern.startswith(token, i):
                out.append(_PATTERN_PARTS[token])
                i += len(token)
                break
        else:
            out.append(re.escape(pattern[i]))
            i += 1
    # \z, not $: in Java regex $ also matches before a trailing line break.
    return "^" + "".join(out) + "\\z"


def parse_local(text: Column, pattern: str, utc_offset: str = "+08:00") -> Column:
    """Parse local wall-clock ``text`` in ``pattern`` at ``utc_offset`` to an instant.

    The text must match the pattern's exact widths; anything else, and any
    impossible date or time (hour 24, 30 February), gives null.
    """
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" " + utc_offset)), F.lit(pattern + " XXX")
    )
    return F.when(text.rlike(_strict_regex(pattern)), parsed)


def duration_micros(spec: str | int) -> int:
    """Microseconds in a duration such as ``"5s"``, ``"1d"``, ``"-8h"``, ``"10ms"``."""
    if isinstance(spec, int):
        return spec
    m = re.fullmatch(r"\s*(-?[0-9]+)\s*(ms|s|min|h|d)\s*", spec)
    if not m:
        raise ValueError(f"bad duration {spec!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def to_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def epoch_window_start(ts: Column, size: str | int, offset: str | int = 0) -> Column:
    """Start of the tumbling window of ``size`` holding ``ts``; windows start at
    ``offset`` plus multiples of ``size`` after the epoch."""
    size_us, off_us = duration_micros(size), duration_micros(offset)
    micros = F.unix_micros(ts)
    start = micros - F.pmod(micros - F.lit(off_us), F.lit(size_us))
    return F.timestamp_micros(start)


def window_bounds(ts: Column, size: str | int, offset: str | int = 0) -> tuple[Column, Column]:
    """``(window_start, window_end)`` of the tumbling window holding ``ts``."""
    start = epoch_window_start(ts, size, offset)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(size)))
    return start, end


def local_date(ts: Column, utc_offset_hours: int = 8) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    seconds = F.unix_seconds(ts) + F.lit(utc_offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
