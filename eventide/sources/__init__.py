"""Readers for the raw inputs, with declared schemas, typing and validation.

Every reader that validates returns ``(valid, quarantine)``: the typed rows and
the rejected input rows tagged with a reason, so the two account for every
input row exactly once.
"""

from eventide.sources.behaviors import (
    BEHAVIORS_SCHEMA,
    PATTERNS_SCHEMA,
    read_behaviors,
    read_patterns,
    typed_behaviors,
)
from eventide.sources.keyed_lines import KEYED_LINES_SCHEMA, parse_keyed_lines, read_keyed_lines
from eventide.sources.logs import LOG_LINES_SCHEMA, parse_log_lines, read_log_lines
from eventide.sources.orders import SHOP_ORDERS_SCHEMA, counted_orders, paid_orders, parse_orders, read_orders
from eventide.sources.sentiments import SENTIMENTS_SCHEMA, read_sentiments, typed_sentiments
from eventide.sources.ticks import TICKS_SCHEMA, parse_ticks, read_ticks, timed_ticks, valid_ticks

__all__ = [
    "BEHAVIORS_SCHEMA",
    "KEYED_LINES_SCHEMA",
    "LOG_LINES_SCHEMA",
    "PATTERNS_SCHEMA",
    "SENTIMENTS_SCHEMA",
    "SHOP_ORDERS_SCHEMA",
    "TICKS_SCHEMA",
    "counted_orders",
    "paid_orders",
    "parse_keyed_lines",
    "parse_log_lines",
    "parse_orders",
    "parse_ticks",
    "read_behaviors",
    "read_keyed_lines",
    "read_log_lines",
    "read_orders",
    "read_patterns",
    "read_sentiments",
    "read_ticks",
    "timed_ticks",
    "typed_behaviors",
    "typed_sentiments",
    "valid_ticks",
]
