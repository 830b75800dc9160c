"""Column expressions shared by readers and operators."""

from eventide.functions.text import all_digits, field, split_tabs
from eventide.functions.time import (
    epoch_window_start,
    local_date,
    parse_local,
    to_millis,
    window_bounds,
)

__all__ = [
    "all_digits",
    "epoch_window_start",
    "field",
    "local_date",
    "parse_local",
    "split_tabs",
    "to_millis",
    "window_bounds",
]
