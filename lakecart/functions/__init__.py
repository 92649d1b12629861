"""Column expressions and small reusable DataFrame building blocks."""

from lakecart.functions.dedup import latest_per_key, first_per_key
from lakecart.functions.rounding import round_ratio_half_up
from lakecart.functions.timeparse import parse_extract_ts, parse_event_ts, ts_text

__all__ = [
    "latest_per_key", "first_per_key", "round_ratio_half_up",
    "parse_extract_ts", "parse_event_ts", "ts_text",
]
