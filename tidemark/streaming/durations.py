"""Duration strings such as ``"2 minutes"`` as microseconds."""

from __future__ import annotations

import re

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(text: str) -> int:
    """Sum of ``<number> <unit>`` terms, e.g. ``"1 hour 30 minutes"``."""
    total = 0
    terms = re.findall(r"(\d+)\s*([a-z]+?)s?\b", text.strip().lower())
    if not terms:
        raise ValueError(f"not a duration: {text!r}")
    for amount, unit in terms:
        if unit not in _UNITS:
            raise ValueError(f"unknown unit {unit!r} in {text!r}")
        total += int(amount) * _UNITS[unit]
    return total
