"""Text clean-up as native column expressions.

All functions take and return ``Column`` objects, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four information separators U+001C to U+001F. Used with the (?U) flag.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"

# Letters that have case (upper, lower or title case). Python's str.title()
# starts a new word after any character outside this class.
CASED_CLASS = r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]"

_STRIP_PATTERN = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"
_RUN_PATTERN = rf"(?U){WS_CLASS}+"
_BLANK_PATTERN = rf"(?U)^{WS_CLASS}*$"
_CASED_RUNS = rf"({CASED_CLASS}+|[^\p{{IsLowercase}}\p{{IsUppercase}}\p{{Lt}}]+)"
_CASED_ONLY = rf"^{CASED_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Null becomes empty; white space is removed from both ends."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), _STRIP_PATTERN, "")


def strip_keep_null(c: Column | str) -> Column:
    """Like :func:`strip_text` but a null stays null."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    col = _col(c)
    return col.isNull() | col.rlike(_BLANK_PATTERN)


def collapse_whitespace(c: Column | str) -> Column:
    """Each white-space run becomes one space, then both ends are trimmed."""
    return strip_keep_null(F.regexp_replace(_col(c), _RUN_PATTERN, " "))


def title_case(c: Column | str) -> Column:
    """Title-case the way Python's ``str.title`` does.

    A cased letter is upper-cased where it starts the text or follows an
    uncased character (digit, punctuation, space), and lower-cased
    otherwise: ``AT&T`` gives ``At&T`` and ``3m`` gives ``3M``. The text is
    split into alternating runs of cased and uncased characters; ``initcap``
    applied to a cased run (which has no spaces) does exactly that.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUNS), 1)
    fixed = F.transform(runs, lambda r: F.when(r.rlike(_CASED_ONLY), F.initcap(r)).otherwise(r))
    return F.array_join(fixed, "")


def normalize_entity(c: Column | str) -> Column:
    """Collapse white space, trim and title-case a name; null gives ''."""
    collapsed = collapse_whitespace(F.coalesce(_col(c), F.lit("")))
    return F.when(collapsed == "", F.lit("")).otherwise(title_case(collapsed))


def code_point_prefix(c: Column | str, limit: int) -> Column:
    """The first ``limit`` code points (a supplementary character is one)."""
    return F.substring(_col(c), 1, limit)
