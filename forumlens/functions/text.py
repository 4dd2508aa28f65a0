"""Question text features.

Lengths count Unicode code points and include HTML markup and white space,
because the body is stored as HTML.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words and marks that make a title sound urgent; matched anywhere in the
# lower-cased title, so "helpful" matches "help".
DESPERATE_MARKERS = ("urgent", "help", "asap", "!!!")
CODE_TAG = "<code>"

# Every Unicode White_Space code point: tab to carriage return, space, next
# line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE_CLASS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                     "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_len(text: str | Column) -> Column:
    """Length in code points as a bigint; null for null text."""
    return F.char_length(_col(text)).cast("bigint")


def is_desperate(title: str | Column = "title") -> Column:
    """The lower-cased title contains an urgency marker; null for a null title."""
    lowered = F.lower(_col(title))
    cond = None
    for marker in DESPERATE_MARKERS:
        hit = lowered.contains(marker)
        cond = hit if cond is None else (cond | hit)
    return cond


def has_code(body: str | Column = "body") -> Column:
    """The body contains the exact text ``<code>``; a null body has none."""
    return F.coalesce(_col(body).contains(CODE_TAG), F.lit(False))


def lacks_code(body: str | Column = "body") -> Column:
    """The body lacks the exact text ``<code>``; false for a null body."""
    return F.coalesce(~_col(body).contains(CODE_TAG), F.lit(False))


def has_white_space(text: str | Column) -> Column:
    return _col(text).rlike(WHITE_SPACE_CLASS)
