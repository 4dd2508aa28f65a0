"""Tag strings.

A question stores its tags as one string joined by ``|`` in the asker's
order.  Pieces are taken exactly as stored: no trimming or case folding, an
empty piece is a tag of its own, and repeated pieces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "|"
# Spark's split takes a regular expression, so the delimiter is escaped.
SEP_RE = "[|]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_pieces(tags: str | Column = "tags") -> Column:
    """Array of the pieces of a tag string; null for a null string."""
    return F.split(_col(tags), SEP_RE, -1)


def canonical_tags(tags: str | Column = "tags") -> Column:
    """The pieces sorted by code point and joined again, so order stops mattering."""
    return F.array_join(F.array_sort(tag_pieces(tags)), SEP)


def is_multi_tag(tags: str | Column = "tags") -> Column:
    return _col(tags).contains(SEP)


def has_edge_delimiter(tags: str | Column = "tags") -> Column:
    """The string starts or ends with the delimiter (null for null tags)."""
    t = _col(tags)
    return t.startswith(SEP) | t.endswith(SEP)
