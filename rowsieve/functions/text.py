"""Text normalization.

Spark's ``trim`` removes only spaces, so stripping trims the full set of
Unicode white space characters (tabs, newlines, no-break spaces and the other
``White_Space`` code points) with ``btrim``, a character-set trim that needs no
regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text values that mean "missing", compared case-insensitively.
NULL_SENTINELS = ("nan", "none", "nat", "<na>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def lower_strip(c) -> Column:
    return F.lower(strip(c))


def upper_strip(c) -> Column:
    return F.upper(strip(c))


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def null_if_sentinel(c) -> Column:
    """NULL when the text is one of the missing-value spellings, else the text."""
    c = _col(c)
    return F.when(~F.lower(c).isin(*NULL_SENTINELS), c)


def to_text(c) -> Column:
    """Any value as text; NULL stays NULL."""
    return _col(c).cast("string")
