"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: with (?U) Java's \s matches every
# White_Space code point (space, tab, no-break space, ideographic space, ...),
# where Spark's trim() removes only the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def ustrip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_upper(col: Column | str) -> Column:
    """Unicode-strip and upper-case a label such as a side or a currency."""
    return F.upper(ustrip(col))
