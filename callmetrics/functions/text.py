"""Label cleaning and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rates import ColumnOrName, col_

# Leading or trailing Unicode white space (Java's (?U) makes \s Unicode-aware;
# plain trim() would leave tabs).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# The characters with the Unicode White_Space property, which (?U)\s matches.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Shown in place of a missing value in display tables (an em dash).
MISSING_LABEL = "—"


def strip_space(value: ColumnOrName) -> Column:
    """Remove surrounding Unicode white space; null stays null. The regular
    expression runs only on values whose first or last character is white
    space, which most are not."""
    text = col_(value).cast("string")
    spaces = list(WHITE_SPACE)
    at_edge = F.substring(text, 1, 1).isin(spaces) | F.substring(text, -1, 1).isin(spaces)
    return F.when(at_edge, F.regexp_replace(text, _EDGE_SPACE, "")).otherwise(text)


def clean_label(value: ColumnOrName) -> Column:
    """To string with surrounding white space stripped; null becomes ''."""
    return F.coalesce(strip_space(value), F.lit(""))


def date_label(date: ColumnOrName) -> Column:
    """``04 Jan 2026``."""
    return F.date_format(col_(date), "dd MMM yyyy")


def count_label(value: ColumnOrName, missing: str = MISSING_LABEL) -> Column:
    """Comma thousands separators, no decimals: ``12,345``."""
    return F.coalesce(F.format_number(col_(value), 0), F.lit(missing))


def pct_label(value: ColumnOrName, places: int = 1, missing: str = MISSING_LABEL) -> Column:
    """``78.2%``, or the missing label for null. ``format_number`` would
    insert thousands separators, which a percentage never needs, so the
    value is formatted with a fixed number of decimals."""
    text = F.format_string(f"%.{places}f%%", col_(value))
    return F.when(col_(value).isNull(), F.lit(missing)).otherwise(text)


def points_label(value: ColumnOrName, places: int = 1, missing: str = MISSING_LABEL) -> Column:
    """Distance to a target in percentage points: ``-16.8pp vs target``."""
    text = F.format_string(f"%.{places}fpp vs target", col_(value))
    return F.when(col_(value).isNull(), F.lit(missing)).otherwise(text)


def ratio_label(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``met/total``, e.g. ``3/18``."""
    return F.concat_ws("/", col_(part).cast("string"), col_(whole).cast("string"))
