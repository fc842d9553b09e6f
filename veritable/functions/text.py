"""Text normalisation: Unicode-aware outer white-space stripping and lower-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the ASCII information separators, which text tools also treat as blank.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_OUTER_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def normalize(c: Column) -> Column:
    """Stripped and lower-cased; NULL stays NULL."""
    return F.lower(strip_ws(c))


def extension(path: Column) -> Column:
    """Lower-case text after the last '.' of the base name; empty when there is none."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(F.instr(base, ".") > 0, F.lower(F.regexp_extract(base, r"\.([^.]*)$", 1))) \
        .otherwise(F.lit(""))


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)
