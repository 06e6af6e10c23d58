"""Column expressions for text and numbers shared by all workloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: U+0009 to U+000D,
# space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space from both ends of a string (no regex: ``btrim``)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def is_blank(col: Column) -> Column:
    """True when the string is empty or holds only Unicode white space."""
    return ~col.rlike(f"[^{UNICODE_WHITESPACE}]")


def comma_fields(line: Column) -> Column:
    """The comma-separated fields of a line, without Unicode white space at their ends.

    Lines of printable ASCII can only have blanks there, which ``trim`` removes at a much lower cost than ``btrim``
    with a set of characters.
    """
    fields = F.split(line, ",", -1)
    return F.when(line.rlike("[^ -~]"), F.transform(fields, strip_ws)).otherwise(F.transform(fields, lambda field: F.trim(field)))


def is_whole_number(col: Column) -> Column:
    """True when the text is an optionally signed run of decimal digits."""
    return col.rlike(_WHOLE_NUMBER)


def round_half_away(col: Column, places: int = 2) -> Column:
    """Round half away from zero, as a double (Spark's ``round`` on a decimal)."""
    return F.round(col.cast("decimal(38,18)"), places).cast("double")


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half away from zero; null when whole is 0."""
    return round_half_away(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), places)
