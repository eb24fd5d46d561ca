"""Float coercion of document cells.

A cell read as a variant keeps its JSON type.  It is a float when it is

- a JSON number, or ``true``/``false`` (1 and 0);
- a bare ``NaN``, ``Infinity`` or ``-Infinity`` token;
- a string holding a decimal number, ``nan`` or ``inf``/``infinity`` after
  trimming white space (digits may be grouped with single underscores).

Anything else - JSON null, other text, arrays, objects - is not a float.
The guard rejects text that Java would parse but a decimal reading would not,
such as ``1.5d`` or ``0x1p3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\d(_?\d)*"
DECIMAL_TEXT = rf"^[+-]?(({DIGITS})(\.({DIGITS})?)?|\.{DIGITS})([eE][+-]?{DIGITS})?$"
NAN_TEXT = r"^(?i)[+-]?nan$"
POS_INF_TEXT = r"^(?i)\+?inf(inity)?$"
NEG_INF_TEXT = r"^(?i)-inf(inity)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def float_text(col) -> Column:
    """A string's number as a double, or null when it holds none."""
    s = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return (
        F.when(s.rlike(DECIMAL_TEXT), F.regexp_replace(s, "_", "").try_cast("double"))
        .when(s.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(s.rlike(POS_INF_TEXT), F.lit(float("inf")))
        .when(s.rlike(NEG_INF_TEXT), F.lit(float("-inf")))
    )


def is_string(col) -> Column:
    """True for a variant that holds a JSON string."""
    return F.schema_of_variant(_c(col)) == "STRING"


def number(col) -> Column:
    """A variant's JSON number as a double; null for every other type."""
    kind = F.schema_of_variant(_c(col))
    return F.when(~kind.isin("STRING", "BOOLEAN"), F.try_variant_get(_c(col), "$", "double"))


def float_cell(col) -> Column:
    """A variant cell as a double, or null when it is not a float."""
    v = _c(col)
    return F.when(is_string(v), float_text(F.try_variant_get(v, "$", "string"))).otherwise(F.try_variant_get(v, "$", "double"))


def usable(col) -> Column:
    """Neither null nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def finite(col) -> Column:
    """Neither null, NaN nor infinite."""
    c = _c(col)
    return usable(c) & (F.abs(c) != float("inf"))
