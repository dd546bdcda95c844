"""Lenient parsing of the untyped strings of a raw CSV export.

``try_cast`` alone is too lenient (it accepts ``'1d'`` and ``'inf'``) and plain ``cast`` throws
under ANSI mode, so each parser first checks the text against the accepted grammar and only
then casts. Anything outside the grammar becomes NULL; no row is dropped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits.
_WHOLE = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional decimal point, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# NaN and Infinity in any case, with an optional sign.
_SPECIAL = r"^(?i)[+-]?(nan|infinity)$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_whole_number(c: Column) -> Column:
    """A whole number with optional sign; surrounding white space ignored; else NULL."""
    s = _strip(c)
    return F.when(s.rlike(_WHOLE), s.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """A decimal number (sign, point and exponent allowed), or NaN / Infinity in any case;
    surrounding white space ignored; anything else NULL."""
    s = _strip(c)
    special = F.lower(F.regexp_replace(s, r"^[+]", ""))
    return (
        F.when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(s.rlike(_SPECIAL) & special.contains("nan"), F.lit(float("nan")))
        .when(s.rlike(_SPECIAL) & special.startswith("-"), F.lit(float("-inf")))
        .when(s.rlike(_SPECIAL), F.lit(float("inf")))
    )
