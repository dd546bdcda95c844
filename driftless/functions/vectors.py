"""Vector checks, cosine distance and the vector table's attribute defaults, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")
# The vector table's value for a missing country or variety.
UNKNOWN = "unknown"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def vector_is_rankable(c: Column, dim: int) -> Column:
    """True when the vector can be ranked: not null, ``dim`` long, finite, not all zero."""
    return F.coalesce(
        c.isNotNull()
        & (F.size(c) == dim)
        & F.forall(c, _finite)
        & F.exists(c, lambda x: x != 0),
        F.lit(False),
    )


def vector_problem(c: Column, dim: int, unit_tolerance: float = 1e-3) -> Column:
    """Name the first check a stored vector fails, or NULL when it passes."""
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return (
        F.when(c.isNull(), F.lit("null_vector"))
        .when(F.size(c) != dim, F.lit("wrong_length"))
        .when(~F.forall(c, _finite), F.lit("not_finite"))
        .when(F.forall(c, lambda x: x == 0), F.lit("zero"))
        .when(F.abs(norm - 1.0) > unit_tolerance, F.lit("not_unit"))
    )


def cosine_distance(a: Column, b: Column) -> Column:
    """``1 - cos(a, b)`` in double precision. Meant for small inputs (checks, single lookups);
    ranking many rows goes through the vectorised scorer in ``operators.search``."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    return F.lit(1.0) - F.try_divide(dot, na * nb)


def index_attribute_defaults(prefix: str = "") -> dict[str, Column]:
    """Columns of the vector table's attribute schema: NULL strings become ``'unknown'``; NULL
    and NaN numbers become 0.0; numbers are narrowed to single precision."""

    def num(name: str) -> Column:
        c = F.col(prefix + name)
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).cast("float")

    return {
        "country": F.coalesce(F.col(prefix + "country"), F.lit(UNKNOWN)),
        "variety": F.coalesce(F.col(prefix + "variety"), F.lit(UNKNOWN)),
        "points": num("points"),
        "price": num("price"),
    }


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space (characters with the Unicode White_Space property)."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")
