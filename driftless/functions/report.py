"""Columns of the printable reports and the keyword test used to pick an edit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label prefix of a record in reports, and the preview length in characters.
LABEL_PREFIX = "wine_"
PREVIEW_CHARS = 75


def record_label(key: Column) -> Column:
    """``'wine_<id>'``; NULL for a NULL key."""
    return F.concat(F.lit(LABEL_PREFIX), key.cast("string"))


def text_preview(text: Column, chars: int = PREVIEW_CHARS) -> Column:
    """The first ``chars`` characters (code points), untrimmed; NULL stays NULL."""
    return F.substring(text, 1, chars)


def round_half_up(c: Column, places: int = 3) -> Column:
    """Round half up to ``places`` decimals (Spark's ``round`` is HALF_UP)."""
    return F.round(c, places)


def keyword_choice(text: Column, include: str = "red", exclude: str = "white") -> tuple[Column, Column]:
    """Case-insensitive substring test: ``include`` present and ``exclude`` absent (NULL text
    counts as empty). Returns the test and the keyword to switch to (``exclude`` when it holds,
    else ``include``), as the edit simulator flips a record between the two."""
    low = F.lower(F.coalesce(text, F.lit("")))
    hit = low.contains(include) & ~low.contains(exclude)
    return hit, F.when(hit, F.lit(exclude)).otherwise(F.lit(include))
