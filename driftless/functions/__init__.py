"""Column expressions used across the library. All are built-in Spark SQL functions, so they
stay inside the JVM and whole-stage code generation."""

from driftless.functions.parsing import parse_decimal, parse_whole_number
from driftless.functions.report import keyword_choice, record_label, round_half_up, text_preview
from driftless.functions.vectors import (
    cosine_distance,
    index_attribute_defaults,
    is_blank,
    vector_is_rankable,
    vector_problem,
)

__all__ = [
    "cosine_distance",
    "index_attribute_defaults",
    "is_blank",
    "keyword_choice",
    "parse_decimal",
    "parse_whole_number",
    "record_label",
    "round_half_up",
    "text_preview",
    "vector_is_rankable",
    "vector_problem",
]
