"""Column-level functions: line cleaning, field splitting and value parsing."""

from viewlens.functions.fields import (
    BYTE_ORDER_MARK,
    CONTROL_AND_SPACE,
    clean_line,
    field,
    parse_duration,
    parse_timestamp,
    split_fields,
    strip_quotes,
    trim_controls,
)

__all__ = [
    "BYTE_ORDER_MARK",
    "CONTROL_AND_SPACE",
    "clean_line",
    "field",
    "parse_duration",
    "parse_timestamp",
    "split_fields",
    "strip_quotes",
    "trim_controls",
]
