"""Column expressions shared by the operators; all run inside whole-stage codegen."""

from starfold.functions.columns import (
    FIRST_START,
    OPEN_END,
    STAGED_COLUMNS,
    TRACKED_COLUMNS,
    date_from_parts,
    date_key,
    date_key_from_parts,
    keyed_url,
    null_safe_differs,
    row_checksum,
    second_floor,
    text_cost,
    truncate_seconds,
)

__all__ = [
    "FIRST_START", "OPEN_END", "STAGED_COLUMNS", "TRACKED_COLUMNS", "date_from_parts",
    "date_key", "date_key_from_parts", "keyed_url", "null_safe_differs", "row_checksum",
    "second_floor", "text_cost", "truncate_seconds",
]
