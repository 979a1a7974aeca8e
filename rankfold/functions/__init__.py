"""Column expressions shared by the sources and plans."""

from rankfold.functions.text import (
    csv_fields,
    genre_tags,
    is_decimal_text,
    is_integer_text,
    null_if_empty,
    strip_bom,
)
from rankfold.functions.time import (
    epoch_day,
    hour_label,
    label_is_valid,
    label_to_timestamp,
    yymmdd_to_date,
)

__all__ = [
    "csv_fields", "genre_tags", "is_decimal_text", "is_integer_text", "null_if_empty", "strip_bom",
    "epoch_day", "hour_label", "label_is_valid", "label_to_timestamp", "yymmdd_to_date",
]
