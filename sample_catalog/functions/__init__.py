"""Column expressions shared by the operators (all built-in Spark functions)."""

from sample_catalog.functions.text import (
    as_text,
    blank_to_null,
    is_blank_key,
    missing_to_blank,
    quote_name,
)
from sample_catalog.functions.ids import format_id, id_number
from sample_catalog.functions.time import utc_date

__all__ = [
    "as_text",
    "blank_to_null",
    "format_id",
    "id_number",
    "is_blank_key",
    "missing_to_blank",
    "quote_name",
    "utc_date",
]
