"""Column expressions shared by the operators; all are built-in Spark functions."""

from cobbler.functions.text import (
    as_of_literal,
    byte_width,
    key_text,
    norm_key,
    read_date_text,
    read_number_text,
    to_model_type,
)

__all__ = [
    "as_of_literal",
    "byte_width",
    "key_text",
    "norm_key",
    "read_date_text",
    "read_number_text",
    "to_model_type",
]
