"""Raw feeds in, model-shaped DataFrames out."""

from cobbler.sources.conform import conform, conform_all
from cobbler.sources.raw import RAW_SCHEMAS, raw_schema, read_all, read_raw

__all__ = ["RAW_SCHEMAS", "conform", "conform_all", "raw_schema", "read_all", "read_raw"]
