"""Column-level functions: native Spark expressions, no Python per row."""

from tidepool.functions.text import (
    change_case,
    composite_key,
    extract_pairs,
    pair_pieces,
    field,
    remove_quotes,
    split_fields,
    tokens,
)

__all__ = ["composite_key", "extract_pairs", "field", "pair_pieces",
           "split_fields", "tokens"]
