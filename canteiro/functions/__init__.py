"""Column expressions for cleaning raw ERP text. All are native Spark expressions."""
from canteiro.functions.dates import br_date, br_timestamp
from canteiro.functions.numbers import br_decimal, mixed_decimal, to_long, percent_rate
from canteiro.functions.text import (
    clean_text,
    code_of,
    name_of,
    norm_text,
    trailing_id,
    truthy,
    upper_clean,
)

__all__ = [
    "br_date",
    "br_timestamp",
    "br_decimal",
    "mixed_decimal",
    "to_long",
    "percent_rate",
    "clean_text",
    "code_of",
    "name_of",
    "norm_text",
    "trailing_id",
    "truthy",
    "upper_clean",
]
