"""Header normalisation: raw report headers to snake-case ASCII column names.

Trim, lower-case, spaces to '_', dots dropped, the degree sign to 'n', accents folded to
ASCII. So 'N° do Pedido' gives 'nn_do_pedido' while 'Nº da Solicitação' gives
'no_da_solicitacao'; '/', '*' and '%' are kept.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented letters and the ordinal indicators with their ASCII forms, for the Column version.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñºª"
ASCII_FORM = "aaaaaeeeeiiiiooooouuuucnoa"


def normalize_header(name: str) -> str:
    """Python form, for renaming the columns of a frame."""
    t = name.strip().lower().replace(" ", "_").replace(".", "").replace("°", "n")
    t = unicodedata.normalize("NFKD", t)
    return "".join(ch for ch in t if not unicodedata.combining(ch)).encode("ascii", "ignore").decode("ascii")


def normalize_header_col(c: Column) -> Column:
    """Column form of ``normalize_header`` for header cells stored as data."""
    t = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    t = F.translate(t, " .°", "_\u0000n")
    t = F.regexp_replace(t, "\u0000", "")
    t = F.translate(t, ACCENTED, ASCII_FORM)
    return F.regexp_replace(t, r"[^\x00-\x7F]", "")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of a frame to its normalised header."""
    return df.toDF(*[normalize_header(c) for c in df.columns])
