"""Text normalisation for search terms.

Unicode NFC composition has no built-in Spark function, so the whole
normalisation runs as one Arrow-batched pandas UDF over search queries only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(value: str | None) -> str | None:
    """NFC, lower case, outer white space removed, inner runs made one space."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).lower().split())


def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore")


def normalize_term(c: Column) -> Column:
    """Normalised search term (see :func:`normalize_text`).

    The UDF is created per call, on the driver, so importing this module on
    an executor needs no session.
    """
    return F.pandas_udf(_normalize_series, "string")(c)
