"""Text normal form for spotting spelling variants.

Spark has no Unicode normalisation function, so this one is a vectorised pandas UDF
(Arrow batches). It is applied to distinct values only, never per source row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_trim_lower(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower(),
        na_action="ignore",
    )


def normal_form(text: Column) -> Column:
    """Trim surrounding white space, compose accents (NFC) and lower-case."""
    return _nfc_trim_lower(text)
