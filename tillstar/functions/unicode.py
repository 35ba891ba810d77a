"""Unicode normalisation, which Spark has no built-in for (an Arrow-batched UDF)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (NULL stays NULL)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)
