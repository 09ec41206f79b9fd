"""Text normalization for catalog labels."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Python code of this module runs on executors; ship it by value so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def _nfc_casefold(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v.casefold()),
        na_action="ignore",
    )


def normalize_label(label: Column) -> Column:
    """Trim, case-fold and compose a label so that variants compare equal.

    ``' norte centro  '``, ``'NORTE CENTRO'`` and a decomposed-accent spelling
    all map to one value. Spark has no Unicode normalization built in, so the
    composition step runs as an Arrow-batched pandas UDF; it is applied to
    catalog rows (one per store listing), never to the sales log.
    """
    return _nfc_casefold(F.trim(label))
