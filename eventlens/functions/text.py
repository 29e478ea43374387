"""String helpers: strict number fields and canonical place names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import col_of

# A whole number as the log producers write it: optional sign, ASCII digits.
# \z, not $: in Java regex $ also matches before a final line terminator, so
# "12\r" would pass.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def strict_long(c: str | Column) -> Column:
    """BIGINT when the text is a signed run of ASCII digits that fits, else null.

    Spark's own cast trims white space and accepts other forms; log fields
    with spaces, quotes or a byte-order mark must be rejected instead.
    """
    c = col_of(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def strict_int(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


@F.pandas_udf(T.StringType())
def _canonical(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def canonical_name(c: str | Column) -> Column:
    """Case-, space- and normal-form-insensitive form of a place name.

    Unicode NFC, then surrounding white space removed, then Unicode lower
    case.  Composition has no JVM-side SQL function, so this is a vectorised
    pandas UDF; apply it to distinct values, not to every event row.
    """
    return _canonical(col_of(c))
