"""Missing-value words.

CSV feeds mark missing values in many ways. When a member is loaded, a field
equal to one of these texts (exactly: case and spaces count) becomes NULL, in
every column, so a stop literally named ``NA`` loads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value words of the pandas CSV reader, plus the empty text.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_token(col: Column) -> Column:
    """``col``, or NULL when it is empty or a missing-value word."""
    return F.when(~col.isin(*NULL_TOKENS), col)
