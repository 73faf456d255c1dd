"""Text predicates and normal forms.

Blank and length rules strip only U+0020 (a tab or a no-break space is content), which is what
Spark's one-argument ``trim`` does. Key comparisons everywhere else are by exact text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mdrecon.functions.cols import as_col


def is_blank(column) -> Column:
    """TRUE when the value is NULL or only U+0020 spaces (the empty string included)."""
    c = as_col(column)
    return c.isNull() | (F.trim(c) == "")


def trimmed_length(column) -> Column:
    """Length in code points after removing U+0020 at both ends; NULL for NULL."""
    return F.length(F.trim(as_col(column)))


def rtrim_spaces(column) -> Column:
    """Remove trailing U+0020 only."""
    return F.rtrim(as_col(column))


def key_normal_form(column) -> Column:
    """Normal form of an identifier for near-miss matching.

    Strip U+0020 at both ends; if what remains is all ASCII digits, drop leading zeros (an
    all-zero key keeps one ``0``); otherwise keep it as is, case included.
    """
    t = F.trim(as_col(column))
    return F.when(t.rlike(r"^[0-9]+\z"), F.regexp_replace(t, r"^0+(?=[0-9])", "")).otherwise(t)


def name_key(column) -> Column:
    """Matching key of a firm name: NFC, full Unicode lower case, white-space runs collapsed to
    one space, trimmed. Spark has no Unicode normalisation built in, so this one step runs as an
    Arrow-batched pandas UDF. The function is nested so it ships to the Python workers by value
    and needs nothing but the standard library there.
    """

    def normalise(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda v: " ".join(ud.normalize("NFC", v).lower().split()),
                         na_action="ignore")

    return F.pandas_udf(normalise, StringType())(as_col(column))


def words_of(column, width: int) -> Column:
    """Words of a text in NFC, cut to its first ``width`` characters and in lower case, parted by any
    white space. NULL for NULL. An Arrow-batched pandas UDF, as :func:`name_key`."""

    def split(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        return texts.map(lambda v: ud.normalize("NFC", v)[:width].lower().split(),
                         na_action="ignore")

    return F.pandas_udf(split, "array<string>")(as_col(column))
