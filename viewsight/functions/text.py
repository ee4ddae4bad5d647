"""Keyword normalisation and accent folding.

Spark has no Unicode normalisation function, so these run as Arrow-batched pandas UDFs.
Callers apply them after aggregating by the raw keyword, so the Python work grows with the
number of distinct keywords, not with the number of events.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The functions below run in Python workers. Shipping this module's code with the tasks
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_one(text: str | None) -> str | None:
    """NFC, full lower-casing, outer white space removed, inner runs collapsed to one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def plain_one(text: str | None) -> str | None:
    """Normalised text without accents, left decomposed: no combining marks, 'đ' as 'd'."""
    norm = normalize_one(text)
    if norm is None:
        return None
    decomposed = unicodedata.normalize("NFD", norm)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).replace("đ", "d")


def fold_one(text: str | None) -> str | None:
    """``plain_one`` with the characters composed again, so that each counts as one."""
    plain = plain_one(text)
    return None if plain is None else unicodedata.normalize("NFC", plain)


@pandas_udf(StringType())
def normalize_keyword(s: pd.Series) -> pd.Series:
    return s.map(normalize_one, na_action="ignore")


@pandas_udf(StringType())
def fold_keyword(s: pd.Series) -> pd.Series:
    return s.map(fold_one, na_action="ignore")


@pandas_udf(StringType())
def plain_keyword(s: pd.Series) -> pd.Series:
    return s.map(plain_one, na_action="ignore")
