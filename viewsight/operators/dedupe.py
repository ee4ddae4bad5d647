"""Dropping re-delivered copies.

The feeds promise that rows sharing a document or event id are full copies. So once a
query has projected the columns it needs (the id among them), a plain ``distinct`` removes
the copies: it is a hash aggregate keyed on the whole projected row, partitioned on a hash
that includes the id and therefore spread evenly, and it needs no sort. ``dropDuplicates``
on the id alone would carry the other columns through a sort-based ``first`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value, for tables whose rows with equal keys are equal."""
    if key not in df.columns:
        raise ValueError(f"the id column {key!r} must be among the projected columns")
    return df.distinct()
