"""Column expressions for the business rules, all built from Spark's own functions so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewsight.config import (
    CHANGED,
    DEFAULT,
    ERROR_TYPE,
    PLACEHOLDER_CONTRACT,
    UNCHANGED,
    AnalysisConfig,
    Period,
    TierRules,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_type(app_name: str | Column, config: AnalysisConfig = DEFAULT) -> Column:
    """Content type of an app name: exact, case-sensitive match, otherwise 'Error'."""
    app = _col(app_name)
    expr = None
    for t in config.content_types:
        cond = app.isin(*t.apps)
        expr = F.when(cond, F.lit(t.label)) if expr is None else expr.when(cond, F.lit(t.label))
    return expr.otherwise(F.lit(ERROR_TYPE))


def is_mapped_app(app_name: str | Column, config: AnalysisConfig = DEFAULT) -> Column:
    """True when the app name is one of the known names; NULL names are not mapped."""
    return F.coalesce(_col(app_name).isin(*config.app_names), F.lit(False))


def is_real_contract(contract: str | Column) -> Column:
    """A contract that is neither NULL nor the placeholder of unbound boxes."""
    c = _col(contract)
    return c.isNotNull() & (c != F.lit(PLACEHOLDER_CONTRACT))


def is_valid_viewing(
    contract: str | Column,
    app_name: str | Column,
    duration: str | Column,
    config: AnalysisConfig = DEFAULT,
) -> Column:
    """A record counts toward usage: mapped app, real contract, non-negative duration."""
    d = _col(duration)
    return (
        is_real_contract(contract)
        & is_mapped_app(app_name, config)
        & d.isNotNull()
        & (d >= 0)
    )


def is_valid_viewing_lenient(
    contract: str | Column,
    app_name: str | Column,
    duration: str | Column,
    config: AnalysisConfig = DEFAULT,
) -> Column:
    """The looser rule: a mapped record survives if its duration is non-negative OR its
    contract is not the placeholder, under three-valued logic (NULL drops the row)."""
    keep = (_col(duration) >= 0) | (_col(contract) != F.lit(PLACEHOLDER_CONTRACT))
    return is_mapped_app(app_name, config) & F.coalesce(keep, F.lit(False))


def usage_band(total: str | Column, q1: Column, q3: Column) -> Column:
    """'lower' below q1, 'upper' above q3, otherwise 'middle' (bounds are inclusive).

    A NULL total falls through to 'middle', as comparisons with NULL are not true.
    """
    t = _col(total)
    return F.when(t < q1, "lower").when(t > q3, "upper").otherwise("middle")


def engagement_tier(
    band: str | Column, active_days: str | Column, rules: TierRules = TierRules()
) -> Column:
    """'low', 'medium' or 'high' from usage band and active days; NULL if either is NULL."""
    b, d = _col(band), _col(active_days)
    lower = b == F.lit("lower")
    other = b.isin("middle", "upper")
    return (
        F.when(lower & (d <= rules.lower_max_days), "low")
        .when(lower & (d > rules.lower_max_days), "medium")
        .when(other & (d <= rules.other_max_days), "medium")
        .when(other & (d > rules.other_max_days), "high")
    )


def taste(config: AnalysisConfig = DEFAULT) -> Column:
    """Tags of the content types with a non-NULL total, joined by ', ' in fixed order.

    Reads the usage-matrix columns; a total of 0 counts as watched.
    """
    return F.concat_ws(
        ", ",
        *[F.when(F.col(t.column).isNotNull(), F.lit(t.tag)) for t in config.content_types],
    )


def favourite_type(config: AnalysisConfig = DEFAULT) -> Column:
    """Content type with the largest total among the usage-matrix columns.

    Types are tried in label order, so ties go to the smallest label. NULL when the
    contract watched nothing valid.
    """
    cols = [F.col(t.column) for t in config.content_types]
    top = F.greatest(*cols)
    expr = None
    for t, c in zip(config.content_types, cols):
        cond = c == top
        expr = F.when(cond, F.lit(t.label)) if expr is None else expr.when(cond, F.lit(t.label))
    return expr


def period_of(event_date: str | Column, periods: tuple[Period, ...]) -> Column:
    """Name of the period an event date falls in; NULL outside every period."""
    d = _col(event_date)
    expr = None
    for p in periods:
        cond = d.between(F.lit(p.start), F.lit(p.end))
        expr = F.when(cond, F.lit(p.name)) if expr is None else expr.when(cond, F.lit(p.name))
    return expr


def change_label(first: str | Column, second: str | Column) -> Column:
    """'Changed' when the two genres differ, otherwise 'Unchanged'."""
    return F.when(_col(first) != _col(second), F.lit(CHANGED)).otherwise(F.lit(UNCHANGED))


def change_detail(first: str | Column, second: str | Column) -> Column:
    """'first>second' when the genres differ, otherwise 'Unchanged'."""
    a, b = _col(first), _col(second)
    return F.when(a != b, F.concat_ws(">", a, b)).otherwise(F.lit(UNCHANGED))


def since_epoch(ts: str | Column) -> Column:
    """Time from 1970-01-01 to a timestamp without time zone, as an interval.

    A plain difference of wall-clock times, so clock changes of the session's zone do not
    alter the order.
    """
    return _col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
