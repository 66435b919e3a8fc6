"""Scalar column helpers.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English short month names in calendar order; the index is the zero-based month code.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Full English month names in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]

_EDGE_LINE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
_EDGE_WHITESPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and newlines."""
    return F.regexp_replace(_col(c), _EDGE_LINE_WHITESPACE, "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def month_code(c: Column | str) -> Column:
    """Zero-based month code of a month text, or NULL.

    The text is stripped of edge white space and must then equal one of the
    short names exactly (case-sensitive); anything else gives NULL.
    """
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(names, strip_edges(c))
    return F.when(pos > 0, (pos - 1).cast("int"))


def month_abbreviation(code: Column | str) -> Column:
    """Short month name (Jan..Dec) of a zero-based month code; NULL if out of range."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.try_element_at(names, (_col(code) + 1).cast("int"))


def month_name(code: Column | str) -> Column:
    """Full month name (January..December) of a zero-based month code."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.try_element_at(names, (_col(code) + 1).cast("int"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark aggregates would otherwise propagate NaN."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round in double arithmetic with ties to even: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are non-NULL, as an aggregate.

    NULL instead of an error when fewer than two pairs exist or either side
    is constant (``corr`` raises on a zero variance under ANSI mode).  Whether
    a side is constant follows from its smallest and largest value: a variance
    merged from several tasks is rarely exactly zero.
    """
    x, y = _col(x), _col(y)
    varied = varies(F.when(y.isNotNull(), x)) & varies(F.when(x.isNotNull(), y))
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when(varied & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def varies(c: Column) -> Column:
    """Whether non-NULL values differ, as an aggregate; false without any."""
    return F.coalesce(F.min(c) < F.max(c), F.lit(False))


def exact_mean(c: Column | str, scale: int = 6) -> Column:
    """Mean of non-NULL values from a decimal sum exact to ``10^-scale``.

    A floating-point sum depends on the order rows are added, so a mean that
    sits on a rounding tie (say 1199.625) could round either way depending on
    partitioning.  Summing in decimal makes the mean, and anything rounded
    from it, the same on every run and every engine.
    """
    c = _col(c)
    total = F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is zero or NULL."""
    return F.try_divide(num, den)
