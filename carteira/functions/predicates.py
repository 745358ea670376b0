"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and the date predicates reach the Parquet reader as pushed
filters.
"""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.sources.schema import MONEY_SUM

# Status values the reports test for, exactly as stored.
SALE_COMPLETED = "Concluída"
SALE_CANCELLED = "Cancelada"
JOB_FINISHED = "Finalizado"
JOB_PENDING = "Pendente"
JOB_IN_PRODUCTION = "Em Produção"
GOAL_ACTIVE = "Ativa"

END_OF_DAY = time(23, 59, 59)


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no time zone ever shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_live_sale(status: Column | str = "status") -> Column:
    """A sale that counts for revenue: status set and not exactly 'Cancelada'."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (s != F.lit(SALE_CANCELLED))


def is_completed_sale(status: Column | str = "status") -> Column:
    """A finished sale: status exactly 'Concluída' (variants do not count)."""
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(SALE_COMPLETED)


def _parse_bound(value: str | date | None, is_end: bool) -> tuple[datetime | None, str | None]:
    """Returns (timestamp, year) for one period bound; year is set for a 4-digit bound."""
    if value is None or value == "":
        return None, None
    if isinstance(value, datetime):
        return value, None
    if isinstance(value, date):
        return datetime.combine(value, END_OF_DAY if is_end else time(0)), None
    text = str(value).strip()
    if re.fullmatch(r"\d{4}", text):
        year = int(text)
        if is_end:
            return datetime(year, 12, 31, 23, 59, 59), text
        return datetime(year, 1, 1), text
    day = date.fromisoformat(text[:10])
    return datetime.combine(day, END_OF_DAY if is_end else time(0)), None


def period_bounds(start: str | date | None, end: str | date | None,
                  year_shorthand: bool = True) -> tuple[datetime | None, datetime | None]:
    """Inclusive timestamp bounds of a report period.

    A full date starts at 00:00:00 or ends at 23:59:59 of that day, so a later
    fraction of the last second is outside. With ``year_shorthand`` a 4-digit
    bound means that whole year, and a lone year on one side also fills the
    missing side with the same year; a lone full date leaves the other side
    open.
    """
    lo, lo_year = _parse_bound(start, False)
    hi, hi_year = _parse_bound(end, True)
    if not year_shorthand and (lo_year or hi_year):
        raise ValueError("year-only bounds are not accepted here")
    if lo_year and hi is None:
        hi = datetime(int(lo_year), 12, 31, 23, 59, 59)
    if hi_year and lo is None:
        lo = datetime(int(hi_year), 1, 1)
    return lo, hi


def in_period(col: str | Column, start=None, end=None, year_shorthand: bool = True) -> Column:
    """Inclusive period predicate on a timestamp column (NULL timestamps are outside)."""
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = period_bounds(start, end, year_shorthand)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= ntz(lo))
    if hi is not None:
        cond = cond & (c <= ntz(hi))
    return cond


def filter_period(df: DataFrame, col: str, start=None, end=None,
                  year_shorthand: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in the period (see :func:`period_bounds`)."""
    if not (start or end):
        return df
    return df.filter(in_period(col, start, end, year_shorthand))


def month_range(as_of: date) -> tuple[datetime, datetime]:
    """Half-open [first day, first day of next month) of the month of ``as_of``."""
    first = datetime(as_of.year, as_of.month, 1)
    nxt = datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1)
    return first, nxt


def in_range(col: str | Column, lo: datetime | None, hi_exclusive: datetime | None) -> Column:
    """Half-open range predicate; written as a range so Parquet statistics can prune."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= ntz(lo))
    if hi_exclusive is not None:
        cond = cond & (c < ntz(hi_exclusive))
    return cond


def months_before(as_of: date, months: int) -> datetime:
    """Midnight of the same day ``months`` calendar months earlier (clamped to month end)."""
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    m += 1
    last = (date(y + (m == 12), m % 12 + 1, 1) - timedelta(days=1)).day
    return datetime(y, m, min(as_of.day, last))


_LIKE_SPECIAL = "%_\\"


def like_term(q: str) -> str:
    """The search term as a LIKE pattern body.

    '%' and '_' keep their wildcard meaning. A backslash escapes the next
    '%', '_' or backslash; before any other character it is dropped, as the
    character alone means the same.
    """
    out = []
    i = 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            if i + 1 < len(q) and q[i + 1] in _LIKE_SPECIAL:
                out.append(q[i:i + 2])
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def contains_ci(col: str | Column, q: str) -> Column:
    """``q`` occurs in the column ignoring letter case but not accents (NULL never matches)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.ilike(f"%{like_term(q)}%"), F.lit(False))


def active(col: str = "ativo") -> Column:
    """Active flag exactly true (NULL and false are inactive)."""
    return F.coalesce(F.col(col), F.lit(False))


def filter_active(df: DataFrame, flag) -> DataFrame:
    """``True``: ativo exactly true; ``False``: exactly false; anything else: both."""
    if flag is True:
        return df.filter(active())
    if flag is False:
        return df.filter(F.col("ativo") == F.lit(False))
    return df


def by_name(col: str | Column = "nome") -> Column:
    """Name under Unicode collation: case- and accent-aware ('Água', 'ana', 'Zeca')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UNICODE")


def sum0(col: str | Column, dtype=MONEY_SUM) -> Column:
    """SUM that is 0 instead of NULL when nothing is summed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is not positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def percent_1dp(achieved: Column, target: Column) -> Column:
    """achieved / target * 100 rounded half away from zero to one decimal.

    Decimal arithmetic throughout, so halves round the way they read; 0 unless
    the target is positive, NULL when the target is positive and achieved is NULL.
    """
    exact = (achieved.cast("decimal(20,2)") * F.lit(100)) / target.cast("decimal(20,2)")
    return F.when(target > 0, F.round(exact, 1).cast("double")).otherwise(F.lit(0.0))


def whole_percent(part: Column, whole: Column) -> Column:
    """round(100 * part / whole) with halves up, in whole numbers throughout; 0 when whole is 0."""
    shares = F.call_function("div", F.lit(200) * part + whole, F.lit(2) * whole)
    return F.when(whole > 0, shares).otherwise(F.lit(0)).cast("bigint")
