"""Period bounds: whole days, whole years and open sides, checked on generated dates."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from carteira.functions.predicates import months_before, period_bounds

days = st.dates(min_value=date(2000, 1, 1), max_value=date(2035, 12, 31))


@settings(max_examples=200, deadline=None)
@given(days, days)
def test_day_bounds_cover_whole_days(a, b):
    lo, hi = period_bounds(a.isoformat(), b.isoformat())
    assert lo == datetime(a.year, a.month, a.day)
    assert hi == datetime(b.year, b.month, b.day, 23, 59, 59)
    assert period_bounds(a.isoformat(), None) == (lo, None)


@settings(max_examples=100, deadline=None)
@given(st.integers(2000, 2035), st.integers(2000, 2035))
def test_years_cover_whole_years(y1, y2):
    assert period_bounds(str(y1), str(y2)) == (datetime(y1, 1, 1), datetime(y2, 12, 31, 23, 59, 59))
    assert period_bounds(str(y1), None) == (datetime(y1, 1, 1), datetime(y1, 12, 31, 23, 59, 59))


@settings(max_examples=200, deadline=None)
@given(days, st.integers(0, 36))
def test_months_before_keeps_the_day_or_clamps_to_month_end(d, n):
    m = months_before(d, n)
    assert (d.year * 12 + d.month) - (m.year * 12 + m.month) == n
    next_month = (m.replace(day=1) + timedelta(days=32)).replace(day=1)
    assert m.day == min(d.day, (next_month - timedelta(days=1)).day)
