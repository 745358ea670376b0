"""Display formats: Brazilian money and dates, URL-style status slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case letters and the plain letters they fold to, in matching order.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿ"
PLAIN = "aaaaaaeeeeiiiiooooouuuucnyy"
# Combining diacritical marks (decomposed accents).
COMBINING_MARKS = "[\\u0300-\\u036f]"
SPACE = "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"


def brl(amount: Column) -> Column:
    """'R$ 1.234,50': '.' between thousands, ',' before the cents; NULL shows 'R$ 0,00'."""
    text = F.format_number(F.coalesce(amount, F.lit(0)).cast("decimal(38,2)"), 2)
    return F.concat(F.lit("R$ "), F.translate(text, ",.", ".,"))


def date_or_dash(value: Column, pattern: str) -> Column:
    return F.coalesce(F.date_format(value, pattern), F.lit("-"))


def status_slug(status: Column) -> Column:
    """Lower case, accents removed, each white-space character a '-', one leading '-' dropped.

    ' Pendente' gives 'pendente', 'Em Produção' gives 'em-producao', NULL gives ''.
    """
    folded = F.regexp_replace(F.translate(F.lower(status), ACCENTED, PLAIN), COMBINING_MARKS, "")
    dashed = F.regexp_replace(folded, SPACE, "-")
    return F.coalesce(F.regexp_replace(dashed, "^-", ""), F.lit(""))
