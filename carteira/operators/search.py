"""Search for many terms at once.

A separate search per term reads the whole table for each. Here the rows are listed
once per sequence of three letters they contain. A term can only occur in the rows
listed under each of its own sequences, so it is compared with those under its rarest
one. Terms of one or two letters use sequences of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize

LETTERS = 3


def sequences(text: Column, length: Column) -> Column:
    """Distinct sequences of ``length`` letters in a text; none if it is shorter."""
    last = F.length(text) - length + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: text.substr(i, length))))


def search_terms(rows: DataFrame, columns: list[str], terms: DataFrame) -> DataFrame:
    """Every row of ``rows`` that contains a term in one of ``columns``: ``termo`` and the row.

    ``terms`` has a column ``termo``. Letter case is ignored, accents count, and every
    character of a term stands for itself. Repeated terms count once; NULL and ''
    match nothing.
    """
    lowered = F.lower("termo")
    terms = materialize(terms.filter(F.length("termo") > 0).select("termo", lowered.alias("_t")).distinct(), "terms")
    size = F.least(F.length("_t"), F.lit(LETTERS))
    asked = terms.select("termo", "_t", F.explode(sequences(F.col("_t"), size)).alias("_letras"))
    lengths = [r[0] for r in terms.select(size.alias("_n")).distinct().collect()]
    # Letters that occur in no term aren't listed, and a sequence never crosses two columns.
    found = F.array_distinct(F.flatten(F.array_compact(F.array(
        *[sequences(F.lower(c), F.lit(n)) for c in columns for n in lengths]))))
    if not lengths:
        return rows.limit(0).withColumn("termo", F.lit(None).cast("string")).select("termo", *rows.columns)
    listed = materialize(rows.select("*", F.explode(found).alias("_letras"))
                         .join(asked.select("_letras").distinct(), "_letras", "left_semi"), "listed-rows")
    counts = listed.groupBy("_letras").agg(F.count(F.lit(1)).alias("_linhas"))
    rarest = (asked.join(counts, "_letras", "left").groupBy("termo", "_t")
              .agg(F.min_by("_letras", F.struct(F.coalesce("_linhas", F.lit(0)), "_letras")).alias("_letras")))
    contains = F.greatest(*[F.coalesce(F.lower(c).contains(F.col("_t")), F.lit(False)) for c in [*columns, columns[0]]])
    return listed.join(rarest, "_letras").filter(contains).select("termo", *rows.columns)
