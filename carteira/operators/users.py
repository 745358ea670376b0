"""Login accounts (``usuarios``): address checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.shapes import strip_ws
from carteira.sources.tables import Tables


def normalise_email(col: F.Column) -> F.Column:
    """Trimmed of surrounding white space and lower-cased, as new accounts store it."""
    return F.lower(strip_ws(col))


def email_availability(t: Tables, probes: DataFrame) -> DataFrame:
    """For each probed address, whether a new account could still use it.

    The probe is normalised and compared with the addresses as stored, which
    are not normalised: an account stored as 'X@Y.TEST' does not block
    'x@y.test'. Stored addresses are unique, so the left join keeps one row
    per probe.
    """
    taken = t.usuarios.select(F.col("email").alias("_taken")).distinct()
    p = probes.select(F.col(probes.columns[0]).alias("email"))
    joined = p.join(taken, normalise_email(F.col("email")) == F.col("_taken"), "left")
    return joined.select("email", F.col("_taken").isNull().alias("disponivel"))
