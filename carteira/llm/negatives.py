"""Hard negatives: vectors of another label that score a little below an anchor's positives.

Two searches find them: one for the anchor's best rows of its own label, and one for each of
these positives among the rows of other labels, limited to the scores a little below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.vectors import search

#: Rows that a task searches at a time.
SHARD_ROWS = 1 << 18


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` a little below it.

    Both tables have ``vec_id``, ``vector`` (an array of whole numbers) and ``label``;
    anchors are rows of ``vectors``. A score is the inner product with the anchor;
    equal ones are ranked by ``vec_id``. Positives are the highest other rows of the
    anchor's label. Their negatives have another label and score ``low`` to ``high``
    percent of the positive's score, so a positive below 0 has none. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``.

    Rows without an id, vector or label take no part; of rows that repeat an id, the
    smallest (vector, label) counts. Vectors are compared with those of the same length
    only. Scores are 64-bit integers and wrap around like them.
    """
    def once(rows: DataFrame) -> DataFrame:
        rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.col("label").isNotNull())
        return (rows.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
                .select("vec_id", "row.vector", "row.label"))

    def percent(share: int, more: int) -> Column:
        """``share`` percent of the positive's score, plus ``more`` hundredths, rounded down."""
        return F.expr(f"positive_score div 100 * {share} + (positive_score % 100 * {share} + {more}) div 100")

    vectors, anchors = once(vectors), once(anchors).withColumnRenamed("vec_id", "own_id")
    best = Window.partitionBy("own_id").orderBy(F.desc("positive_score"), "positive_id")
    # A positive that scores below 0 has no negatives.
    wanted = (search(vectors, anchors, positives, same_label=True, shard_rows=SHARD_ROWS)
              .withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"})
              .withColumn("place", F.row_number().over(best))
              .filter((F.col("place") <= positives) & (F.col("positive_score") >= 0)).drop("place")
              .withColumns({"least": percent(low, 99), "most": percent(high, 0)}))
    near = search(vectors, anchors.join(wanted, "own_id"), negatives, same_label=False, shard_rows=SHARD_ROWS)
    best = Window.partitionBy("own_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
            .select(F.col("own_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
