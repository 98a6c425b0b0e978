"""Training rows for classifiers that learn from the ``labels`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.tables import id_remainder

# Every fifth document by id checksum is kept out of training.
FOLDS = 5
# A classifier learns from about this many labelled rows, however many there are.
TRAINING_ROWS = 20_000


def training_labels(labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``label`` and ``fold`` (1 to 4) of about ``rows`` labelled documents outside the held-out fold.

    The sample follows a hash of the id, so it is the same in every run. Its bounded size lets it be
    broadcast, so no text has to be shuffled to meet its label.
    """
    fold = id_remainder(FOLDS)
    usable = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold != 0))
    share = rows / max(rows, usable.count())
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1_000_000)) < share * 1_000_000)
    return F.broadcast(chosen.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"), F.max(fold).alias("fold")))
