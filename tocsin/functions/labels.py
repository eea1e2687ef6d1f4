"""The binary toxicity label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six human label columns of the comment export, in export order.
TOXICITY_COLUMNS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]


def binary_label(df: DataFrame) -> Column:
    """1 when any label column is at least 1, else 0.

    The six-column rule applies only when all six columns exist; otherwise only
    ``toxic`` counts. Nulls are skipped, an all-null row is 0, and zero or
    negative values are not toxic. Without a ``toxic`` column this raises
    ``ValueError`` before any job runs.
    """
    present = set(df.columns)
    if all(c in present for c in TOXICITY_COLUMNS):
        top = F.greatest(*[F.col(c) for c in TOXICITY_COLUMNS])
    elif "toxic" in present:
        top = F.col("toxic")
    else:
        raise ValueError("the comment table needs a 'toxic' column or all six toxicity label columns")
    return F.coalesce(top >= 1, F.lit(False)).cast("int")
