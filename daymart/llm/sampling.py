"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so the same table gives the same sample. Rows without a
    label are left out. Labels are a classifier's classes: few enough for their counts to be
    collected.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share[F.col(label)])
