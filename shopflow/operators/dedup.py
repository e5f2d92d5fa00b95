"""De-duplication of replayed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_ids(df: DataFrame, columns: Sequence[str] | None = None, key: str = "id") -> DataFrame:
    """One row per ``key``, keeping ``columns``.

    Rows that repeat an id are copies of one record, so the kept columns repeat
    with it and a plain DISTINCT finds the copies with hash aggregates, where
    dropping duplicates by id alone would sort. The projection comes first, so
    the shuffle carries only the needed columns; near-unique ids balance it.
    """
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    return df.distinct()
