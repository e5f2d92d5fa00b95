"""Relational building blocks shared by the pipelines."""

from shopflow.operators.dedup import distinct_ids
from shopflow.operators.movements import MOVEMENT_TYPES, daily_type_sums, type_sum_columns

__all__ = ["distinct_ids", "MOVEMENT_TYPES", "daily_type_sums", "type_sum_columns"]
