"""Landed file exports read with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the stock-adjustment export, in the order of its files.
ADJUSTMENT_COLUMNS = {
    "id": "bigint", "warehouse_id": "bigint", "sku_id": "bigint", "status": "string", "type": "string", "reason": "string",
    "adjusted_quantity": "bigint", "adjusting_quantity": "bigint", "updated_at": "timestamp_ntz",
}
ADJUSTMENT_NUMBERS = ("adjusted_quantity", "adjusting_quantity")
_MARK = "\ufeff"  # byte-order mark that opens a file


def _typed(name: str, kind: str) -> Column:
    text = F.trim(name)
    if name in ADJUSTMENT_NUMBERS:
        text = F.when(F.coalesce(text, F.lit("")) == "", "0").otherwise(text)
    return text.try_cast(kind)


def adjustment_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock adjustments from the text lines (``line``) of landed CSV files.

    Header and empty lines are skipped and blank quantities are 0. A line with a
    value that cannot be read, such as ``12x`` for a number, or without an id is
    not guessed at: it is returned whole in the second table, with its faults.
    """
    names = list(ADJUSTMENT_COLUMNS)
    text = F.ltrim(F.regexp_replace("line", f"^{_MARK}", ""))
    cells = F.from_csv(text, ", ".join(f"{n} string" for n in names))
    rows = lines.where((F.length(F.trim("line")) > 0) & ~text.startswith(",".join(names[:3]))).select("line", cells.alias("c"))
    rows = rows.select("line", "c.*")
    typed = {n: _typed(n, kind) for n, kind in ADJUSTMENT_COLUMNS.items()}
    given = {n: F.length(F.trim(n)) > 0 for n in names}
    faults = F.array_compact(F.array(*[
        F.when(typed[n].isNull() & (F.coalesce(given[n], F.lit(False)) | F.lit(n == "id")), n) for n in names]))
    rows = rows.withColumn("faults", faults)
    return rows.where(F.size("faults") == 0).select(*[c.alias(n) for n, c in typed.items()]), rows.where(
        F.size("faults") > 0).select("line", "faults")
