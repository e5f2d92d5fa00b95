"""Rendering of the DuckDB reference queries kept beside each pipeline."""

from __future__ import annotations

# Open range bounds used when a pipeline runs over the whole history.
OPEN_START = "1900-01-01"
OPEN_END = "2999-12-31"

# Parameters placed into the SQL text as they are (dates inside DATE '...',
# column names); every other text parameter becomes a quoted SQL literal.
RAW_PARAMS = ("start", "end", "sku_start", "as_of", "date_col", "tz_hours", "table", "column")


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def render_sql(sql: str, **params) -> str:
    """Fill ``{name}`` placeholders. ``start``/``end``/``sku_start`` of ``None``
    become open bounds, the business-day offset defaults to Seoul's nine hours, other
    ``None`` values become SQL ``NULL`` and text values quoted literals."""
    values = {"tz_hours": "9", "start": OPEN_START, "end": OPEN_END, "sku_start": OPEN_START,
              "date_col": "started_at"}
    for key, value in params.items():
        if key in RAW_PARAMS:
            if value is not None:
                values[key] = str(value)
        else:
            values[key] = _literal(value)
    return sql.format(**values)
