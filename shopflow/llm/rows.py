"""New columns computed by a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of texts that are worked on at once; Spark's batches are bounded by rows, of any length.
PART_BYTES = 1 << 22


def parts(batch: pa.RecordBatch, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``size`` bytes, or of one row if it is larger."""
    waiting = [batch] if batch.num_rows else []
    while waiting:
        part = waiting.pop()
        if part.num_rows == 1 or part.nbytes <= size:
            yield part
        else:
            half = part.num_rows // 2
            waiting += [part.slice(half), part.slice(0, half)]


def with_computed(df: DataFrame, columns: dict[str, T.DataType],
                  compute: Callable[[pa.RecordBatch], list[pa.Array]], by_parts: bool = False) -> DataFrame:
    """``df`` with ``columns`` added by ``compute``, which returns one array for
    each; columns of ``df`` with these names are replaced. With ``by_parts``, a batch
    is computed and returned in parts of bounded size, as long texts need."""
    replaced = {name.lower() for name in columns}
    passed = [f for f in df.schema if f.name.lower() not in replaced]
    names = [*(f.name for f in passed), *columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if by_parts:
            batches = (part for batch in batches for part in parts(batch))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in passed), *compute(batch)], names)

    fields = [T.StructField(f.name, f.dataType) for f in passed] + [T.StructField(n, t) for n, t in columns.items()]
    return df.mapInArrow(add, T.StructType(fields))
