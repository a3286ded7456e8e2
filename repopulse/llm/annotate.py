"""Add columns that are computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def annotate(rows: DataFrame, text: str, fields: T.StructType, compute: Callable[[pa.Array], list],
             keep: list[str] | None = None) -> DataFrame:
    """``rows`` with the columns ``fields``, which ``compute`` makes from a batch of ``text``.

    ``compute`` gets an Arrow array and returns one array per field. Only the columns ``keep``
    (default: all) come back; one that is named like a new field gives way to it. Row order and
    number stay, in every partition.
    """
    keep = rows.columns if keep is None else keep
    keep = [c for c in keep if c.lower() not in {f.name.lower() for f in fields}]
    # Columns travel by position, so their names can't clash. A text that is kept is sent once.
    at = keep.index(text) if text in keep else len(keep)
    sent = rows.select(*[rows[f"`{c}`"] for c in keep], *([] if at < len(keep) else [rows[f"`{text}`"]]))
    sent = sent.toDF(*[f"c{i}" for i in range(len(sent.columns))])
    schema = T.StructType([*sent.schema.fields[:len(keep)], *[T.StructField(f"f{i}", f.dataType) for i, f in enumerate(fields)]])
    # Strings come as plain strings whatever their collation, so the batch's own columns are reused.
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            made = compute(batch.column(at))
            made = [pa.array(x, arrow.field(len(keep) + i).type) if not isinstance(x, (pa.Array, pa.ChunkedArray)) else x
                    for i, x in enumerate(made)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=arrow.names)

    return sent.mapInArrow(run, schema).toDF(*keep, *[f.name for f in fields])


def numbered(rows: DataFrame, text: str) -> tuple[DataFrame, str]:
    """``rows`` with its columns named by place, so that added ones can't clash, and the name of ``text`` there."""
    names = [f"column{i}" for i in range(len(rows.columns))]
    return rows.toDF(*names), names[[c.lower() for c in rows.columns].index(text)]
