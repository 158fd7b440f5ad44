"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stagecast.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    The rows are computed once however often they are read, a lost executor
    recomputes from the files, and the planner knows their real size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one at a time, a null as an empty text."""
    for value in column:
        yield value.as_py() or ""


def rows_as(batch_type: pa.StructType, rows: list[tuple]) -> pa.StructArray:
    """A struct column from one tuple per row."""
    columns = list(zip(*rows)) if rows else [()] * batch_type.num_fields
    return pa.StructArray.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, batch_type)], fields=list(batch_type)
    )
