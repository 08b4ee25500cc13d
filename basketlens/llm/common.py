"""Helpers the text operators share.

Text travels to Python tasks as UTF-8 bytes in Arrow batches: ``bytes.split``
and ``bytes.lower`` then follow the ASCII rules of the word definitions below
exactly, whatever other scripts a text holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlens.session import written

_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words made of ASCII letters, digits and any non-ASCII
    characters; everything else separates."""
    return text.translate(_WORD_BYTES).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words as written, separated by ASCII white space."""
    return text.split() if text else []


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_texts(
    docs: DataFrame,
    columns: Iterable[str],
    rows_of: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    lists: bool = True,
) -> DataFrame:
    """Run ``rows_of`` over the named columns of every partition.

    ``rows_of`` gets an iterator of batches, each a dict of columns (strings
    as bytes), and yields dicts of output columns. Columns are lists, or Arrow
    arrays if ``lists`` is false. Spark bounds batches in bytes and they are
    handed on as they come, so a task holds one at a time.
    """
    kinds = dict(docs.dtypes)
    chosen = docs.select(*(F.col(c).cast("binary").alias(c) if kinds[c] == "string" else F.col(c) for c in columns))
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def column(values, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = (dict(zip(b.schema.names, b.columns, strict=True)) for b in batches)
        if lists:
            taken = ({n: c.to_pylist() for n, c in b.items()} for b in taken)
        for out in rows_of(taken):
            yield pa.RecordBatch.from_arrays([column(out[f.name], f.type) for f in arrow], schema=arrow)

    return chosen.mapInArrow(run, schema)


#: Tables that later steps reread: never recomputed, also after a lost executor.
stored = written
