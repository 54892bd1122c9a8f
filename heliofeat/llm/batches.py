"""Running a text function over Arrow batches with bounded memory.

Spark hands Python workers up to ``spark.sql.execution.arrow.maxRecordsPerBatch``
rows at once, however long their texts are. ``map_texts`` cuts each batch into
pieces of limited text size and yields one result batch per piece, so a worker
holds the results of about a megabyte of text (or of one longer text) at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 500_000
PIECE_BYTES = 8_000_000


def pieces(texts: list[str], limit: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` characters, or one longer text."""
    begin = size = 0
    for row, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, row
            begin, size = row, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PIECE_BYTES``, or of one larger row."""
    for batch in batches:
        if batch.nbytes > PIECE_BYTES and batch.num_rows > 1:
            half = batch.num_rows // 2
            yield from small([batch.slice(0, half), batch.slice(half)])
        else:
            yield batch


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: list[str],
    make: Callable[[], Callable[[list[str]], list[pa.Array]]],
    schema: dict[str, str],
) -> DataFrame:
    """``keep`` columns of every row beside the columns that a function makes from its text.

    ``make`` runs once per task on the executor (to load models) and returns the
    function from a list of texts to one Arrow array per column of ``schema`` (name to Spark type).
    A null text reaches the function as an empty one. A kept column named like one of ``schema`` gives way to it.
    """
    keep = [name for name in keep if name not in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for begin, end in pieces(texts):
                kept = [batch.column(i).slice(begin, end - begin) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + function(texts[begin:end]), names)

    text = F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("_text")
    source = docs.select(*[docs[c] for c in keep], text)
    names = [*keep, *schema]
    kinds = {field.name: field.dataType.simpleString() for field in source.schema.fields[:-1]} | schema
    return source.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))
