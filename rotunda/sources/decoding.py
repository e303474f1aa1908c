"""Decode a column of documents into rows via Arrow. This is the only entry point to Python on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 4096
NOT_OPENED_MESSAGE = "Not opened: the file is hidden, unfinished or out of reach"


def decode_documents(
    documents: DataFrame,
    column: str,
    decode: Callable[[Any], Iterable[dict]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Replace ``column`` with the rows that ``decode`` yields for it, repeating the other columns.

    Missing ``schema`` fields are null. Output batch size is bounded regardless of how many rows a document
    yields. Spark cannot prune columns through this step, so select only the required ones first.
    """
    passthrough_fields = [field for field in documents.schema if field.name != column]
    passthrough_names = [field.name for field in passthrough_fields]
    decoded_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(decoded_schema)
    output_names = [*passthrough_names, *decoded_schema.names]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (source_index, row)
                for source_index, document in enumerate(batch.column(column))
                for row in decode(document.as_py())
            )
            while chunk := list(islice(rows, rows_per_batch)):
                source_indices, values = zip(*chunk)
                passthrough_batch = batch.select(passthrough_names).take(
                    pa.array(source_indices)
                )
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_batch.columns, *pa.array(values, row_type).flatten()],
                    output_names,
                )

    return documents.mapInArrow(
        decode_batches, StructType([*passthrough_fields, *decoded_schema.fields])
    )
