"""Apply vectorized functions to a text column in cache-sized chunks of whole texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 18


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of roughly ``chunk_bytes`` each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 16, dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each Arrow batch into smaller batches by applying ``iter_chunk_slices`` to its last column."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch.columns[-1], chunk_bytes):
            yield batch[chunk]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    keep: Sequence[Column | str] = ("doc_id",),
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of texts and return the ``keep`` columns plus the ``schema`` columns it computes.

    ``func`` returns a dict of columns with one value per text. To return a different number of rows, it must also
    include ``row``, the index of each output row's source text within the chunk.
    """
    input_df = df.select(*keep, text_or_empty(text).alias("_text"))
    result_schema = StructType.fromDDL(schema)
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema])
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, chunk_bytes):
            *passthrough_cols, texts = chunk.columns
            result = func(texts)
            if "row" in result:
                passthrough_cols = [
                    values.take(result["row"]) for values in passthrough_cols
                ]
            yield pa.record_batch(
                [
                    *passthrough_cols,
                    *pa.record_batch(result, schema=arrow_schema).columns,
                ],
                names=output_schema.names,
            )

    return input_df.mapInArrow(process_batches, output_schema)


def text_predicate(
    predicate: Callable[[pa.Array], np.ndarray], chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Return a boolean column that evaluates ``predicate`` on the ``text`` column, one chunk at a time."""

    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        mask = np.empty(len(texts), bool)
        for chunk in iter_chunk_slices(texts, chunk_bytes):
            mask[chunk] = predicate(texts[chunk])
        return pa.array(mask)

    return arrow_udf(evaluate_predicate, "boolean")(text_or_empty())
