"""Document conventions shared by all corpus operators, and helpers for reading and filtering documents.

Null text is treated as empty. Operators select only the columns they need, so extra columns cannot cause name clashes.
A document is keyed by ``doc_id`` and ``text_hash``: duplicate rows are one document, and rows with different texts
are distinct documents even if their ids are equal or null.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.llm.joins import bloom_filtered_join
from barcast.llm.ragged import slices_by_size

# Bytes of text a task processes per batch. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 4 * 2**20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_hash() -> Column:
    """Hash the sanitized text, to distinguish documents with equal or null ids."""
    return F.xxhash64(sanitized_text()).alias("text_hash")


def document_key(hash_col: Column | str = "text_hash") -> Column:
    """Build a document's composite key as a non-null struct that sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    hash_col = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        hash_col.alias("text_hash"),
    )


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and the sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *extra_cols, sanitized_text()
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into chunks of about ``BATCH_BYTES`` of text. Individual texts are never split."""
    for batch in batches:
        for chunk in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            yield batch[chunk]
            pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to ``input_cols`` in Arrow batches, replacing them with the columns declared in ``output_ddl``."""
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = func(*batch.select(input_cols).columns)
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return bloom_filtered_join(
        docs,
        keys_df.select(document_key().alias("doc")),
        "doc",
        how,
        document_key(text_hash()),
    )


def filter_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose ``doc_id`` and ``text_hash`` are in ``keys_df``, which must be materialized."""
    return _join_on_document_key(docs, keys_df, "left_semi")


def drop_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` and ``text_hash`` are in ``keys_df``, which must be materialized."""
    return _join_on_document_key(docs, keys_df, "left_anti")
