"""Build training data from a directory's ``documents`` table: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet in the session's shared
directory, so executor loss never recomputes an earlier stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from barcast.llm.decontamination import drop_contaminated
from barcast.llm.exact_dedup import drop_exact_duplicates
from barcast.llm.near_dedup import drop_near_duplicates
from barcast.llm.piece_model import PieceModel
from barcast.llm.pieces import encode_pieces
from barcast.llm.quality import drop_low_quality
from barcast.llm.queries import (
    PIECE_VOCABULARY,
    train_quality_classifier,
    read_corpus_table,
    host_and_path_columns,
    resolve_tokenizer_path,
)
from barcast.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table. Keep all if there are no training labels.

    Documents with null or empty text are scored by their site. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, train_quality_classifier(docs, sf_dir), *host_and_path_columns()
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% five-word shingle similarity). Keep all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with a round-trip check. Null or empty text produces no ids."""
    return encode_pieces(
        docs, PieceModel.load(resolve_tokenizer_path(PIECE_VOCABULARY))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
