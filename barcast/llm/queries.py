"""Queries that run the corpus operators on a directory of tables. Each query takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.decontamination import flag_contaminated
from barcast.llm.exact_dedup import find_exact_duplicates
from barcast.llm.language_id import identify_languages, train_dictionaries
from barcast.llm.language_model import score_texts, train_model
from barcast.llm.near_dedup import SimilarityRule, find_near_duplicates
from barcast.llm.piece_model import PieceModel
from barcast.llm.pieces import encode_pieces
from barcast.llm.quality import classify_quality, fit_defect_models
from barcast.llm.quality_evidence import DefectModel
from barcast.llm.sharding import assign_shards
from barcast.llm.token_counts import ByteBpe, count_tokens

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int) -> Column:
    """Flag the documents in the holdout fold, one of ``num_folds``. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> list[DefectModel]:
    """Train the text classifier on the labels in ``data_dir``. A good document is neither junk nor toxic."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_defect_models(
        docs, labels, {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    )


def host_and_path_columns() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for the host and path of documents that have no URL."""
    return F.col("source"), F.col("lang")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and one of 256 shards."""
    return assign_shards(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus, alongside a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    model = train_model(docs, learn_from=~held_out(7))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag those exceeding a 1,024-token context window."""
    tokenizer = ByteBpe.load(resolve_tokenizer_path(BPE_VOCABULARY, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir), tokenizer)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on 3/4 of the corpus, and flag low-confidence predictions."""
    docs = read_corpus_table(spark, data_dir)
    return identify_languages(
        docs, train_dictionaries(docs.filter(~held_out(4)))
    ).select(
        "doc_id",
        held_out(4),
        F.col("best_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") != F.col("best_language")).alias("rejected"),
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    return encode_pieces(read_corpus_table(spark, data_dir), model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being good from its text and site, and flag the documents to keep."""
    docs = read_corpus_table(spark, data_dir)
    return classify_quality(
        docs, train_quality_classifier(docs, data_dir), *host_and_path_columns()
    ).drop("text_hash")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose word bigrams have at least 80% Jaccard similarity."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityRule(shingle_words=2)
    ).drop("text_hash")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after whitespace normalisation."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("text_hash")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other numbers, names and units."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
