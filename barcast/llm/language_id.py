"""Compression-based language identification.

Each language has a raw-content zstandard dictionary, which is simply sample text in that language. A document is
compressed with every dictionary and assigned the language that gives the smallest compressed size.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.documents import map_texts, text_hash, texts, sanitized_text
from barcast.llm.joins import broadcast_if_small
from barcast.scratch import workspace

UNDETERMINED = "und"
SAMPLE_ROWS = 1000
DICTIONARY_BYTES = 64 * 2**10
MAX_LANGUAGES = 512
MIN_MARGIN = 0.03
# Compress in short frames. In one long frame, back-references to the text itself would outweigh the dictionary.
FRAME_BYTES = 2048
# Without padding, zstandard would store short frames uncompressed and all dictionaries would tie.
FRAME_PADDING = bytes(64)
LETTER_RUN = r"\p{L}[\p{L}\p{M}]*"


def _normalize_text(text: str) -> bytes:
    """Return the lowercased, space-delimited words as UTF-8, or empty bytes if the text has no letters."""
    words = regex.findall(LETTER_RUN, text.lower())
    return f" {' '.join(words)} ".encode() if words else b""


def train_dictionaries(
    labelled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build one dictionary per ``lang`` using equal-length excerpts from the middle of up to ``sample_rows`` texts.

    Sampling takes the distinct texts with the smallest hashes, so it is unaffected by row order and duplicates. Rows
    with a null language or no letters are skipped. About ``dictionary_bytes`` characters per language are collected
    to the driver.
    """
    df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text(), text_hash()
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_window = Window.partitionBy("lang")
    ranked_df = (
        df.drop("text")
        .distinct()
        .withColumn("rank", F.row_number().over(lang_window.orderBy("text_hash")))
    )
    excerpt_length = F.greatest(
        F.floor(dictionary_bytes / F.count("*").over(lang_window)), F.lit(1)
    ).cast("int")
    with workspace(labelled_df.sparkSession, "language-id") as checkpoint:
        sample_keys = checkpoint(
            ranked_df.filter(F.col("rank") <= sample_rows).withColumn(
                "length", excerpt_length
            )
        )
        sample = df.join(broadcast_if_small(sample_keys), ["lang", "text_hash"])
        start = (
            F.greatest(
                F.floor((F.length("text") - F.col("length")) / 2), F.lit(0)
            ).cast("int")
            + 1
        )
        excerpts = F.collect_set(
            F.struct("rank", F.substring("text", start, F.col("length")).alias("text"))
        )
        contents = (
            sample.groupBy("lang")
            .agg(F.array_join(F.sort_array(excerpts)["text"], " "))
            .take(MAX_LANGUAGES + 1)
        )
    if len(contents) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: _normalize_text(content)[:dictionary_bytes]
        for lang, content in sorted(contents)
    }


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=FRAME_BYTES, dict_size=DICTIONARY_BYTES, min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(len(content) + 16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    frames = (
        data[start : start + FRAME_BYTES] for start in range(0, len(data), FRAME_BYTES)
    )
    return sum(len(compressor.compress(frame + FRAME_PADDING)) for frame in frames)


def _classify(
    batch: pa.Array, dictionaries: Mapping[str, bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's best language and the fraction of bytes it saves over the runner-up."""
    compressors = {lang: _compressor(content) for lang, content in dictionaries.items()}
    languages = [UNDETERMINED] * len(batch)
    margins = np.zeros(len(batch))
    for i, text in enumerate(batch.to_pylist()):
        if compressors and (normalized := _normalize_text(text)):
            sizes = sorted(
                (_compressed_size(compressor, normalized), lang)
                for lang, compressor in compressors.items()
            )
            baseline_size = (
                sizes[1][0]
                if len(sizes) > 1
                else _compressed_size(_compressor(b""), normalized)
            )
            languages[i], margins[i] = sizes[0][1], max(
                0, 1 - sizes[0][0] / baseline_size
            )
    return pa.array(languages, pa.string()), margins


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Classify each row's full text and return ``doc_id``, ``best_language``, ``margin`` and ``language``.

    ``margin`` (0 to 1) is the fraction of bytes the best dictionary saves over the runner-up, or over compression
    without a dictionary if there is only one. ``language`` is the best language, or ``und`` if the margin is below
    ``min_margin``. Ties are broken alphabetically. If there are no dictionaries, or the text is null, empty or has no
    letters, both language columns are ``und`` and the margin is 0. Rows are classified independently, including
    duplicates and null ids, and other columns are ignored. Empty input returns no rows.
    """
    dictionaries = dict(dictionaries)
    scored = map_texts(
        texts(docs),
        lambda batch: _classify(batch, dictionaries),
        "best_language string, margin double",
    )
    confident_language = F.when(F.col("margin") >= min_margin, F.col("best_language"))
    return scored.withColumn("language", confident_language.otherwise(UNDETERMINED))
