"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    body bucket digest doc evidence host kept key label line listed n_bytes n_tokens node path place row score shard
    size slot text_hash words _cell _listed _salt _unset
""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(
        "w" + word_id.translate(str.maketrans("0123456789", "aeioutnrsl"))
        for word_id in word_ids
    )


LONG = generate_text(0, 120_000)
# Covers null, empty, blank and very long texts, duplicate rows, one id with two texts, and null ids.
EDGE_CASE_ROWS = [
    (101, None),
    (102, ""),
    (103, " \t\n\x0b\x0c\r"),
    (104, LONG),
    (105, "x" * 30_000),
    (106, "Said twice, word for word."),
    (106, "Said twice, word for word."),
    (107, "One id"),
    (107, "two texts"),
    (None, "Nobody gave this an id"),
    (None, None),
    (108, "Ünïcode 日本語 😀\u00a0no-break \x00 nul"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *string_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``string_columns``, plus extra columns to test name collisions."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *string_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in string_columns
    }
    return spark.createDataFrame(table).withColumns(extra_columns).coalesce(3)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Convert rows, or the selected columns of a DataFrame, to a sorted list of tuples."""
    return sorted(
        map(tuple, rows.select(*columns).collect() if columns else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
