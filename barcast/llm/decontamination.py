"""Detect benchmark items in documents, including copies with changed numbers, names and units.

Both sides are normalised to templates that replace those words with typed placeholders (slots), and sliding windows
of the templates are hash-joined. A match counts if the substitutions are consistent: repeated item values map to the
same document value, and distinct values stay distinct. Windows are also joined on the words themselves, which finds
copies that differ in case and items that contain only slots. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.documents import (
    drop_documents,
    document_key,
    text_hash,
    sanitized_text,
)
from barcast.llm.joins import bloom_filtered_join
from barcast.scratch import materialize, workspace

# A word is a run of letters, a number with its separators, or a unit symbol.
WORD_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[%$€£¥°]"
# English number words and units. Units also match with a plural "s".
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet yard
    mile mg g kg gram kilogram ton tonne ounce oz pound lb ml liter litre gallon cup second minute hour day week month
    year mph kph celsius fahrenheit degree ° percent % cent dollar euro yen rupee $ € £ ¥
""".split()
# Template tokens for numbers, names and units. All other words are represented by their hash.
PLACEHOLDERS = NUMBER, NAME, UNIT = 1, 2, 3


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` words must cover ``min_words`` of the item's words or the fraction ``min_coverage``.
    Items shorter than a window are matched whole. Items under ``min_item_words`` are skipped, because they would
    match by chance. ``min_consistency`` is the fraction of a match's substitutions that must be one-to-one. A match
    with substitutions must also contain half a window of fixed (non-slot) words, or all of the item's fixed words.
    """

    window: int = 8
    min_words: int = 13
    min_coverage: float = 0.6
    min_item_words: int = 5
    min_consistency: float = 0.85


def _canonicalize_word(word: Column, hashed: Column) -> Column:
    """Return the word's placeholder, or its hash if none applies. Mixed-case words are treated as names."""

    def is_in(vocabulary: Sequence[str]) -> Column:
        return hashed.isin(*(F.xxhash64(F.lit(term.upper())) for term in vocabulary))

    return (
        F.when(is_in([*UNITS, *(f"{unit}s" for unit in UNITS)]), UNIT)
        .when(((word < ":") & (word >= "0")) | is_in(NUMBER_WORDS), NUMBER)
        .when((word != F.lower(word)) & (word != F.upper(word)), NAME)
        .otherwise(hashed)
    )


def _build_templates(df: DataFrame, *keys: Column) -> DataFrame:
    """Tokenize each row and return its ``keys``, case-insensitive word hashes (``words``) and ``template``."""
    tokenized = df.select(
        *keys,
        F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0).alias("spelled"),
    )
    hashed = tokenized.withColumn(
        "words", F.transform("spelled", lambda word: F.xxhash64(F.upper(word)))
    )
    return hashed.withColumn(
        "template", F.zip_with("spelled", "words", _canonicalize_word)
    ).drop("spelled")


def _window_key(array_col: str, start: Column, width: int) -> Column:
    """Hash ``width`` array elements from ``start``, or fewer at the end of the array, without copying them."""
    return F.xxhash64(*(F.get(array_col, start + i) for i in range(width)))


def _item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Index every window of every benchmark item by both its word hash and its template hash.

    A slot-only template would match any list of numbers or names. Such a window instead uses the template keys of the
    nearest windows on either side that contain a fixed word, and records its ``offset`` from them.
    """
    item_key = F.struct(
        F.col("item_id").cast("long").alias("item_id"), text_hash()
    ).alias("item")
    fixed_positions = F.array_compact(
        F.transform(
            "template", lambda word, pos: F.when(~word.isin(*PLACEHOLDERS), pos)
        )
    )
    items = _build_templates(benchmark, item_key).withColumns(
        {"item_words": F.size("words"), "fixed": fixed_positions}
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("item_words") - rules.window, F.lit(0))
    )
    windows = items.withColumn(
        "item_start",
        F.explode(F.when(F.col("item_words") >= rules.min_item_words, starts)),
    )
    start = F.col("item_start")
    original, pattern = (
        F.slice(name, start + 1, rules.window) for name in ("words", "template")
    )

    def key_struct(array_col: str, anchor: Column) -> Column:
        return F.struct(
            _window_key(array_col, anchor, rules.window).alias("key"),
            (start - anchor).alias("offset"),
        )

    prev_anchor = F.array_max(F.filter("fixed", lambda pos: pos < start))
    next_anchor = (
        F.array_min(F.filter("fixed", lambda pos: pos > start)) - rules.window + 1
    )
    is_slot_only = F.forall(pattern, lambda word: word.isin(*PLACEHOLDERS))
    anchors = F.when(
        is_slot_only, F.array_compact(F.array(prev_anchor, next_anchor))
    ).otherwise(F.array(start))
    keys = F.concat(
        F.array(key_struct("words", start)),
        F.transform(anchors, lambda pos: key_struct("template", pos)),
    )
    return windows.select(
        "item",
        "item_words",
        F.size("fixed").alias("item_fixed"),
        "item_start",
        original.alias("original"),
        pattern.alias("pattern"),
        F.inline(keys),
    ).distinct()


def _document_windows(
    docs: DataFrame, widths: Sequence[int], max_offset: int
) -> DataFrame:
    """Return every window of every document, keyed by both its word hash and its template hash.

    A window that may be adjacent to a run of slots includes up to ``max_offset`` context words on either side.
    ``lead`` is the number of context words before the window.
    """
    df = _build_templates(docs, document_key(text_hash()).alias("doc"))
    last_start = F.size("words") - min(widths)
    df = df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    start, max_width = F.col("start"), max(widths)
    keys = [
        _window_key(name, start, width)
        for name in ("words", "template")
        for width in widths
    ]
    inner_slot_checks = (
        F.get("template", start + i).isin(*PLACEHOLDERS)
        for i in range(1, max_width - 1)
    )
    margin = F.when(
        reduce(and_, inner_slot_checks, F.lit(max_offset > 0)), max_offset
    ).otherwise(0)
    lead = F.least(margin, start)
    return df.withColumn("key", F.explode(F.array(*keys))).select(
        "doc",
        "start",
        "key",
        lead.alias("lead"),
        *(
            F.slice(name, start - lead + 1, lead + max_width + margin).alias(name)
            for name in ("words", "template")
        ),
    )


def _align_matched_words(candidates: DataFrame) -> DataFrame:
    """Verify candidate windows and return one row per document, matched item word and alignment (``shift``)."""
    width = F.size("original")
    start = F.col("lead") + F.col("offset")
    slices = {
        name: F.slice(name, F.greatest(start, F.lit(0)) + 1, width)
        for name in ("words", "template")
    }
    candidates = candidates.filter(start >= 0).withColumns(slices)
    is_verbatim = F.col("words") == F.col("original")
    is_template_match = F.col("template") == F.col("pattern")
    verified = candidates.withColumn("verbatim", is_verbatim).filter(
        is_verbatim | is_template_match
    )
    words = verified.select(
        "*", F.posexplode("original").alias("step", "item_value")
    ).select(
        "doc",
        "item",
        "item_words",
        "item_fixed",
        (F.col("start") + F.col("offset") - F.col("item_start")).alias("shift"),
        (F.col("item_start") + F.col("step")).alias("position"),
        "item_value",
        F.get("words", "step").alias("doc_value"),
        F.get("pattern", "step").isin(*PLACEHOLDERS).alias("slot"),
        "verbatim",
    )
    return words.groupBy(*words.columns[:-1]).agg(
        F.bool_or("verbatim").alias("verbatim")
    )


def _slot_consistency() -> Column:
    """Score an alignment: 1 if item and document slot values map one-to-one, lower with each conflict."""

    def count_distinct(*cols: str) -> Column:
        slot_values = F.collect_set(F.when(F.col("slot"), F.struct(*cols)))
        return F.size(slot_values.over(Window.partitionBy("doc", "item", "shift")))

    min_distinct = F.least(count_distinct("item_value"), count_distinct("doc_value"))
    return F.coalesce(
        F.try_divide(min_distinct, count_distinct("item_value", "doc_value")),
        F.lit(1.0),
    )


def _has_enough_fixed_words(rules: ContaminationRules) -> Column:
    """Check that an alignment matches enough fixed words to rule out a coincidental sequence of slots."""
    fixed_count = F.count_if(~F.col("slot")).over(
        Window.partitionBy("doc", "item", "shift")
    )
    return (2 * fixed_count >= rules.window) | (fixed_count == F.col("item_fixed"))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    Columns: ``doc_id``, ``text_hash``, ``item_id``, ``matched_words``, ``coverage``, ``changed_slots`` (0 for a
    verbatim copy), and the zero-based document span ``first_word`` to ``last_word``. If the benchmark index is small
    enough to broadcast, only matching windows are shuffled; otherwise, those that pass a Bloom filter of its keys are.
    """
    with workspace(docs.sparkSession, "decontamination") as checkpoint:
        index = checkpoint(_item_windows(benchmark, rules))
        max_offsets = dict(
            index.groupBy(F.size("original")).agg(F.max(F.abs("offset"))).collect()
        ) or {rules.window: 0}
        candidates = bloom_filtered_join(
            _document_windows(docs, list(max_offsets), max(max_offsets.values())),
            index,
            "key",
        )
        is_valid = (
            _slot_consistency() >= rules.min_consistency
        ) & _has_enough_fixed_words(rules)
        matched_words = (
            _align_matched_words(candidates)
            .withColumn("fitting", is_valid)
            .filter("verbatim or fitting")
        )
        changed_position = F.when(
            F.col("item_value") != F.col("doc_value"), F.col("position")
        )
        matches = matched_words.groupBy("doc", "item", "item_words").agg(
            F.size(F.collect_set("position")).alias("matched_words"),
            F.size(F.collect_set(changed_position)).alias("changed_slots"),
            F.min(F.col("position") + F.col("shift")).alias("first_word"),
            F.max(F.col("position") + F.col("shift")).alias("last_word"),
        )
        matches = matches.withColumn(
            "coverage", F.col("matched_words") / F.col("item_words")
        )
        meets_threshold = (F.col("matched_words") >= rules.min_words) | (
            F.col("coverage") >= rules.min_coverage
        )
        metrics = (
            "matched_words",
            "coverage",
            "changed_slots",
            "first_word",
            "last_word",
        )
        return materialize(
            matches.filter(meets_threshold).select(
                "doc.doc_id", "doc.text_hash", "item.item_id", *metrics
            )
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's columns (null if clean) for every row.

    The best match has the highest coverage, with ties broken by lowest ``item_id``. Null and empty texts on either
    side never match, and long texts are not truncated. Duplicate documents each get a row; duplicate items count
    once. Null ids are preserved and other columns are ignored. An empty benchmark leaves every document clean, and
    an empty ``docs`` returns no rows.
    """
    matches = find_benchmark_matches(docs, benchmark, rules)
    details = F.struct(*matches.columns[2:])
    best_matches = matches.groupBy(document_key().alias("doc")).agg(
        F.count("*").alias("n_items"),
        F.min_by(details, F.struct(-F.col("coverage"), details)).alias("best"),
    )
    joined = docs.select(document_key(text_hash()).alias("doc")).join(
        best_matches, "doc", "left"
    )
    item_count = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc.doc_id",
        (item_count > 0).alias("contaminated"),
        item_count.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return drop_documents(docs, find_benchmark_matches(docs, benchmark, rules))
