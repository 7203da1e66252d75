import pytest

from barcast.llm import queries
from barcast.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpus import (
    LONG,
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
)

# These questions are synthetic and do not come from any real benchmark.
QUESTION_TEMPLATE = "{0} walks {1} {2} to see {3} and then the two of them walk {4} {2} back. How far did {5} walk in all?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", 3, "miles", "Maria", 4, "Tom")),
    (2, "1 2 3 5 8 13 21 34 55 89 144"),
    (3, "which river runs through no desert"),
    (4, "too short"),
    (5, generate_text(5, 50)),
    (5, generate_text(5, 50)),
    (None, generate_text(6, 20)),
    (7, None),
    (8, ""),
]
CASES = {
    "copied": (f"Homework: {BENCHMARK_ITEMS[0][1]} Show your work.", 1),
    "shouted and rewrapped": (
        BENCHMARK_ITEMS[0][1].upper().replace(" ", "\n").replace(".", "!!"),
        1,
    ),
    "in lower case": (BENCHMARK_ITEMS[0][1].lower(), 1),
    "with other values": (
        QUESTION_TEMPLATE.format("Aiko", "twelve", "km", "Zoë", "1,250.5", "Aiko"),
        1,
    ),
    "with slots that do not fit": (
        QUESTION_TEMPLATE.format("Aiko", 7, "km", "Aiko", 7, "Bo"),
        None,
    ),
    "numbers copied": (f"The series {BENCHMARK_ITEMS[1][1]} goes on.", 2),
    "other numbers": ("9 8 7 6 5 4 3 2 1 0 11", None),
    "a short item": ("Which river runs through no desert", 3),
    "an item too short to count": ("This is too short to say anything.", None),
    "a passage of an item": (" ".join(generate_text(5, 50).split()[10:24]), 5),
    "a phrase of an item": (" ".join(generate_text(5, 50).split()[10:19]), None),
    "at the end of a long text": (f"{LONG} {generate_text(5, 50)}", 5),
}
ROWS = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())]


def _make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def flags(spark):
    rows = flag_contaminated(
        documents(spark, ROWS + EDGE_CASE_ROWS),
        _make_benchmark_df(spark, BENCHMARK_ITEMS),
    ).collect()
    assert len(rows) == len(ROWS + EDGE_CASE_ROWS)
    return {
        name: next(row for row in rows if row.doc_id == doc_id)
        for doc_id, name in enumerate(CASES)
    }


@pytest.mark.parametrize("name", CASES)
def test_flags_document_with_matching_benchmark_item(flags, name):
    item_id = CASES[name][1]
    assert (flags[name].contaminated, flags[name].n_items, flags[name].item_id) == (
        bool(item_id),
        bool(item_id),
        item_id,
    )


def test_match_reports_span_and_changed_slots(flags):
    copied = flags["copied"]
    changed = flags["with other values"]
    assert (
        copied.first_word,
        copied.last_word,
        copied.coverage,
        copied.changed_slots,
    ) == (1, 24, 1, 0)
    assert (changed.coverage, changed.changed_slots) == (1, 7)


def test_drops_contaminated_rows_when_benchmark_is_too_large_to_broadcast(
    spark, as_if_large
):
    docs = documents(
        spark,
        [
            *ROWS,
            *EDGE_CASE_ROWS,
            (None, generate_text(6, 20)),
            (107, generate_text(6, 20)),
        ],
    )
    result = drop_contaminated(docs, _make_benchmark_df(spark, BENCHMARK_ITEMS))
    clean_rows = [row for row, (_, item_id) in zip(ROWS, CASES.values()) if not item_id]
    assert result.columns == docs.columns and to_sorted_tuples(
        result, "doc_id", "text"
    ) == to_sorted_tuples(clean_rows + EDGE_CASE_ROWS)


@pytest.mark.parametrize("large", [False, True])
def test_matches_slot_heavy_items_with_substituted_values(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # These questions are synthetic.
    payment_template = "{0} pays {1} {2} dollars for {3} kg and {4} {5} dollars for {6} kg. How many dollars does {7} pay?"
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (1, 101)
    )
    list_templates = {2: "Find the mean of {}", 3: "{} sorted descending"}
    items = [(1, payment_template.format("Tom", "Maria", 5, 3, "Anna", 8, 4, "Tom"))]
    items += [
        (item_id, template.format(numbers))
        for item_id, template in list_templates.items()
    ]
    items += [(4, "Tom, Anna, Ben, Kim and Lisa Maria Meier share a cake")]
    rows = [
        (1, payment_template.format("Ben", "Lisa", 7, 2, "Kim", 9, 6, "Ben")),
        *(
            (doc_id, f"try this: {template.format(other_numbers)}")
            for doc_id, template in list_templates.items()
        ),
        (4, "Oslo, Bern, Rome, Riga and New York City have an airport"),
        (5, payment_template.format("Ben", "Ben", 7, 7, "Ben", 7, 7, "Kim")),
        (6, other_numbers),
    ]
    flagged = flag_contaminated(
        documents(spark, rows), _make_benchmark_df(spark, items)
    ).filter("contaminated")
    expected = [(1, 1, 1.0, 0), (2, 2, 1.0, 2), (3, 3, 1.0, 2)]
    assert (
        to_sorted_tuples(flagged, "doc_id", "item_id", "coverage", "first_word")
        == expected
    )


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), _make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert to_sorted_tuples(
        flag_contaminated(documents(spark, ROWS[:1]), _make_benchmark_df(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_full_corpus_flags_match_substring_search(spark, corpus_dir):
    items = [
        text.upper()
        for (text,) in to_sorted_tuples(
            queries.read_corpus_table(spark, corpus_dir, "benchmark"), "text"
        )
    ]
    texts = to_sorted_tuples(
        queries.read_corpus_table(spark, corpus_dir), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text.upper() for item in items)) for doc_id, text in texts
    ]
    assert (
        to_sorted_tuples(
            queries.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )
