from barcast.llm import queries
from barcast.llm.language_id import identify_languages, train_dictionaries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples

ENGLISH = "the weather over the northern islands will stay cold and windy through the whole weekend"
GERMAN = "das wetter über den nördlichen inseln bleibt während des ganzen wochenendes kalt und windig"


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predicted = queries.document_languages(spark, corpus_dir).where("held_out")
    rows = predicted.join(
        queries.read_corpus_table(spark, corpus_dir), "doc_id"
    ).toPandas()
    assert len(rows) > 200 and (rows.lang_pred == rows.lang).mean() > 0.98
    assert rows.score.between(0, 1).all() and rows.rejected.mean() < 0.03


def test_dictionaries_respect_size_limit_and_skip_unusable_rows(spark):
    rows = [(n, f"{ENGLISH} {n}", "en") for n in range(50)] + [
        (1, GERMAN, None),
        (2, None, "fr"),
        (3, "1 2 3", "es"),
    ]
    dictionaries = train_dictionaries(
        documents(spark, rows, "lang"), sample_rows=5, dictionary_bytes=100
    )
    assert list(dictionaries) == ["en"] and 50 < len(dictionaries["en"]) <= 100
    assert dictionaries == train_dictionaries(
        documents(spark, rows[::-1], "lang"), sample_rows=5, dictionary_bytes=100
    )


def test_low_margins_are_rejected_and_texts_without_letters_are_undetermined(spark):
    dictionaries = train_dictionaries(
        documents(spark, [(1, ENGLISH, "en"), (2, GERMAN, "de")], "lang")
    )
    rows = [
        (1, "COLD AND WINDY WEATHER!"),
        (2, "kalt und windig"),
        (3, "日本語"),
        (4, "12 + 3 = 15"),
        *EDGE_CASE_ROWS,
    ]
    actual = to_sorted_tuples(
        identify_languages(documents(spark, rows), dictionaries),
        "doc_id",
        "best_language",
        "language",
    )
    assert len(actual) == len(rows)
    assert {(1, "en", "en"), (2, "de", "de"), (3, "de", "und")} < set(actual)
    assert {
        doc_id for doc_id, best_language, _ in actual if best_language == "und"
    } == {4, 101, 102, 103, None}


def test_handles_single_language_no_languages_and_empty_input(spark):
    docs = documents(spark, [(1, ENGLISH), (2, "日本語")])
    empty_df = documents(spark, [], "lang")
    single_language_df = identify_languages(docs, {"en": ENGLISH.encode()})
    assert to_sorted_tuples(
        single_language_df, "doc_id", "best_language", "language"
    ) == [(1, "en", "en"), (2, "en", "und")]
    assert (
        to_sorted_tuples(
            identify_languages(docs, train_dictionaries(empty_df)), "language", "margin"
        )
        == [("und", 0)] * 2
    )
    assert identify_languages(empty_df, {"en": b"the"}).isEmpty()
