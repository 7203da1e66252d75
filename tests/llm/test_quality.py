import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barcast.llm import queries
from barcast.llm.quality import (
    classify_quality,
    drop_low_quality,
    fit_defect_models,
    url_host,
    url_section,
)
from barcast.llm.quality_evidence import (
    TERMS,
    WORD_FEATURES,
    DefectModel,
    terms_of,
    text_features,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text

JUNK_CONDITIONS = {"junk": "quality = 0"}


def _build_defect_conditions(conditions):
    return {name: F.expr(condition) for name, condition in conditions.items()}


def _make_two_word_model():
    """Build a model that confidently scores "splendid" as clean and "rubbish" as junk, and is neutral otherwise."""
    features, offsets = text_features(pa.array(["splendid", "rubbish"]))
    return [DefectModel("junk", 0.0, features[offsets[:-1]], np.array([-9.0, 9.0]))]


def test_predicts_held_out_labels_and_keeps_clean_documents(spark, corpus_dir):
    docs, labels = (
        queries.read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "labels")
    )
    models = fit_defect_models(
        docs,
        labels.where(~queries.held_out(4)),
        _build_defect_conditions(JUNK_CONDITIONS | {"toxic": "toxic = 1"}),
    )
    predictions = classify_quality(docs, models, *queries.host_and_path_columns())
    rows = (
        predictions.select("doc_id", "kept")
        .join(labels.where(queries.held_out(4)), "doc_id")
        .toPandas()
    )
    assert rows.query("quality == 1 and toxic == 0").kept.mean() > 0.97
    assert rows.query("quality == 0").kept.mean() < 0.15
    assert rows.query("toxic == 1").kept.mean() < 0.3


def test_detects_unseen_inflections_of_learned_stem(spark):
    # "Grumbl" is a synthetic toxic stem. Each document that contains it uses a different suffix.
    rows = [
        (
            n,
            generate_text(n, 60)
            + (f" grumbl{generate_text(-n, 1)}" if n % 5 == 0 else ""),
        )
        for n in range(1, 201)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(1, 101)], "doc_id long, toxic int"
    )
    docs, site = documents(spark, rows), F.lit("")
    filtered_df = drop_low_quality(
        docs,
        fit_defect_models(
            docs, labels, _build_defect_conditions({"toxic": "toxic = 1"})
        ),
        site,
        site,
    )
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == to_sorted_tuples(
        row for row in rows if row[0] % 5
    )


def test_learns_all_predictive_terms_regardless_of_count():
    num_terms = 400
    num_positive = 1600
    num_negative = 4800
    features = np.arange(num_positive) % num_terms
    offsets = np.minimum(np.arange(num_positive + num_negative + 1), num_positive)
    target = np.repeat([1.0, 0.0], [num_positive, num_negative])
    model = DefectModel.fit("toxic", features, offsets, target)
    assert sorted(model.features) == list(range(num_terms))
    assert ((model.chance(features, offsets) > 0.5) == target).all()


def test_vocabulary_drops_only_out_of_vocabulary_terms():
    batch = pa.array(
        [generate_text(1, 300, 50), "", "Über über-all 42", generate_text(2, 300, 50)]
    )
    features, offsets = text_features(batch)
    vocabulary = terms_of(features[::7])
    keep_mask = np.isin(features % TERMS, vocabulary) | (features >= WORD_FEATURES)
    filtered_features, filtered_offsets = text_features(batch, vocabulary)
    assert filtered_features.tolist() == features[keep_mask].tolist()
    assert filtered_offsets.tolist() == [keep_mask[:offset].sum() for offset in offsets]


def test_site_priors_resolve_ambiguous_texts_and_sparse_sites_shrink_to_corpus_prior(
    spark, as_if_large
):
    pages = {
        "https://www.good.example/a/": ["splendid"] * 40 + ["doubtful", "rubbish"],
        "https://bad.example/a/": ["rubbish"] * 40 + ["doubtful", "splendid"],
        "https://BAD.example/new/": ["doubtful"],
        "https://mixed.example/wiki/": ["splendid"] * 20 + ["doubtful"],
        "https://mixed.example/spam/": ["rubbish"] * 20 + ["doubtful"],
        "https://sparse.example/a/": ["rubbish", "doubtful"],
        "https://alone.example/a/": ["doubtful"],
    }
    rows = [(text, f"{url}page") for url, texts in pages.items() for text in texts]
    docs = documents(spark, [(n, *row) for n, row in enumerate(rows)], "url")
    predictions = classify_quality(
        docs, _make_two_word_model(), url_host("url"), url_section("url")
    )
    scored = (
        predictions.join(docs.select("doc_id", "text"), "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    good, bad, new_path, wiki, spam, sparse, singleton = scored.query(
        "text == 'doubtful'"
    ).quality
    assert min(good, wiki) > 0.9 and max(bad, spam) < 0.1
    assert bad < new_path < sparse < singleton and abs(singleton - 0.5) < 1e-9
    assert scored.query("text == 'splendid'").kept.all()
    assert set(scored.query("text == 'rubbish'").defect) == {"junk"}


def test_identically_distributed_sites_do_not_affect_scores(spark):
    rows = [
        (n, text, f"site{n % 7}")
        for n, text in enumerate(["splendid", "rubbish", "doubtful"] * 21)
    ]
    docs = documents(spark, rows, "source")
    scored = classify_quality(
        docs, _make_two_word_model(), F.col("source"), F.lit("")
    ).toPandas()
    assert np.allclose(scored.quality, scored.evidence, atol=1e-4)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 40) if n % 4 else "BUY!! NOW!! " * 20) for n in range(80)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (101, 1),
        (106, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS, "source")
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    filtered_df = drop_low_quality(
        docs,
        fit_defect_models(docs, labels, _build_defect_conditions(JUNK_CONDITIONS)),
        F.col("source"),
        F.col("source"),
    )
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == to_sorted_tuples(
        [row for row in rows if row[0] % 4] + EDGE_CASE_ROWS
    )


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    site = F.lit(None).cast("string")
    models = fit_defect_models(
        docs,
        spark.createDataFrame([], "doc_id long, quality int"),
        _build_defect_conditions(JUNK_CONDITIONS),
    )
    assert models == [] and drop_low_quality(docs, models, site, site).count() == len(
        EDGE_CASE_ROWS
    )
    assert classify_quality(
        documents(spark, []), _make_two_word_model(), site, site
    ).isEmpty()
