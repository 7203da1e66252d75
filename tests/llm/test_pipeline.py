import subprocess
import sys

import duckdb
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from barcast.llm import queries, queries_sql
from barcast.llm.min_max_hash import build_shingle_sets
from barcast.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(99, 30)


def _write_tables(spark, directory, rows, labels):
    documents(spark, rows, "lang", "source").write.parquet(
        f"{directory}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def test_each_stage_removes_expected_documents(spark, tmp_path, tokenizer_dir):
    clean_rows = [
        (n, generate_text(n, 120), "en", f"site{n % 3}") for n in range(1, 41)
    ]
    junk_rows = [(n, f"WIN!! {n} $$$ " * 30, "en", "site0") for n in range(50, 60)]
    injected_rows = [
        (70, generate_text(1, 120).replace(" ", "\n")),
        (71, f"{generate_text(2, 120)} more"),
        (72, f"{BENCHMARK_ITEM} {generate_text(72, 90)}"),
    ]
    labels = [(row[0], 1, 0) for row in clean_rows[:30]] + [
        (row[0], 0, 0) for row in junk_rows[:7]
    ]
    input_dir = _write_tables(
        spark, tmp_path, clean_rows + junk_rows + injected_rows + EDGE_CASE_ROWS, labels
    )
    docs = queries.read_corpus_table(spark, input_dir)
    expected_ids = [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")]
    removed_by_stage = [range(50, 60), [70, 102, 106, None], [71], [72], []]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_by_stage, strict=True
    ):
        input_df, docs = docs, materialize(stage(spark, docs, input_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert [
            doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")
        ] == expected_ids
        assert docs.dtypes == input_df.dtypes or stage is corpus_pipeline.encode
    assert docs.filter("not round_trip").isEmpty()


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, tokenizer_dir):
    encoded = corpus_pipeline.run(spark, _write_tables(spark, tmp_path, [], []))
    assert (
        encoded.columns == ["doc_id", "piece_ids", "n_pieces", "round_trip"]
        and encoded.isEmpty()
    )


@pytest.mark.parametrize("name", ["exact_copies", "near_copies"])
def test_query_matches_reference_sql(spark, corpus_dir, name):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
    )
    expected = connection.sql(getattr(queries_sql, name.upper()))
    rows = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    assert_same_rows(getattr(queries, name)(spark, corpus_dir), rows)


def test_pickled_task_runs_without_package_installed(tmp_path):
    task = cloudpickle.dumps(lambda batch: len(build_shingle_sets(batch, 2)[0]))
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b a b'])))"
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=task,
        capture_output=True,
        cwd=tmp_path,
    )
    assert result.stdout.strip() == b"2"
