import pytest
from pyspark.sql import functions as F

from barcast.llm import joins
from barcast.llm.joins import bloom_filtered_join
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples

JOIN_STRATEGIES = {
    "broadcast": {"BROADCAST_ROWS": 1000},
    "screened": {},
    "screened with many false positives": {"SCREEN_CELLS": 2},
    "too long to screen": {"SCREENED_ROWS": -1},
}


def _count_max_shuffle_rows(df):
    """Execute a DataFrame and return the maximum number of shuffle records written by any exchange."""

    def max_records_written(node):
        name, children = node.nodeName(), node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        child_plans = (
            [node.plan()]
            if name.endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
        return max([records_written, *map(max_records_written, child_plans)])

    df.collect()
    return max_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_bloom_filtered_join_matches_regular_join(
    spark, as_if_large, monkeypatch, way, how
):
    for name, value in JOIN_STRATEGIES[way].items():
        monkeypatch.setattr(joins, name, value)
    left = documents(
        spark, [(n, str(n)) for n in range(-100, 100)] + EDGE_CASE_ROWS
    ).select("doc_id", "text")
    right = documents(
        spark, [(n, "note") for n in (*range(-150, 150, 3), 106, 106, None)]
    )
    right = right.selectExpr("doc_id", "text as note")
    expected = left.join(right, "doc_id", how)
    actual = bloom_filtered_join(left, right, "doc_id", how)
    assert actual.columns == expected.columns and to_sorted_tuples(
        actual, "*"
    ) == to_sorted_tuples(expected, "*")


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_rows_rejected_by_bloom_filter_are_not_shuffled(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "SCREEN_CELLS", 256)
    left = spark.range(20_000)
    right = spark.range(1000).select((F.col("id") * 20).alias("id"))
    assert (
        1000
        <= _count_max_shuffle_rows(bloom_filtered_join(left, right, "id", how))
        < 1600
    )


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_prefilter_keeps_each_matching_row_exactly_once(
    spark, as_if_large, monkeypatch, way
):
    for name, value in JOIN_STRATEGIES[way].items():
        monkeypatch.setattr(joins, name, value)
    filtered = joins.screened(spark.range(300), spark.range(0, 600, 3), "id")
    assert to_sorted_tuples(filtered.filter("id % 3 = 0"), "id") == to_sorted_tuples(
        [(n,) for n in range(0, 300, 3)]
    )


def test_rejects_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be screened"):
        bloom_filtered_join(spark.range(1), spark.range(1), "id", "left")
