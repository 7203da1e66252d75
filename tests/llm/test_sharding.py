import re
from collections import Counter

import pytest

from barcast.llm.sharding import (
    assign_shards,
    build_maglev_table,
    plan_shard_moves,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    get_executed_plan,
)


def test_maglev_table_is_balanced_and_independent_of_shard_order():
    table = build_maglev_table(range(7), 1009)
    assert set(Counter(table).values()) == {144, 145}
    assert table == build_maglev_table([6, 5, 4, 3, 2, 1, 0, 0], 1009)


@pytest.mark.parametrize(
    ("shards", "size"),
    [(range(3), 1000), ([], 7), (range(8), 7), (range(3), 2**31 - 1)],
)
def test_rejects_invalid_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_assigns_shards_by_slot_without_shuffle_or_python_udf(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs, range(5), table_size=503)
    table = build_maglev_table(range(5), 503)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert not re.search("hashpartitioning|Python|Arrow", get_executed_plan(sharded_df))
    assert to_sorted_tuples(sharded_df, "doc_id", "text") == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assignments = set(to_sorted_tuples(sharded_df, "doc_id", "slot", "shard"))
    assert len(assignments) == len({doc_id for doc_id, _ in EDGE_CASE_ROWS})
    assert all(table[slot] == shard for _, slot, shard in assignments)
    assert assign_shards(documents(spark, [])).isEmpty()


def test_adding_a_shard_rebalances_with_minimal_movement(spark):
    moves = plan_shard_moves(spark.range(22_000).toDF("doc_id"), range(10), range(11))
    moves_by_target = Counter(shard for (shard,) in to_sorted_tuples(moves, "shard"))
    assert 1800 < moves_by_target.pop(10) < 2200
    assert moves_by_target.total() < 220


def test_written_shards_and_manifest_match_assignments(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    path = str(tmp_path / "shards")
    manifest = write_shards(docs, path, range(4))
    sharded_df = assign_shards(docs, range(4))
    assert to_sorted_tuples(
        spark.read.parquet(path), "doc_id", "text", "shard"
    ) == to_sorted_tuples(sharded_df, "doc_id", "text", "shard")
    assert to_sorted_tuples(manifest, "shard", "n_rows") == to_sorted_tuples(
        sharded_df.groupBy("shard").count(), "shard", "count"
    )
    assert write_shards(documents(spark, []), str(tmp_path / "none")).isEmpty()
