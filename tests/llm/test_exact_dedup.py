import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from barcast.llm import exact_dedup
from barcast.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_incremental_duplicates,
)
from barcast.llm.fuse_filter import FuseFilter
from tests.llm.corpus import LONG, EDGE_CASE_ROWS, documents, to_sorted_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "a  hot\ttext" if n % 2 else "a hot\r\ntext") for n in range(0, 300, 9)),
    *[
        (1, " a hot text"),
        (2, "A hot text"),
        (3, "a\u00a0hot text"),
        (None, "a hot text"),
    ],
    *[
        (400, LONG.replace(" ", "\n")),
        (401, LONG + "."),
        (402, "tied  row"),
        (402, "tied row"),
    ],
]


def _group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return groups


def _min_doc_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 300, 50_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert (
        fuse_filter.may_hold(keys[:size]).all()
        and fuse_filter.may_hold(keys[size:]).mean() < 0.006
    )
    assert len(fuse_filter.cells) < 1.25 * size + 400


def test_exact_duplicates_match_reference_grouping(spark, as_if_large):
    result = find_exact_duplicates(documents(spark, ROWS), batches=3).drop("text_hash")
    assert to_sorted_tuples(result, *result.columns) == to_sorted_tuples(
        (
            doc_id,
            _min_doc_id(ids),
            len(ids),
            doc_id == _min_doc_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in _group_duplicates(ROWS).items()
        for doc_id in ids
    )


def test_keeps_exactly_one_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert _group_duplicates(to_sorted_tuples(deduplicated, "doc_id", "text")) == {
        text: [_min_doc_id(ids)] for text, ids in _group_duplicates(ROWS).items()
    }


def test_deduplicates_new_batch_against_reopened_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_BUCKET", 30)
    existing_docs = documents(spark, [(5000 + n, f"text {n}") for n in range(100)])
    history = Snapshot(spark, Snapshot.seal(existing_docs, str(tmp_path / "old")).path)
    batch = Snapshot.seal(
        documents(spark, [(n, f"text {n}") for n in range(90, 1090)]),
        str(tmp_path / "new"),
    )
    assert (
        batch.bucket_count > history.bucket_count
        and 10 <= history.screen(batch).count() < 25
    )
    result = find_incremental_duplicates([batch], [history])
    assert result.count() == 1000
    dropped = to_sorted_tuples(
        result.filter("not kept"), "doc_id", "keep_id", "group_size"
    )
    assert dropped == [(n, 5000 + n, 2) for n in range(90, 100)]
    with pytest.raises(AnalysisException, match="already exists"):
        Snapshot.seal(existing_docs, history.path)


@pytest.mark.parametrize("batches", [1, 2])
def test_handles_max_int64_ids(spark, batches):
    result = find_exact_duplicates(
        documents(spark, [(2**63 - 1, "a"), (2**63 - 2, "a")]), batches
    )
    assert to_sorted_tuples(result, "keep_id") == [(2**63 - 2,)] * 2


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: exact_dedup.F.lit("00"))
    result = find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "b"), (3, "b"), (4, "a"), (5, "c")])
    )
    assert to_sorted_tuples(result, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, 5),
    ]
