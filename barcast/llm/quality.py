"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently, and its probabilities are summed by host and path across the corpus.
Each host's rate of good documents is shrunk toward the corpus rate, and each path's toward its host rate. Shrinkage
is stronger for smaller groups and when the variance between sites is low. The path rate then replaces the corpus
rate as each document's prior, so the site determines borderline cases and strong text evidence determines the rest.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.documents import drop_documents, map_texts, text_hash, texts
from barcast.llm.joins import salted_join
from barcast.llm.quality_evidence import (
    TERMS,
    DefectModel,
    text_evidence,
    text_features,
)
from barcast.llm.ragged import from_lists, to_lists
from barcast.scratch import Materializer, materialize, workspace

SAMPLE_ROWS = 10_000
CANDIDATE_TERMS = 4096
# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
# Clipping margins that keep site and text probabilities away from 0 and 1.
SITE_DOUBT, TEXT_DOUBT = 0.02, 1e-9


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Extract the first directory of a URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _with_features(
    examples: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    return map_texts(
        examples,
        lambda batch: [to_lists(*text_features(batch, vocabulary))],
        "features array<int>",
    )


def _select_candidate_terms(
    examples: DataFrame, flags: Sequence[str], checkpoint: Materializer
) -> np.ndarray:
    """Select the top ``CANDIDATE_TERMS`` terms per flag, ranked by the z-score of their positive example count."""
    terms = (
        _with_features(examples)
        .select(*flags, F.explode("features").alias("term"))
        .filter(F.col("term") < TERMS)
    )
    aggs = [
        F.struct(F.count(flag).alias("known"), F.count_if(flag).alias("flagged")).alias(
            flag
        )
        for flag in flags
    ]
    counts = checkpoint(terms.groupBy("term").agg(*aggs))
    candidates = set()
    rates = examples.agg(
        *(F.zeroifnull(F.avg(F.col(flag).cast("int"))) for flag in flags)
    ).first()
    for flag, rate in zip(flags, rates, strict=True):
        expected = F.col(flag)["known"] * rate
        z_score = (F.col(flag)["flagged"] - expected) / F.sqrt(
            expected * (1 - rate) + 1
        )
        candidates.update(
            row.term
            for row in counts.orderBy(-z_score, "term")
            .select("term")
            .take(CANDIDATE_TERMS)
        )
    return np.array(sorted(candidates), np.int64)


def fit_defect_models(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    sample_rows: int = SAMPLE_ROWS,
) -> list[DefectModel]:
    """Fit the text classifier on at most ``sample_rows`` labelled documents, sampled by lowest id hash.

    ``defects`` maps each defect name to a condition on ``labels`` that marks a document as bad. Null labels are
    ignored, and a document with several labels has a defect if any of them matches. Defects that lack positive or
    negative examples are skipped. Terms are counted and filtered on the cluster, so each defect contributes at most
    ``CANDIDATE_TERMS`` terms to the fit.
    """
    flags = [
        F.bool_or(condition).alias(f"defect_{i}")
        for i, condition in enumerate(defects.values())
    ]
    doc_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*flags)
    )
    sampled = F.broadcast(doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows))
    with workspace(docs.sparkSession, "quality-sample") as checkpoint:
        examples = checkpoint(
            texts(docs)
            .join(sampled, "doc_id")
            .groupBy(*sampled.columns)
            .agg(F.min("text").alias("text"))
        )
        vocabulary = _select_candidate_terms(examples, sampled.columns[1:], checkpoint)
        train_table = _with_features(examples, vocabulary).toArrow().sort_by("doc_id")
    models = []
    for name, flag in zip(defects, sampled.columns[1:], strict=True):
        labelled = train_table.select(["features", flag]).drop_null()
        target = labelled[flag].to_numpy().astype(float)
        if 0 < target.sum() < len(target):
            models.append(
                DefectModel.fit(name, *from_lists(labelled["features"]), target)
            )
    return models


def _prior_strength(
    ss_between: float, dof: int, weight: float, var_within: float
) -> float:
    """Estimate the prior pseudo-count by the method of moments, as within-group over between-group variance."""
    var_between = (ss_between - dof * var_within) / weight if weight > 1e-9 else 0
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 1e-12
        else MAX_STRENGTH
    )


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus-wide rate of good documents and the host and path prior strengths."""
    total = host_stats.selectExpr(
        "count(*) as hosts",
        "sum(size) as paths",
        "sum(host_docs) as docs",
        "sum(host_good) as good",
        "sum(host_good * host_good / host_docs) as host_squares",
        "sum(path_squares) as path_squares",
        "sum(doc_squares) as doc_squares",
        "sum(pow(host_docs, 2)) as host_sizes",
        "sum(path_sizes / host_docs) as path_sizes",
    ).first()
    if not total.hosts:
        return 1.0, MAX_STRENGTH, MAX_STRENGTH
    var_within_hosts = (total.doc_squares - total.host_squares) / max(
        total.docs - total.hosts, 1
    )
    var_within_paths = (total.doc_squares - total.path_squares) / max(
        total.docs - total.paths, 1
    )
    ss_between_hosts = total.host_squares - total.good**2 / total.docs
    ss_between_paths = total.path_squares - total.host_squares
    return (
        total.good / total.docs,
        _prior_strength(
            ss_between_hosts,
            total.hosts - 1,
            total.docs - total.host_sizes / total.docs,
            var_within_hosts,
        ),
        _prior_strength(
            ss_between_paths,
            total.paths - total.hosts,
            total.docs - total.path_sizes,
            var_within_paths,
        ),
    )


def _odds(prob: Column, epsilon: float) -> Column:
    prob = F.least(F.greatest(prob, F.lit(epsilon)), F.lit(1 - epsilon))
    return prob / (1 - prob)


def _leave_one_out_rate(
    good_col: str, count_col: str, prior_rate: Column, strength: float
) -> Column:
    """Compute a group's posterior rate, excluding the current document to avoid double-counting its evidence."""
    return (F.col(good_col) - F.col("evidence") + strength * prior_rate) / (
        F.col(count_col) - 1 + strength
    )


def classify_quality(
    docs: DataFrame,
    models: Sequence[DefectModel],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute each row's text, host, path and posterior quality probabilities, and flag the rows to keep.

    Output columns: ``doc_id``, ``evidence``, ``host_quality``, ``path_quality``, ``quality``, ``kept``
    (``quality >= threshold``), ``defect`` (the most likely defect, null if kept) and ``text_hash``.

    Null text is treated as empty. It has no features, so its score depends only on the model biases and its site.
    Long texts are not truncated. A null host or path forms its own group. Duplicates and rows with a null id are all
    counted and scored. If there are no models, every row is kept. Other columns are ignored, and empty input returns
    no rows.
    """
    rows = texts(
        docs,
        text_hash(),
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
    )
    with workspace(docs.sparkSession, "quality") as checkpoint:
        scored = checkpoint(
            map_texts(
                rows,
                lambda batch: text_evidence(batch, models),
                "evidence double, defect string",
            )
        )
        aggs = (
            "count(*) as size",
            "sum(evidence) as good",
            "sum(evidence * evidence) as squares",
        )
        path_stats = checkpoint(scored.groupBy("host", "path").agg(*map(F.expr, aggs)))
        aggs = (
            "count(*) as size",
            "sum(size) as host_docs",
            "sum(good) as host_good",
            "sum(squares) as doc_squares",
            "sum(good * good / size) as path_squares",
            "sum(pow(size, 2)) as path_sizes",
        )
        host_stats = checkpoint(path_stats.groupBy("host").agg(*map(F.expr, aggs)))
        base_rate, host_strength, path_strength = _estimate_priors(host_stats)

        sites = salted_join(
            path_stats,
            host_stats.select("host", "host_docs", "host_good"),
            "host",
            ["path"],
            sizes=host_stats,
        )
        enriched = salted_join(
            scored,
            sites.drop("host"),
            "path",
            ["doc_id", "text_hash"],
            sizes=path_stats,
        )
        host_rate = _leave_one_out_rate(
            "host_good", "host_docs", F.lit(base_rate), host_strength
        )
        path_rate = _leave_one_out_rate("good", "size", host_rate, path_strength)
        odds = (
            _odds(F.col("evidence"), TEXT_DOUBT)
            * _odds(path_rate, SITE_DOUBT)
            / _odds(F.lit(base_rate), SITE_DOUBT)
        )
        quality = odds / (1 + odds)
        predictions = enriched.select(
            "doc_id",
            "evidence",
            host_rate.alias("host_quality"),
            path_rate.alias("path_quality"),
            quality.alias("quality"),
            (quality >= threshold).alias("kept"),
            F.when(quality < threshold, F.col("defect")).alias("defect"),
            "text_hash",
        )
        return materialize(predictions)


def drop_low_quality(
    docs: DataFrame,
    models: Sequence[DefectModel],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that ``classify_quality`` rejects, preserving all input columns."""
    return drop_documents(
        docs, classify_quality(docs, models, host, path, threshold).filter("not kept")
    )
