"""Test robust estimation and check the quality rules against SQL and labels. Texts generated here are synthetic."""

from collections import Counter

import numpy as np
import pytest

from tests.duck import assert_matches_sql
from tests.llm.made_up import (
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)
from wardhouse.llm import hashing
from wardhouse.llm.frames import read_corpus_table
from wardhouse.llm.quality import (
    QualityRules,
    evaluate_quality,
    fit_robust_estimates,
    text_counts,
)
from wardhouse.llm.queries import BASE_QUALITY_SQL, document_quality

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
MEMBERS_SCHEMA = "cohort long, parent long, features array<double>"


def reference_mcd(points, support):
    """Return the reweighted MCD estimate from the best of many random starts. Consistency factors assume 6 dimensions."""

    def fit(subset, factor=1.0):
        centre = subset.mean(axis=0)
        scatter = factor * np.cov(subset.T, bias=True)
        return (
            centre,
            scatter,
            ((points - centre) @ np.linalg.inv(scatter) * (points - centre)).sum(
                axis=1
            ),
        )

    def run_c_steps(seed):
        subset = np.random.default_rng(seed).choice(points, 7, replace=False)
        for _ in range(20):
            subset = points[fit(subset)[2].argsort()[:support]]
        return subset

    best_subset = min(
        map(run_c_steps, range(80)), key=lambda subset: np.linalg.det(fit(subset)[1])
    )
    return fit(points[fit(best_subset, 1.594)[2] <= 14.449], 1.049)[:2]


@pytest.mark.parametrize(
    "text, counts",
    [
        ("", (0, 0, 0, 0, 0)),
        ("é😀 x\x0b<#>", (2, 7, 3, 0, 0)),
        ("a\n \n \na\na \na\r", (4, 4, 0, 1, 4)),
        ("a b c d a b c e a b", (10, 10, 0, 0, 6)),
    ],
)
@pytest.mark.parametrize("portion_bytes", [2, 1000])
def test_text_counts(text, counts, portion_bytes, monkeypatch):
    monkeypatch.setattr(hashing, "_PORTION_BYTES", portion_bytes)
    assert text_counts(text.encode())[:5] == counts


def test_sample_corpus_matches_sql_and_labels(spark, data_dir):
    corpus = str(data_dir / "sf0.01")
    result = document_quality(spark, corpus)
    assert (
        assert_matches_sql(result.drop("kept", "distance"), BASE_QUALITY_SQL, corpus)
        > 0
    )
    assert set(to_multiset(result.selectExpr("base_failed = (distance IS NULL)"))) == {
        (True,)
    }
    confusion_matrix = to_multiset(
        result.filter("not base_failed").join(
            read_corpus_table(spark, corpus, "labels"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_estimates_are_robust_to_one_third_outliers(spark):
    points = np.random.default_rng(1).normal(5, 1, (1500, 6))
    points[:500] += 6
    members = create_df(
        spark, [(1, None, point) for point in points.tolist()], MEMBERS_SCHEMA
    )
    estimate = fit_robust_estimates(members, QualityRules()).first()
    scatter = np.linalg.inv(np.reshape(estimate.precision, (6, 6)))
    assert np.abs(np.array(estimate.centre) - 5).max() < 0.15
    assert np.abs(scatter - np.eye(6)).max() < 0.3
    reference_centre, reference_scatter = reference_mcd(points, support=900)
    assert np.abs(estimate.centre - reference_centre).max() < 0.02
    ridge = (
        0.02
        * (1.4826 * np.median(np.abs(points - np.median(points, axis=0)), axis=0)) ** 2
    )
    assert np.abs(scatter - reference_scatter - np.diag(ridge)).max() < 0.05 and np.all(
        ridge < 0.15 * scatter.diagonal()
    )


def test_evaluates_documents_per_cohort_and_handles_edge_cases(spark):
    def build_table_text(seed):
        return random_text(seed, 80).replace(" ", " | ")

    inliers = [(seed, random_text(seed, 80), None, None) for seed in range(100)]
    inliers += [
        (seed, build_table_text(seed), None, "tables") for seed in range(100, 140)
    ]
    inliers += [
        inliers[0],
        (None, random_text(500, 80), None, None),
        (200, random_text(200, 50_000), None, None),
    ]
    inliers += [
        (300, random_text(300, 80), "rare language", None),
        (301, random_text(301, 80), None, "lone source"),
    ]
    outliers = [
        (400, build_table_text(400), None, None),
        (401, build_table_text(401), None, "small source"),
    ]
    outliers += [(402, build_table_text(402), "other rare language", None)]
    base_failures = [
        (500, None, None, None),
        (501, random_text(501, 49), None, None),
        (502, random_text(502, 40) * 3, None, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, inliers + outliers + base_failures, DOCUMENTS_SCHEMA),
        "n_words",
        "kept",
        "features",
    )
    assert to_multiset(
        evaluate_quality(docs), "doc_id", "base_failed", "kept"
    ) == Counter(
        [(row[0], False, True) for row in inliers]
        + [(row[0], False, False) for row in outliers]
        + [(row[0], True, False) for row in base_failures]
    )


def test_empty_input(spark):
    assert evaluate_quality(create_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
