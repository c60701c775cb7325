"""Tests for rank-one updates and whitening against a dense eigendecomposition. Vectors built here are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import create_df, with_conflicting_columns
from wardhouse.llm import whitening
from wardhouse.llm.queries import whitened_embeddings
from wardhouse.llm.spectra import Spectrum, rank_one_update
from wardhouse.llm.whitening import fit_whitening, identity_error, whiten

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
EDGE_CASE_FLOATS = st.sampled_from(
    [0.0, 1e-30, 1e-15, 1e-8, 1e-3, 1.0, 1 + 1e-15, 1 + 1e-14, 1 + 1e-9, 2.0, 3.0, 1e6]
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_FLOATS, EDGE_CASE_FLOATS, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=9,
    )
)
def test_rank_one_update_is_accurate_with_repeated_eigenvalues_and_tiny_perturbations(
    entries,
):
    eigenvalues, magnitudes, signs = np.transpose(sorted(entries))
    matrix = np.diag(eigenvalues) + np.outer(magnitudes * signs, magnitudes * signs)
    new_eigenvalues, eigenvectors = rank_one_update(
        eigenvalues, np.eye(len(eigenvalues)), magnitudes * signs
    )
    assert np.all(np.diff(new_eigenvalues) >= 0)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert (
        np.abs(eigenvectors * new_eigenvalues @ eigenvectors.T - matrix).max()
        <= 1e-13 * np.abs(matrix).max()
    )


@pytest.mark.parametrize("block_rows", [1, 7, 150])
def test_block_updates_and_merges_match_full_spectrum(block_rows):
    rows = np.random.default_rng(3).normal(40, np.geomspace(1e-3, 10, 12), (300, 12))
    partial_spectra = []
    for half in np.split(rows, 2):
        spectrum = Spectrum.empty(12)
        for start in range(0, len(half), block_rows):
            spectrum = spectrum.with_rows(half[start : start + block_rows])
        partial_spectra.append(spectrum)
    merged = (
        Spectrum.empty(12)
        .merged(partial_spectra[0])
        .merged(Spectrum.empty(12))
        .merged(partial_spectra[1])
    )
    scatter = 300 * np.cov(rows.T, bias=True)
    assert merged.count == 300 and np.allclose(
        merged.mean, rows.mean(axis=0), rtol=1e-13
    )
    assert (
        np.abs(merged.vectors * merged.values @ merged.vectors.T - scatter).max()
        < 1e-12 * scatter.max()
    )


def test_multilevel_tree_aggregation_matches_dense_components(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_FAN_IN", 3)
    rng = np.random.default_rng(1)
    rows = 1e9 + np.round(rng.normal(size=(400, 30)) @ rng.normal(0, 9, (30, 30)))
    vectors = create_df(spark, enumerate(rows.tolist()), EMBEDDINGS_SCHEMA).repartition(
        11, "vec_id"
    )
    model = fit_whitening(vectors, components=4)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov((rows - 1e9).T, bias=True))
    assert model.variances == pytest.approx(eigenvalues[:-5:-1], rel=1e-12)
    assert model.explained == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        np.abs(np.abs(model.components.T @ eigenvectors[:, :-5:-1]) - np.eye(4)).max()
        < 1e-12
    )
    assert (
        identity_error(vectors, model)
        < 1e-12
        < 0.01
        < identity_error(vectors.filter("vec_id < 50"), model)
    )


def test_sample_table_matches_numpy_reference(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    table = pq.read_table(corpus_dir / "embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top_k = np.s_[:-17:-1]
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, top_k]
        / np.sqrt(eigenvalues[top_k])
    )

    result = whitened_embeddings(spark, str(corpus_dir))
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,"
        "identity_error:double>"
    )
    result_table = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: result_table[name].to_numpy().reshape(-1, 16)
        for name in result_table.column_names
    }
    assert np.array_equal(actual["vec_id"][:, 0], table["vec_id"]) and np.all(
        actual["component"] == np.arange(1, 17)
    )
    assert (
        np.all(actual["n"] == len(distinct)) and actual["identity_error"].max() < 1e-12
    )
    assert np.all(
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert np.allclose(
        actual["explained"], eigenvalues[top_k] / eigenvalues.sum(), rtol=1e-12, atol=0
    )
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((actual["whitened"] * expected).sum(axis=0))
        ).max()
        < 1e-9
    )


def test_fit_deduplicates_vectors_and_drops_invalid_ones(spark, tmp_path):
    valid_rows = [
        (1, [0.0, 0.0]),
        (2, [0.001, 0.0]),
        (2, [0.001, 0.0]),
        (None, [1.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 0.0]),
        (8, [-math.inf, 0.0]),
        (9, []),
        (10, [1e300, 0.0]),
    ]
    create_df(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [row[:4] for row in actual] == [
        (vec_id, 1, 2, 64**2) for vec_id in (None, 1, 2, 2)
    ]
    assert [row.whitened for row in actual] == pytest.approx([1, -1, -1, -1])


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.0, 0.0, 5.0]),
        (1, [0.0, 0.0, 5.0]),
        (None, [4.0, 0.0, 5.0]),
        (3, [4.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [1.0, None, 2.0]),
        (7, [math.inf, 0.0, 0.0]),
        (8, [1.0] * 100_000),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA),
        "whitened",
        "vector",
        "part",
    )
    model = fit_whitening(vectors)
    assert model.count == 4 and model.variances == pytest.approx([4.0])
    result = whiten(vectors, model)
    assert result.columns == vectors.columns
    rounded = [row.whitened and [round(row.whitened[0], 9)] for row in result.collect()]
    assert rounded == [[-1], [-1], [1], [1]] + [None] * 5


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_returns_no_components_for_too_few_rows(spark, tmp_path, rows):
    create_df(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
