"""Tests that refined eigenvectors match a double-precision solver and whiten the input vectors."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creatorgauge.llm import cli, reports
from creatorgauge.llm.eigenvectors import compute_refined_spectrum
from creatorgauge.llm.whitening import (
    extend_whitening,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.embeddings import (
    quantize_embeddings,
    make_edge_case_embeddings,
    read_sample_embeddings,
    create_vectors_df,
    write_embeddings,
)
from tests.support import assert_rows


def make_matrix_with_eigenvalues(
    eigenvalues, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def reference_whitening(rows: list[tuple]) -> list[tuple]:
    x = quantize_embeddings(rows, 100_000)
    n = len(rows)
    centred = x - x.sum(axis=0) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))]
    )
    deviations = np.square(n * x - x.sum(axis=0)).sum(axis=1).tolist()
    whitened = (centred @ eigenvectors / np.sqrt(eigenvalues)).tolist()
    explained_ratios = (eigenvalues / eigenvalues.sum()).tolist()
    return [
        (
            row[0],
            component,
            n,
            deviation,
            whitened_vector[-component],
            explained_ratios[-component],
            0.0,
            str(deviation),
        )
        for row, deviation, whitened_vector in zip(rows, deviations, whitened)
        for component in range(1, 9)
    ]


def test_report_matches_numpy_reference(spark, sample_data, tmp_path):
    sample_dir, (valid_rows, invalid_rows) = (
        sample_data / "sf0.01",
        make_edge_case_embeddings(),
    )
    assert_rows(
        reports.whitened_embeddings(spark, str(sample_dir)),
        reference_whitening(read_sample_embeddings(sample_dir)),
    )
    report_df = reports.whitened_embeddings(
        spark, write_embeddings(spark, tmp_path, valid_rows + invalid_rows)
    )
    assert_rows(report_df, reference_whitening(valid_rows))
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
        "string",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [0.1, 0.2], 1)] * 3])
def test_report_is_empty_without_variance(spark, tmp_path, rows):
    assert_rows(
        reports.whitened_embeddings(spark, write_embeddings(spark, tmp_path, rows)), []
    )


def test_deviation_overflowing_int64_is_reported_only_as_string(spark, tmp_path):
    rows = [(1, [0.0], 1), (2, [2.0**30], 1), (3, [-(2.0**30)], 1)]
    report_df = reports.whitened_embeddings(
        spark, write_embeddings(spark, tmp_path, rows)
    )
    deviation_str = str((3 * 2**40) ** 2)
    assert_rows(
        report_df["vec_id", "deviation", "wide_deviation"],
        [(1, 0, "0"), (2, None, deviation_str), (3, None, deviation_str)],
    )


def test_whitening_handles_large_offset_and_rank_deficient_input(spark):
    rng = np.random.default_rng(1)
    low_rank_vectors = rng.integers(-9, 9, (400, 3)) @ rng.integers(-9, 9, (3, 7)) + 1e9
    vectors_df = create_vectors_df(spark, [*low_rank_vectors.tolist(), None, [1.0]])
    model = fit_whitening(vectors_df)
    whitened_df = whiten(vectors_df, model)
    assert len(model.variances) == 3 and model.explained.sum() == pytest.approx(1)
    assert identity_error(whitened_df, model) < 1e-10
    assert_rows(
        whitened_df.where("whitened IS NULL").select("vec_id"), [(400,), (401,)]
    )
    scaled_df = whiten(
        create_vectors_df(spark, (2 * low_rank_vectors - 1e9).tolist()), model
    )
    assert identity_error(scaled_df, model) == pytest.approx(3)


def test_saved_model_reproduces_output_and_incremental_fit_matches_full_fit(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    first_batch = rng.normal(1e3, [1, 2, 3, 4], (60, 4))
    second_batch = rng.normal(1e3 + 5, [6, 1, 1, 2], (25, 4))
    create_vectors_df(spark, first_batch.tolist()).write.parquet(
        str(tmp_path / "early")
    )
    create_vectors_df(spark, [*second_batch.tolist(), None, [1.0]]).write.parquet(
        str(tmp_path / "late")
    )

    def run_cli(
        command: str, source: str, output: str, **path_options: str
    ) -> list[tuple]:
        options = [
            f"--{name}={tmp_path / subdir}" for name, subdir in path_options.items()
        ]
        cli.main(
            [command, str(tmp_path / source), str(tmp_path / output), *options], spark
        )
        return sorted(
            spark.read.parquet(str(tmp_path / output))
            .select("vec_id", "whitened")
            .collect()
        )

    assert run_cli("whiten_embeddings", "early", "a", model="model") == run_cli(
        "apply_whitening", "early", "b", model="model"
    )
    actual = [
        whitened
        for _, whitened in run_cli("whiten_embeddings", "late", "c", extend="model")
    ]
    all_vectors = np.vstack([first_batch, second_batch])
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(all_vectors.T, bias=True))
    expected = (
        (second_batch - all_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, ::-1]
    assert np.abs(actual[:25]) == pytest.approx(np.abs(expected), abs=1e-9) and actual[
        25:
    ] == [None, None]


def test_empty_model_can_be_saved_and_extended(spark, tmp_path):
    save_whitening(
        spark,
        fit_whitening(create_vectors_df(spark, []), dimension=2),
        str(tmp_path / "model"),
    )
    model = extend_whitening(
        load_whitening(spark, str(tmp_path / "model")),
        create_vectors_df(spark, [[1, 7], [5, 7]]),
    )
    assert (model.fitted.n, model.variances.tolist(), model.components.tolist()) == (
        2,
        [4],
        [[1], [0]],
    )


def test_refinement_converges_quadratically_from_single_precision():
    spectrum = compute_refined_spectrum(
        make_matrix_with_eigenvalues(np.arange(1.0, 65))[0]
    )
    first_error, second_error = spectrum.errors[:2]
    assert 1e-8 < first_error < 1e-4 and second_error < 100 * first_error**2
    assert spectrum.sub_solves == 0 and spectrum.values == pytest.approx(
        np.arange(64.0, 0, -1), abs=1e-12
    )


def test_eigenvalues_unresolved_in_single_precision_are_solved_as_cluster():
    eigenvalues = np.array([5, 2 + 2e-9, 2 + 1e-9, 2, 1, 1e-8, 1e-10])
    matrix, basis = make_matrix_with_eigenvalues(eigenvalues)
    float32_eigenvectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors[
        :, ::-1
    ]
    spectrum = compute_refined_spectrum(matrix)
    assert np.abs(np.abs(basis.T @ float32_eigenvectors) - np.eye(7)).max() > 0.1
    assert np.abs(np.abs(basis.T @ spectrum.vectors) - np.eye(7)).max() < 1e-5
    assert spectrum.sub_solves >= 2 and spectrum.values == pytest.approx(
        eigenvalues, rel=0, abs=1e-14
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.floats(-18, 0), min_size=1, max_size=40),
    st.sampled_from([0, 1]),
    st.integers(-200, 200),
)
def test_refinement_reaches_double_precision_for_any_spectrum(
    gap_exponents, offset, scale_exponent
):
    eigenvalues = offset + np.cumsum(10.0 ** np.array(gap_exponents))
    matrix = make_matrix_with_eigenvalues(
        eigenvalues / eigenvalues[-1], abs(scale_exponent)
    )[0]
    refined_eigenvalues, eigenvectors, *_ = compute_refined_spectrum(
        matrix * 10.0**scale_exponent
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert (
        np.abs(
            matrix @ eigenvectors
            - eigenvectors * (refined_eigenvalues / 10.0**scale_exponent)
        ).max()
        < 1e-12
    )


@pytest.mark.parametrize("size", [2, 5, 64])
def test_refinement_is_accurate_for_gaps_above_and_below_cluster_threshold(size):
    rng = np.random.default_rng(size)
    indices = np.arange(size)
    for gap in np.logspace(-4, -16, 25):
        for eigenvalues in (
            1 + gap * indices,
            (indices // 2 + 1) * (1 + gap * (indices % 2)),
            gap ** (indices / size),
        ):
            basis = np.linalg.qr(rng.normal(size=(size, size))).Q
            matrix = (basis * eigenvalues) @ basis.T
            spectrum = compute_refined_spectrum((matrix + matrix.T) / 2)
            assert (
                np.abs(
                    matrix @ spectrum.vectors - spectrum.vectors * spectrum.values
                ).max()
                < 1e-12 * eigenvalues.max()
            )
            assert (
                np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(size)).max()
                < 1e-12
            )
