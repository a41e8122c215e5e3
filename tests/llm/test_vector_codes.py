"""Tests that equal-average search produces the same codes as brute-force search."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creatorgauge.llm import cli, reports
from creatorgauge.llm.vector_codes import (
    EqualAverageSearch,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    train_codebooks,
)
from tests.llm.embeddings import (
    quantize_embeddings,
    make_edge_case_embeddings,
    read_sample_embeddings,
    create_vectors_df,
    write_embeddings,
)
from tests.support import assert_rows


def pairwise_squared_distances(
    subvectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.square(subvectors[:, None] - centroids).sum(axis=2)


def brute_force_vector_codes(rows: list[tuple], dtype: type = np.int64) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    codes, errors, codebook_values = [""] * len(rows), 0, []
    for subvectors in np.split(quantize_embeddings(rows).astype(dtype), 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, centroids).argmin(
                axis=1
            )
            for index in set(assignments):
                centroids[index] = subvectors[assignments == index].sum(axis=0) // int(
                    np.sum(assignments == index)
                )
        distances = pairwise_squared_distances(subvectors, centroids)
        codes = [
            f"{code}{index:02x}" for code, index in zip(codes, distances.argmin(axis=1))
        ]
        errors += distances.min(axis=1)
        codebook_values += centroids.ravel().tolist()
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[2]] += error
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors.tolist())
    ]


def test_report_matches_brute_force_search(spark, sample_data, tmp_path):
    sample_dir, (valid_rows, invalid_rows) = (
        sample_data / "sf0.1",
        make_edge_case_embeddings(),
    )
    assert_rows(
        reports.embedding_codes(spark, str(sample_dir)),
        brute_force_vector_codes(read_sample_embeddings(sample_dir)),
    )
    report_df = reports.embedding_codes(
        spark, write_embeddings(spark, tmp_path, valid_rows + invalid_rows)
    )
    assert_rows(report_df, brute_force_vector_codes(valid_rows))


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [], None)]])
def test_report_is_empty_without_valid_vectors(spark, tmp_path, rows):
    assert_rows(
        reports.embedding_codes(spark, write_embeddings(spark, tmp_path, rows)), []
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 6),
    st.integers(1, 60),
    st.sampled_from([1, 3, 16]),
    st.sampled_from([2, 9, 2**27]),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    dimension, num_centroids, stride, bound
):
    rng = np.random.default_rng(num_centroids)
    centroids = rng.integers(-bound, bound, (num_centroids, dimension))
    subvectors = rng.integers(-bound, bound, (80, dimension))
    nearest = EqualAverageSearch(centroids, stride)(subvectors)
    distances = pairwise_squared_distances(subvectors, centroids)
    assert nearest.index.tolist() == distances.argmin(axis=1).tolist()
    assert nearest.distance.tolist() == distances.min(axis=1).tolist()


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 6),
    st.integers(1, 40),
    st.sampled_from([1, 3, 16]),
    st.integers(2, 62),
    st.integers(2, 62),
)
def test_search_is_exact_with_outliers_of_any_magnitude(
    dimension, num_centroids, stride, centroid_bits, subvector_bits
):
    rng = np.random.default_rng(num_centroids)
    centroids = rng.integers(-3, 3, (num_centroids, dimension))
    subvectors = rng.integers(-3, 3, (40, dimension))
    for values, bits in ((centroids, centroid_bits), (subvectors, subvector_bits)):
        values[::4] += rng.integers(-1, 2, values[::4].shape) * (2**bits - 3)
    nearest = EqualAverageSearch(centroids, stride)(subvectors)
    distances = pairwise_squared_distances(
        subvectors.astype(object), centroids.astype(object)
    )
    assert nearest.index.tolist() == distances.argmin(axis=1).tolist()
    assert nearest.distance.tolist() == distances.min(axis=1).tolist()


def test_outliers_are_encoded_exactly_and_errors_are_null_only_on_int64_overflow(
    spark, tmp_path
):
    outliers = [
        (-50, [1e6] + [0.0] * 11, 1),
        (5_000, [-2e5] * 12, 2),
        (5_001, [0.0] * 11 + [2.0**40], 8),
    ]
    outlier_cluster = [
        (6_000 + i, [0.0] * 11 + [(24 + i) * 2.0**46], 9) for i in range(40)
    ]
    rows = make_edge_case_embeddings()[0] + outliers + outlier_cluster
    expected = [
        (vec_id, code, *(error if error < 2**63 else None for error in errors), digest)
        for vec_id, code, *errors, digest in brute_force_vector_codes(rows, object)
    ]
    assert 0 < sum(row[2] is None for row in expected) <= 41
    assert_rows(
        reports.embedding_codes(spark, write_embeddings(spark, tmp_path, rows)),
        expected,
    )


def test_search_continues_until_lower_bound_exceeds_best_distance():
    centroids = np.array([[-1, -1], [1, 1], [2, 2], [-2, -1]])
    nearest = EqualAverageSearch(centroids, stride=1)(np.array([[0, 0]]))
    assert [column.item() for column in nearest] == [0, 2, 2]


def test_search_prunes_most_centroids_when_subvector_sums_are_well_separated():
    rng = np.random.default_rng(0)
    subvectors = rng.integers(-900, 900, (2_000, 1)) + rng.integers(
        -20, 20, (2_000, 16)
    )
    assert EqualAverageSearch(subvectors[:256])(subvectors).compared.mean() < 32


def test_training_floors_means_and_leaves_unused_centroids_unchanged(spark):
    vectors_df = create_vectors_df(
        spark, [[0, 9, 5], [0, 9, 5], [-1, 10, 4], None, [2**63 - 1, 0, 0]], "long"
    )
    codebooks = train_codebooks(vectors_df, parts=2, entries=2, rounds=1)
    assert codebooks.entries.tolist() == [[[-1, 9], [0, 9]], [[4, 0], [5, 0]]]
    assert_rows(
        decode_vectors(encode_vectors(vectors_df, codebooks), codebooks).selectExpr(
            "vec_id", "hex(code)", "error", "decoded"
        ),
        [
            (0, "0101", 0, [0, 9, 5]),
            (1, "0101", 0, [0, 9, 5]),
            (2, "0000", 1, [-1, 9, 4]),
            (3, None, None, None),
            (4, None, None, None),
        ],
    )
    with pytest.raises(TypeError, match="integers"):
        encode_vectors(create_vectors_df(spark, [[0.5, 0.5, 0.5]]), codebooks)


def test_saved_codebooks_decode_cli_output(spark, tmp_path):
    input_path, codes_path, codebooks_path = (
        str(tmp_path / name) for name in ("in", "codes", "books")
    )
    create_vectors_df(spark, [[0.5, -0.25], [1.0, 0.0]]).write.parquet(input_path)
    cli.main(
        [
            "compress_embeddings",
            input_path,
            codes_path,
            "--codebooks",
            codebooks_path,
            "--scale",
            "4",
            "--rounds",
            "1",
        ],
        spark,
    )
    decoded_df = decode_vectors(
        spark.read.parquet(codes_path), load_codebooks(spark, codebooks_path)
    )
    assert_rows(decoded_df.select("vec_id", "decoded"), [(0, [2, -1]), (1, [4, 0])])


def test_new_vectors_are_encoded_and_decoded_with_saved_scale(spark, tmp_path):
    train_path, new_path, codebooks_path, *output_paths = (
        str(tmp_path / name) for name in ("first", "later", "books", "a", "b", "c")
    )
    create_vectors_df(spark, [[0.5, -0.25], [1.0, 0.0]]).write.parquet(train_path)
    create_vectors_df(spark, [[1.3, -0.2], None, [0.5]]).write.parquet(new_path)
    cli.main(
        [
            "compress_embeddings",
            train_path,
            output_paths[0],
            "--codebooks",
            codebooks_path,
            "--scale",
            "4",
            "--parts",
            "2",
        ],
        spark,
    )
    cli.main(
        ["encode_embeddings", new_path, output_paths[1], "--codebooks", codebooks_path],
        spark,
    )
    cli.main(
        [
            "decode_embeddings",
            output_paths[1],
            output_paths[2],
            "--codebooks",
            codebooks_path,
        ],
        spark,
    )
    assert_rows(
        spark.read.parquet(output_paths[2]).selectExpr(
            "vec_id", "hex(code)", "error", "embedding"
        ),
        [(0, "0100", 1, [1.125, -0.125]), (1, None, None, None), (2, None, None, None)],
    )
