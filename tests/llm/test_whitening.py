"""Test whitening against an SVD of the full matrix, with each duplicate as a separate row."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clausegrid.llm import whitening as whitening_module
from clausegrid.llm.queries import whitened_components
from clausegrid.llm.whitening import Whitening, WhiteningModel
from tests.llm import support
from tests.llm.support import make_df, collect_records

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def brute_force(x_train, vectors):
    """Fit on `x_train` and return the whitened `vectors` and the explained variance ratio of each component."""
    _, singular_values, axes = np.linalg.svd(
        x_train - x_train.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(axes[np.arange(len(axes)), abs(axes).argmax(axis=1)])[:, None]
    return (vectors - x_train.mean(axis=0)) @ axes.T / singular_values * np.sqrt(
        len(x_train)
    ), singular_values**2 / sum(singular_values**2)


def whitened(whitening):
    return [
        row["whitened"] for row in collect_records(whitening.rows().orderBy("vec_id"))
    ]


def test_report_matches_full_matrix_svd(spark, table, tmp_path):
    vectors = [row["embedding"] for row in table("embeddings")]
    vectors += [vectors[0]] * 250
    invalid_vectors = [None, [None] * 64, [np.nan] * 64, [*vectors[1][1:], -np.inf]]
    embeddings = pa.array(vectors + invalid_vectors, pa.list_(pa.float32()))
    pq.write_table(
        pa.table([range(len(embeddings)), embeddings], VECTORS_SCHEMA.names),
        tmp_path / "embeddings.parquet",
    )
    report = (
        whitened_components(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: report[name].to_numpy().reshape(len(vectors), 32)
        for name in report.column_names
    }

    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n = len(vectors)
    expected, explained = brute_force(x, x)
    assert (actual["vec_id"].T == np.arange(n)).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["n"] == n).all() and (
        actual["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(expected[:, :32], abs=1e-7)
    assert np.allclose(actual["explained"], explained[:32], rtol=1e-9, atol=0)
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and 0 < actual["identity_error"][0, 0] < 1e-10
    )


@pytest.mark.parametrize(
    ("count_copies", "broadcast_values"), [(True, 1 << 20), (False, 16)]
)
def test_count_copies_controls_duplicate_weighting(
    spark, monkeypatch, count_copies, broadcast_values
):
    monkeypatch.setattr(whitening_module, "_BROADCAST_VALUES", broadcast_values)
    rng = np.random.default_rng(0)
    distinct = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 1e6
    vectors = np.concatenate([distinct, distinct[[0] * 40 + [1] * 2]])
    whitening = Whitening(
        make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        count_copies=count_copies,
    )
    expected, explained = brute_force(vectors if count_copies else distinct, vectors)
    assert np.array(whitened(whitening)) == pytest.approx(expected, abs=1e-6)
    assert (
        whitening.model.explained == pytest.approx(explained)
        and whitening.identity_error() < 1e-9
    )

    out_of_sample = Whitening(
        make_df(spark, enumerate((3 * vectors[:9] - 2e6).tolist()), VECTORS_SCHEMA),
        model=whitening.model,
    )
    expected, _ = brute_force(
        vectors if count_copies else distinct, 3 * vectors[:9] - 2e6
    )
    assert np.array(whitened(out_of_sample)) == pytest.approx(expected, abs=1e-6)
    assert out_of_sample.identity_error() == pytest.approx(
        abs(np.cov(expected.T, ddof=0) - np.eye(5)).max()
    )


def test_handles_invalid_rows_ties_and_zero_variance_dimension(spark):
    valid_rows = [
        (1, [1, 0, 7]),
        (1, [1, 0, 7]),
        (None, [-1, 0, 7]),
        (1, [-1, -0.0, 7]),
    ]
    valid_rows += [(2, [0, sign, 7]) for sign in (1, 1, -1, -1)]
    invalid_vectors = [
        None,
        [],
        [None],
        [1, None, 0, 7],
        [1, 0, np.nan],
        [np.inf, 0, 7],
        [1, 0],
        [0.5] * 100_000,
    ]
    df = make_df(
        spark,
        valid_rows + [(None, vector) for vector in invalid_vectors],
        VECTORS_SCHEMA,
    )
    whitening = Whitening(
        support.with_conflicting_columns(df, "whitened", "vector", "weight", "_key")
    )
    results = collect_records(whitening.rows())
    support.assert_conflicting_columns_preserved(results)
    actual = np.array(
        [row["whitened"] for row in results if row["whitened"] is not None]
    )
    assert (
        len(results) == 16
        and actual.shape == (8, 2)
        and actual.T @ actual / 8 == pytest.approx(np.eye(2))
    )


def test_handles_identical_vectors_all_invalid_vectors_and_empty_tables(
    spark, tmp_path
):
    assert (
        whitened(Whitening(make_df(spark, [(1, [0.1, 0.7])] * 3, VECTORS_SCHEMA)))
        == [[]] * 3
    )
    assert (
        whitened(Whitening(make_df(spark, [(1, None), (2, [])], VECTORS_SCHEMA)))
        == [None] * 2
    )
    make_df(spark, [], VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_components(spark, str(tmp_path)).collect() == []


def test_squared_norm_overflow_does_not_affect_other_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(20, 3))
    *actual, overflow_result = whitened(
        Whitening(
            make_df(
                spark,
                enumerate([*vectors.tolist(), [1e200, 0, -1e300]]),
                VECTORS_SCHEMA,
            )
        )
    )
    assert overflow_result is None and np.array(actual) == pytest.approx(
        brute_force(vectors, vectors)[0]
    )


def test_merging_serialized_batch_models_matches_full_fit(spark):
    rng = np.random.default_rng(2)
    batches = [
        rng.normal(size=(size, 4)) @ rng.normal(size=(4, 4)) + 1e6 + size
        for size in (30, 12, 0)
    ]
    batches[1][:5] = batches[0][0]
    serialized = [
        Whitening(
            make_df(spark, enumerate(batch.tolist()), VECTORS_SCHEMA)
        ).model.to_json()
        for batch in batches
    ]
    first, second, empty = map(WhiteningModel.from_json, serialized)
    assert first.whiten(batches[1]) == pytest.approx(
        brute_force(batches[0], batches[1])[0], abs=1e-5
    )

    vectors = np.concatenate(batches)
    model = WhiteningModel.of(empty.moments + first.moments + second.moments, None)
    expected, explained = brute_force(vectors, vectors)
    merged = Whitening(
        make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), model=model
    )
    assert np.array(whitened(merged)) == pytest.approx(expected, abs=1e-6)
    assert model.explained == pytest.approx(explained)
