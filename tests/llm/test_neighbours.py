import math

import numpy as np
import pytest

from spokeline.llm import neighbours
from spokeline.sources.tables import create_inline_table


def make_vectors_df(spark, rows):
    df = create_inline_table(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)
    return df.selectExpr("*", "0 AS score", "0 AS rank", "0 AS code", "0 AS value")


def reference_nearest_neighbours(vectors, query_ids, k):
    vectors_f64 = np.asarray(vectors, float)
    for query_id in query_ids:
        scores = [
            sum(products) for products in (vectors_f64 * vectors_f64[query_id]).tolist()
        ]
        ranked = sorted((-score, i) for i, score in enumerate(scores) if i != query_id)
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


@pytest.fixture(scope="module")
def vectors():
    """Vectors with a nonzero mean, varying norms and one tight cluster; a third of them are identical."""
    rng = np.random.default_rng(8)
    embeddings = (rng.standard_normal((1500, 48)) + 0.3) * rng.uniform(
        0.5, 2, (1500, 1)
    )
    embeddings[::3] = embeddings[0]
    embeddings[1::10] = embeddings[1] + 0.01 * rng.standard_normal((150, 48))
    return embeddings.astype(np.float32)


@pytest.fixture(scope="module")
def index(spark, vectors):
    return neighbours.build_index(make_vectors_df(spark, enumerate(vectors.tolist())))


@pytest.mark.parametrize("block_rows", [None, 60])
def test_recall_and_exact_scores(spark, vectors, index, block_rows):
    queries_df = make_vectors_df(spark, enumerate(vectors.tolist())).filter(
        "vec_id % 20 = 0"
    )
    actual = sorted(
        neighbours.search(index, queries_df, 20, block_rows=block_rows).collect()
    )
    expected = list(reference_nearest_neighbours(vectors, range(0, 1500, 20), 20))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.99 * len(expected)
    vectors_f64 = vectors.astype(float)
    assert [row.score for row in actual] == pytest.approx(
        [vectors_f64[q] @ vectors_f64[i] for q, _, i, _ in actual], rel=1e-12
    )


def test_later_search_rounds_prune_candidates_and_break_ties_by_id(
    spark, vectors, index, monkeypatch
):
    original_compare = neighbours._compare_blocks
    candidate_counts = []

    def spy_compare_blocks(*args):
        candidates_df = original_compare(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(neighbours, "_compare_blocks", spy_compare_blocks)
    # Every query is identical to a third of the indexed vectors, and these duplicates span all 51 blocks.
    query_ids = range(0, 1500, 150)
    k = 5
    n_blocks = 51
    queries_df = make_vectors_df(spark, [(i, vectors[i].tolist()) for i in query_ids])
    actual = sorted(neighbours.search(index, queries_df, k, block_rows=30).collect())
    assert [row[:3] for row in actual] == [
        row[:3] for row in reference_nearest_neighbours(vectors, query_ids, k)
    ]
    assert sum(candidate_counts) < len(query_ids) * k * n_blocks / 2


def test_error_bounds_hold_and_prune_most_vectors(vectors, index):
    quantized = index.table.orderBy("vec_id").toArrow()
    queries = vectors[2:300:3].astype(float)
    estimates, errors = map(
        np.array,
        zip(
            *neighbours.estimate_inner_products(queries, quantized, *index.space.value)
        ),
    )
    exact_scores = queries @ vectors.T
    assert {len(code) for code in quantized["code"].to_pylist()} == {32}
    assert np.mean(np.abs(estimates - exact_scores) <= 3 * errors) > 0.99
    assert np.mean(estimates + 3 * errors >= np.sort(exact_scores)[:, -20:-19]) < 0.25


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [-(2.0**126), 0.0]),
    ]
    df = make_vectors_df(
        spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    actual_df = neighbours.search(
        neighbours.build_index(df), df.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert sorted(actual_df.collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -(2.0**126)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    df = make_vectors_df(spark, rows)
    assert (
        neighbours.search(
            neighbours.build_index(df), make_vectors_df(spark, [(0, [1.0])]), 20
        ).collect()
        == []
    )
