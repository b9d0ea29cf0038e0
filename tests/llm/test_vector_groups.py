from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelens.llm import vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected(rows, least=0.98):
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]

    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    links = {k: set() for k in range(len(rows))}
    for k, (_, v, label) in enumerate(rows):
        for other, (_, w, other_label) in enumerate(rows[:k]):
            if label == other_label and usable(v, label) and usable(w, label) and len(v) == len(w):
                if np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)) >= least:
                    links[k].add(other)
                    links[other].add(k)
    found = []
    for k, row in enumerate(rows):
        group, todo = {k}, [k]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        least_id = min(rows[g][0] for g in group)
        found.append((row[0], len(links[k]), least_id, row[0] == least_id))
    return sorted(found)


def made_up_vectors(dims=40, n=300):
    draw = np.random.default_rng(3)
    rows = []
    for _ in range(n):
        centre, label = draw.normal(size=dims), int(draw.integers(0, 3))
        spread = draw.choice([0.0, 0.05, 0.12, 0.16])
        rows += [(centre + draw.normal(size=dims) * spread) * draw.uniform(0.1, 9) for _ in range(draw.integers(1, 4))]
        rows += [rows[-1]] * int(draw.integers(0, 3))
        rows[:] = [r if isinstance(r, tuple) else (r.tolist(), label) for r in rows]
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


@pytest.mark.parametrize("tile_vectors", [2_048, 20])
def test_groups_equal_brute_force(spark, monkeypatch, tile_vectors):
    monkeypatch.setattr(vector_groups, "SAMPLE_OF_A_TILE", 8)
    rows = made_up_vectors()
    found = vector_groups.group_vectors(table(spark, rows), tile_vectors=tile_vectors)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_vectors_link_with_nothing(spark):
    vectors = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [INF, 1.0], [1.0, 0.0], [2.0, -0.0], [2.0, 0.0], [1.0, 0.0, 0.0], [3e38, 0.0], [1e-45, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(90, [1.0, 0.0], None), (91, [1.0, 0.0], 2), (92, [1.0, 0.0], None)]
    found = sorted(map(tuple, vector_groups.group_vectors(table(spark, rows)).collect()))
    assert found == expected(rows)
    assert [r[0] for r in found if r[1]] == [6, 7, 8, 10, 11]


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    rows = [(5, [1.0, 1.0], 1), (5, [1.0, 1.0], 1), (6, [1.0, 1.01], 1), (7, [1.0, -1.0], 1)]
    docs = table(spark, rows).withColumns({c: F.lit(1) for c in ("number", "tile", "own", "copies", "part", "dims", "component")})
    assert vector_groups.group_vectors(docs.limit(0)).collect() == []
    found = sorted(map(tuple, vector_groups.group_vectors(docs).collect()))
    assert found == [(5, 2, 5, True), (5, 2, 5, True), (6, 2, 5, False), (7, 0, 7, True)]


def test_many_near_copies_are_one_group():
    draw = np.random.default_rng(5)
    units = draw.normal(size=32) + draw.normal(size=(900, 32)) * 0.01
    units /= np.linalg.norm(units, axis=1)[:, None]
    parts, n = np.arange(900), 0
    for a, b in vector_groups.close_pairs(units, units @ vector_groups.principal_axes(units), 900, 0.98):
        vector_groups.join_parts(parts, a, b)
        n += len(a)
    assert n == 900 * 899 and not parts.any()
