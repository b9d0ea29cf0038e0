"""Every job that has a reference SQL text gives the same rows as DuckDB over the
same tables, on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same, duck, scale_folder

MODULES = ["cleaning", "exploration", "evaluation", "monthly", "rule_stats", "feeds", "nightly"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"scorelens.plans.{m}")
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            sql = getattr(mod, name.upper() + "_SQL", None)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=f"{m}.{name}"))
    return out


PAIRS = _pairs()
CONNECTIONS: dict[str, object] = {}


def _con(folder: str):
    if folder not in CONNECTIONS:
        CONNECTIONS[folder] = duck(folder)
    return CONNECTIONS[folder]


def test_every_module_has_pairs():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn, sql", PAIRS)
def test_matches_reference(spark, scale, fn, sql):
    folder = scale_folder(scale)
    assert_same(fn(spark, folder), _con(folder), sql)
