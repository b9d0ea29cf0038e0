"""Rule and score reviews against plain recomputation on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from scorelens.operators import rule_review, score_review

FEED = "hit_rule string, is_fraud string, EVENT_VALUE long, EVENT_TIME string"


def _fired(seed, rows=400, rules=25, most=5):
    draw = random.Random(seed)
    codes = [f"ルール{i}" for i in range(rules - 1)] + ["ルール１"]
    made = []
    for _ in range(rows):
        fired = draw.choices(codes, weights=[1 / (i + 1) for i in range(rules)], k=draw.randint(0, most))
        made.append((" ".join([*fired, ""]) if fired else draw.choice([None, ""]), draw.choice(["True", "1", "False", None, "true"]), 1, None))
    return made


def _sets(made):
    return [(frozenset((rules or "").split(" ")) - {""}, flag in ("True", "1")) for rules, flag, *_ in made]


@pytest.mark.parametrize("seed, a_pass", [(1, 16), (2, 3), (3, 1)])
def test_coverage_order_is_greedy(spark, monkeypatch, seed, a_pass):
    monkeypatch.setattr(rule_review, "RULES_A_PASS", a_pass)
    made = _fired(seed)
    sets, expected, chosen = _sets(made), [], set()
    all_fraud = sum(fraud for _, fraud in sets)
    while True:
        gains = Counter(r for rules, fraud in sets if fraud and not rules & chosen for r in rules)
        if not gains:
            break
        rule = min(gains, key=lambda r: (-gains[r], r))
        chosen.add(rule)
        hit = Counter(fraud for rules, fraud in sets if rules & chosen)
        expected.append((len(chosen), rule, gains[rule], hit[True], pytest.approx(hit[True] / all_fraud), hit[False]))
    found = rule_review.coverage_order(spark.createDataFrame(made, FEED)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == expected


def test_no_fraud_gives_no_order(spark):
    assert rule_review.coverage_order(spark.createDataFrame([("r1", "False", 1, None)], FEED)).collect() == []


@pytest.mark.parametrize("one_in", [5, 40])
def test_combinations_equal_brute_force(spark, one_in):
    made = _fired(7, rules=8)
    sets = [(rules, fraud) for rules, fraud in _sets(made) if rules]
    counts = Counter((c, fraud) for rules, fraud in sets for n in range(1, len(rules) + 1) for c in combinations(sorted(rules), n))
    hits = {c: counts[c, True] + counts[c, False] for c, _ in counts}
    precision = {c: counts[c, True] / n for c, n in hits.items()}
    expected = {
        " ".join(c): (len(c), n, counts[c, True], precision[c], max(precision[p] for p in combinations(c, len(c) - 1)))
        for c, n in hits.items()
        if len(c) > 1 and n * one_in >= len(sets)
    }
    assert expected
    found = {r[0]: tuple(r)[1:] for r in rule_review.combinations(spark.createDataFrame(made, FEED), one_in).collect()}
    assert found == expected


def test_codes_with_several_live_periods(spark):
    feed = [("r1", "True", 5, f"2025-0{m}-10 23:00:00") for m in range(1, 7)] + [("r1 r2", "1", None, "n/a"), ("r3", "False", 1, "2025-01-01 00:00:00"), (None, "True", 1, None)]
    book = [("r1", "2025-02-10", "2025-03-10"), ("r1", "2025-05-11", None), ("r9", "2025-01-01", None)]
    book = spark.createDataFrame(book, "rule_code string, a string, b string").selectExpr("rule_code", "date(a) as added_on", "date(b) as retired_on")
    found = {r.rule: tuple(r)[1:] for r in rule_review.scorecard(spark.createDataFrame(feed, FEED), book).collect()}
    assert found == {
        "r1": (True, 7, 7, 30, 1.0, 7 / 8, 6, 3),
        "r2": (False, 1, 1, 0, 1.0, 1 / 8, 0, 0),
        "r3": (False, 1, 0, 0, 0.0, 0.0, 0, 1),
        "r9": (True, 0, 0, 0, 0.0, 0.0, 0, 0),
    }


def _pooled(counts):
    """Pool neighbouring (score, rows, fraud) until rates rise."""
    pools = []
    for score, n, fraud in sorted(counts):
        pools.append([[score], n, fraud])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            scores, n, fraud = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + n, pools[-1][2] + fraud]
    return {s: fraud / n for scores, n, fraud in pools for s in scores}


def test_probability_pools_neighbouring_scores(spark):
    draw = random.Random(4)
    made = [(s, draw.random() < (s + 300) / 900) for s in (draw.randint(-300, 300) for _ in range(2_000))]
    found = score_review.score_probability(spark.createDataFrame(made, "SCORE long, is_fraud boolean")).collect()
    counts = [(s, sum(x == s for x, _ in made), sum(f for x, f in made if x == s)) for s in {s for s, _ in made}]
    expected = _pooled(counts)
    assert {r.SCORE: r.probability for r in found} == pytest.approx(expected)
    assert sum(r.row_count * r.probability for r in found) == pytest.approx(sum(f for _, f in made))
    assert 5 < len(set(expected.values())) < len(expected)
    assert score_review.score_probability(spark.createDataFrame([], "SCORE long, is_fraud boolean")).collect() == []


def test_monitor_counts_ties_half_and_leaves_the_null_month_apart(spark):
    rows = [("2025-01-01", 5, True), ("2025-01-01", 5, False), ("2025-01-01", 1, False), ("2025-03-01", 9, False), (None, 3, True), (None, 4, False)]
    df = spark.createDataFrame(rows, "m string, SCORE long, is_fraud boolean").selectExpr("date(m) as event_month", "SCORE", "is_fraud")
    found = {str(r.event_month): (r.auc, r.ks, r.drift) for r in score_review.monthly_monitor(df).collect()}
    assert found == {"2025-01-01": (0.75, 0.5, None), "2025-03-01": (None, None, 1.0), "None": (0.0, 1.0, None)}
