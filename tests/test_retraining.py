"""Monthly retraining on small tables made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from scorelens.operators import retrain
from scorelens.plans import retraining
from scorelens.workspace import run_folder

ROWS = "feed_file string, line_no long, SCORE long, string_col_0 string, EVENT_VALUE long, is_fraud boolean, time string, hit_rule string"
MONTHS = ["2025-01", "2025-02", "2025-04", None]


def _made(seed=3, rows=600):
    draw = random.Random(seed)
    made = []
    for i in range(rows):
        fraud = draw.random() < 0.2
        score = draw.choice([0, draw.randint(-300, 600) + 500 * fraud])
        rules = " ".join(draw.choices(["r1", "r2", "r3"], [1, 1, 9 * fraud + 1], k=draw.randint(0, 3))) or "unknown"
        month = draw.choice(MONTHS)
        made.append(("f", i, score, draw.choice("ab"), draw.choice([0, 10, 900]), fraud, month and f"{month}-11 {i % 24:02}:00:00", rules))
    return made + made[:40]


def _cleaned(spark, made):
    rows = spark.createDataFrame(made, ROWS).selectExpr("*", "cast(time as timestamp_ntz) as EVENT_TIME")
    return rows.selectExpr("*", "date(trunc(EVENT_TIME, 'month')) as event_month").drop("time")


def _values(row):
    _, _, score, category, amount, _, time, rules = row
    yield "score", "0" if score == 0 else score // 100
    yield "amount", math.floor(math.log2(amount + 1))
    yield "hour", time[11:13]
    yield "category", category
    yield from (("rule", r) for r in set(rules.split(" ")))


def _expected(made):
    """(line_no, month) to probability, learned row by row."""
    found, seen = {}, []
    for month in MONTHS[:-1]:
        now = [r for r in made if r[6] and r[6].startswith(month)]
        fraud, level_fraud, level_expected = sum(r[5] for r, _ in seen), defaultdict(int), defaultdict(float)
        counts = defaultdict(lambda: [0, 0])
        for row, odds in seen:
            for value in _values(row):
                counts[value][row[5]] += 1
            if odds is not None:
                level_fraud[math.floor(odds)] += row[5]
                level_expected[math.floor(odds)] += 1 / (1 + math.exp(-odds))
        scored = []
        for row in now:
            odds = None
            if 0 < fraud < len(seen):
                share = fraud / len(seen)
                overall = math.log(share / (1 - share))
                best = defaultdict(lambda: -math.inf)
                for name, value in _values(row):
                    added, (other, bad) = retrain.ADDED_ROWS[name], counts[name, value]
                    best[name] = max(best[name], math.log((bad + added * share) / (other + added * (1 - share))) - overall)
                odds = overall + sum(best.values())
                level = math.floor(odds)
                shift = math.log((level_fraud[level] + retrain.ADDED_FRAUD) / (level_expected[level] + retrain.ADDED_FRAUD))
                found[row[1]] = 1 / (1 + math.exp(-odds - shift))
            scored.append((row, odds))
        seen += scored
    return found


def _retrained(spark, made, root=None):
    return retraining.retrain_score(spark, _cleaned(spark, made), root or run_folder(spark, "retraining-test")).collect()


def test_probability_equals_a_row_by_row_model(spark):
    made = _made()
    found, expected = _retrained(spark, made), _expected(made)
    assert sorted(r.line_no for r in found) == sorted(r[1] for r in made)
    assert len(expected) > 200
    for row in found:
        assert row.probability == (pytest.approx(expected[row.line_no]) if row.line_no in expected else None)


def test_outcomes_of_a_month_only_change_later_months(spark):
    made = _made()
    turned = [(*r[:5], not r[5], *r[6:]) if r[6] and r[6] > "2025-02" and r[6] < "2025-03" else r for r in made]
    before, after = ({(r.line_no, str(r.event_month)): r.probability for r in _retrained(spark, m)} for m in (made, turned))
    same = {key[1] for key in before if before[key] == after[key]}
    assert same == {"2025-01-01", "2025-02-01", "None"}


def test_saved_model_is_that_of_the_next_month(spark):
    """New rows get what a later month's rows would get; each retraining replaces the model."""
    root = run_folder(spark, "retraining-test")
    made = [r for r in _made() if r[6]]
    _retrained(spark, made[:100], root)
    _retrained(spark, made, root)
    new = [("g", i, *r[2:6], "2025-09-01 05:00:00", r[7]) for i, r in enumerate(made[:50])] + [("g", 99, 77_700, "new", 5, False, None, "r9")]
    scored = retrain.fraud_probability(_cleaned(spark, new), retraining.latest_model(spark, root)).collect()
    later = {r.line_no: r.probability for r in _retrained(spark, made + new) if r.feed_file == "g"}
    assert {r.line_no: r.probability for r in scored if r.line_no != 99} == pytest.approx({k: v for k, v in later.items() if k != 99})
    assert all(0 < r.probability < 1 for r in scored)
    assert {str(r.event_month) for r in retraining.separation_report(spark, root).collect()} == {"2025-02-01", "2025-04-01"}


def test_separation_counts_pairs_across_ranges(spark):
    draw = random.Random(5)
    made = [(draw.choice(["2025-01-01", None]), draw.randint(0, 60) / 7, draw.random() < 0.3) for _ in range(500)] + [("2025-02-01", 1.0, True)]
    rows = spark.createDataFrame(made, "m string, x double, is_fraud boolean").selectExpr("date(m) as event_month", "x", "is_fraud")
    expected = {}
    for month in ("2025-01-01", None):
        fraud, other = ([x for m, x, f in made if m == month and f is side] for side in (True, False))
        expected[str(month)] = sum((a > b) + (a == b) / 2 for a in fraud for b in other) / len(fraud) / len(other)
    assert {str(r.event_month): r.auc for r in retrain.monthly_auc(rows, "x").collect()} == pytest.approx(expected)


@pytest.mark.parametrize("made", [[], [("f", 1, 5, "a", 1, True, "2025-01-01 00:00:00", "r1"), ("f", 2, 5, "a", 1, False, "2025-02-01 00:00:00", "r1")]])
def test_nothing_to_learn_from_gives_null(spark, made):
    assert [r.probability for r in _retrained(spark, made)] == [None] * len(made)
