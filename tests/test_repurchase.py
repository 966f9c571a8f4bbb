"""Chances to buy again: better than counting orders, and blind to what came later."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from kirana.operators.repurchase import repurchase_scores
from kirana.sources.tables import read_table

SCHEMA = "customer_id string, order_date string"


def ranked_right(values, bought) -> float:
    """Share of (buyer, other) pairs in which the buyer has the higher value; ties count half."""
    yes, no = np.array(values)[bought], np.array(values)[~bought]
    return float(((yes[:, None] > no).mean() + (yes[:, None] >= no).mean()) / 2)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_scores_rank_buyers_and_meet_their_share(spark, folder, request):
    rows = repurchase_scores(read_table(spark, request.getfixturevalue(folder), "order_records")).collect()
    bought, chance = np.array([r.bought_again for r in rows]), [r.probability for r in rows]
    assert len(rows) >= 300 and 0 < bought.sum() < len(rows)
    assert ranked_right(chance, bought) >= ranked_right([r.orders for r in rows], bought) - 0.05
    assert abs(np.mean(chance) - bought.mean()) <= 0.1


def test_later_orders_change_only_what_came_true(spark):
    day = dt.date(2024, 1, 1)
    rows = [(f"c{i}", str(day + dt.timedelta(days=(i * 37 + j * (5 + i)) % 330))) for i in range(30) for j in range(1 + i % 5)]
    as_of, later = day + dt.timedelta(days=329), [("c1", "2024-12-01"), ("new", "2024-12-01"), ("c2", "2025-12-01"), (None, "2024-01-05"), ("c3", "soon")]
    before = {r.customer_id: r for r in repurchase_scores(spark.createDataFrame(rows, SCHEMA), as_of=as_of).collect()}
    after = {r.customer_id: r for r in repurchase_scores(spark.createDataFrame(rows + later, SCHEMA), as_of=as_of).collect()}
    assert before.keys() == after.keys() == {f"c{i}" for i in range(30)}
    assert all(r[:3] == after[c][:3] and abs(r.probability - after[c].probability) < 1e-9 for c, r in before.items())
    assert [c for c, r in after.items() if r.bought_again] == ["c1"] and not any(r.bought_again for r in before.values())


def test_no_earlier_customers_and_no_orders(spark):
    first = repurchase_scores(spark.createDataFrame([("a", "2024-01-01"), ("a", "2024-03-31")], SCHEMA)).collect()
    assert [(r.customer_id, r.orders, r.bought_again, round(r.probability, 6)) for r in first] == [("a", 1, True, 0.5)]
    assert repurchase_scores(spark.createDataFrame([], SCHEMA)).count() == 0
