"""Customers' rhythms against plain Python."""

from collections import defaultdict
from datetime import datetime, timezone

import pytest

from riskframe.operators import dormancy
from riskframe.plans import behaviour
from riskframe.sources.tables import read_table
from tests.conftest import assert_matches_sql


def moment(text):
    try:
        return int(datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc).timestamp())
    except ValueError:
        return None


def plain_dormancy(rows):
    times = defaultdict(set)
    latest = max(t for _, t in rows if t is not None)
    for customer, t in rows:
        if customer is not None and t is not None:
            times[customer].add(t)
    ended, still_open = [], {}
    for c, seen in times.items():
        at = sorted(seen)
        if len(at) > 1:
            n, span = len(at) - 1, at[-1] - at[0]
            ended += [(b - a) * n / span for a, b in zip(at, at[1:])]
            still_open[c] = (latest - at[-1]) * n / span
    share, curve = 1.0, []
    for x in sorted({*ended, *still_open.values()}):
        at_risk = sum(e >= x for e in ended) + sum(s >= x for s in still_open.values())
        share *= 1 - ended.count(x) / at_risk
        curve.append((x, share))
    return {c: (len(at) - 1, (max(at) - min(at)) / (len(at) - 1) / 86400 if len(at) > 1 else None, (latest - max(at)) / 86400,
                next(s for x, s in curve if x == still_open[c]) if c in still_open else None) for c, at in times.items()}


def compare(found, want):
    got = {r.customer_id: (r.gaps, r.rhythm_days, r.silent_days, r.longer_share) for r in found}
    assert len(found) == len(want) and set(got) == set(want)
    for c in want:
        assert all(a is b is None or a == pytest.approx(b, rel=1e-9, abs=1e-12) for a, b in zip(got[c], want[c])), c


def test_dormancy_of_given_customers(spark, tiny):
    rows = [(r.customer_id, moment(r.transaction_start_time)) for r in read_table(spark, tiny, "transactions").collect()]
    compare(behaviour.customer_dormancy(spark, tiny).collect(), plain_dormancy(rows))


def test_one_customer_with_a_third_of_the_rows(spark):
    day = 86400
    rows = [("busy", 1_700_000_000 + i * 7001 + i % 5) for i in range(400)] + [(f"c{i % 90}", 1_700_000_000 + i * i % 977 * day // 9) for i in range(800)]
    rows += [("once", 1_700_000_100), (None, 1_700_000_000 + 200 * day), ("never", None), *rows[:50]]
    text = [(c, t and datetime.fromtimestamp(t, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")) for c, t in rows]
    table = spark.createDataFrame(text, "customer_id string, transaction_start_time string")
    customers = dormancy.rhythms(table)
    found = dormancy.dormancy(customers, dormancy.survival_curve(dormancy.event_gaps(table), customers)).collect()
    compare(found, plain_dormancy(rows))


def test_dormancy_without_rows(spark):
    table = spark.createDataFrame([], "customer_id string, transaction_start_time string")
    customers = dormancy.rhythms(table)
    assert dormancy.dormancy(customers, dormancy.survival_curve(dormancy.event_gaps(table), customers)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_labels_from_later_behaviour(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(behaviour.behaviour_training_table(spark, tables_dir), tables_dir, behaviour.BEHAVIOUR_TRAINING_TABLE_SQL)
