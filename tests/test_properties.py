"""Property tests: customer features and quantiles against plain pandas / NumPy on generated inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe.operators import features as ops
from riskframe.operators import order_stats

TIMES = ["2024-03-01T12:00:00Z", "2024-03-09T23:00:00Z", "2024-03-10T00:59:59Z", "2024-02-30T01:00:00Z",
         "unknown", "", None, "2024-03-10T01:00:00Z", "2023-12-31T23:59:59Z"]
row = st.tuples(
    st.sampled_from(["t1", "t2", "t3", None]),
    st.sampled_from(["A", "B", "a", " A", None]),
    st.sampled_from(TIMES),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 100.0, -3.25, 1e7])),
)


def _valid(t):
    if t is None or len(t) != 20:
        return None
    try:
        return pd.Timestamp(t[:-1])
    except ValueError:
        return None


def brute(rows):
    df = pd.DataFrame(rows, columns=["tid", "cid", "t", "v"])
    df["ts"] = [_valid(t) for t in df["t"]]
    latest = df["ts"].max()
    out = {}
    for cid, g in df[df["cid"].notna()].groupby("cid"):
        vals = g["v"].dropna()
        last = g["ts"].max()
        rec = None if pd.isna(last) else int((latest - last) // pd.Timedelta(hours=24)) + 1
        std = float(vals.std(ddof=1)) if len(vals) > 1 else 0.0
        out[cid] = (float(vals.sum()), float(vals.mean()) if len(vals) else None, len(vals), std, rec,
                    int(g["tid"].notna().sum()), float(vals.sum()))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=30))
def test_customer_features_match_pandas(spark, rows):
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_start_time string, value double")
    got = {r.customer_id: tuple(r)[1:] for r in ops.customer_features(df).collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    for k, w in want.items():
        for a, b in zip(got[k], w):
            if isinstance(b, float) and not (isinstance(a, float) and math.isnan(a)):
                assert a is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], w)
            else:
                assert a == b, (k, got[k], w)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.floats(-1e6, 1e6), st.sampled_from([0.0, 5.0, 5.0, float("nan")]), st.none()),
                min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    _, q = order_stats.quantiles(spark, df, ["x"], probs, accuracy=4)
    clean = [v for v in values if v is not None and not math.isnan(v)]
    for p in probs:
        if not clean:
            assert q["x"][p] is None
        else:
            assert math.isclose(q["x"][p], float(np.quantile(clean, p)), rel_tol=1e-9, abs_tol=1e-9)
