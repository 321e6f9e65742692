import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.plans.price import SERIES_KEYS, price_feature_rows

from brute_force import long_rows

# Far enough ahead that retention keeps every test bar.
AS_OF = dt.date(2035, 1, 1)

BAR_DDL = "SymbolID bigint, source string, Date date, Open double, High double, Low double, Close double, Volume bigint"


def weekdays(n, start=dt.date(2020, 1, 2)):
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def make_bars(spark, rows, symbol=1, source="stocks"):
    """rows: (open, high, low, close, volume) per bar on consecutive weekdays."""
    days = weekdays(len(rows))
    data = [(symbol, source, d, *r) for d, r in zip(days, rows)]
    return spark.createDataFrame(data, BAR_DDL)


def features(spark, bars, horizons=S.PRICE_HORIZONS):
    rows = price_feature_rows(bars.repartition(*SERIES_KEYS), AS_OF, horizons=horizons)
    return rows.toPandas()


def values(df, attribute, horizon):
    sel = df[(df.AttributeID == attribute) & (df.Horizon == horizon)].sort_values("Date")
    return dict(zip(sel.Date, sel.Value))


GOLDEN = [
    (10, 11, 9, 11, 100),
    (12, 13, 11, 12, 200),
    (12, 12, 12, 12, 300),
    (9, 12, 8, 11, 400),
    (15, 16, 13, 14, 500),
    (14, 15, 13, 14, 600),
    (14, 14, 14, 14, 700),
    (16, 18, 15, 17, 800),
]

# Expected horizon-2 values of attributes 1..9 per bar (None: no row).
GOLDEN_EXPECTED = {
    1: [None, 11, 12, 10.5, 12, 14.5, 14, 15],
    2: [None, 1.090909, 1, 0.857143, 1.25, 0.965517, 1, 1.066667],
    3: [None, None, 20, -25, 25, 55.555556, -6.666667, 14.285714],
    4: [None, None, 0.141421, 0.176777, 0.648181, 0.518545, 0.04714, 0.101015],
    5: [50, 99.502488, 99.009901, 0, 66.666667, 85.714286, 0, 99.009901],
    6: [None, 0.75, 0.5, 0.25, 0.875, 0.333333, 0.5, 0.5],
    7: [None, None, None, 0.5, 0.541667, 0.486111, 0.569444, 0.444444],
    8: [None, -100, -500, 100, -100, -1100, 100, -100],
    9: [0, 0.3, 0.42, -0.013667, 0.666867, 0.786523, 0.760069, 0.958837],
}


def test_golden_bars_horizon_two(spark):
    bars = make_bars(spark, [tuple(float(x) for x in r[:4]) + (r[4],) for r in GOLDEN])
    out = features(spark, bars, horizons=(2, 5))
    days = weekdays(len(GOLDEN))
    for attribute, expected in GOLDEN_EXPECTED.items():
        got = values(out, attribute, 2)
        for day, want in zip(days, expected):
            if want is None:
                assert day not in got, (attribute, day)
            else:
                assert got[day] == pytest.approx(want, abs=5e-7), (attribute, day)


def test_flat_prices(spark):
    out = features(spark, make_bars(spark, [(5.0, 5.0, 5.0, 5.0, 10)] * 4), horizons=(2, 5))
    days = weekdays(4)
    assert [values(out, S.RSI, 2)[d] for d in days] == [50, 0, 0, 0]
    assert values(out, S.STOCHASTIC_K, 2) == {}
    assert values(out, S.STOCHASTIC_D, 2) == {}
    assert values(out, S.OBV, 2) == {days[1]: -20, days[2]: -20, days[3]: -20}
    assert values(out, S.VOLATILITY, 2) == {days[2]: 0.0, days[3]: 0.0}


def test_null_volume_leaves_obv_sequence(spark):
    rows = [(1.0, 1.0, 1.0, 1.0, 10), (2.0, 2.0, 2.0, 2.0, None), (3.0, 3.0, 3.0, 3.0, 30), (2.0, 2.0, 2.0, 2.0, 40)]
    out = features(spark, make_bars(spark, rows), horizons=(2, 5))
    days = weekdays(4)
    assert values(out, S.OBV, 2) == {days[2]: -20, days[3]: -70}
    vol = out[(out.AttributeID == S.VOLUME)].sort_values("Date")
    assert len(vol) == 4 and math.isnan(vol.Value.iloc[1])


def test_zero_prices_give_infinities(spark):
    rows = [(p, p, p, p, 1) for p in (0.0, 0.0, 0.0, 1.0, 2.0, 3.0)]
    out = features(spark, make_bars(spark, rows), horizons=(2, 5))
    days = weekdays(6)
    trend = values(out, S.TREND, 2)
    assert trend == {days[3]: math.inf, days[4]: math.inf, days[5]: 200.0}
    assert min(values(out, S.PRICE_RATIO, 2)) == days[3]
    vol = values(out, S.VOLATILITY, 2)
    assert list(vol) == [days[5]] and vol[days[5]] == pytest.approx(0.353553, abs=5e-7)


def test_one_bar(spark):
    out = features(spark, make_bars(spark, [(3.0, 4.0, 2.0, 3.5, 7)]), horizons=(2, 5))
    got = sorted(zip(out.AttributeID, out.Horizon, out.Value))
    assert got == [(5, 2, 50.0), (5, 5, 50.0), (9, 2, 0.0), (10, 0, 3.0), (11, 0, 4.0), (12, 0, 2.0), (13, 0, 3.5), (20, 0, 7.0)]


def odd_series(n, seed):
    """A made-up random walk with the oddities of landed bars mixed in."""
    rng = np.random.default_rng(seed)
    o = np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.02, n))), 4)
    o[rng.choice(n, n // 40, replace=False)] = np.nan
    o[rng.choice(n, n // 200, replace=False)] = 0.0
    start = n // 3
    o[start : start + 30] = o[start]
    high = np.round(o * (1 + rng.uniform(0, 0.02, n)), 4)
    low = np.round(o * (1 - rng.uniform(0, 0.02, n)), 4)
    swap = rng.choice(n, n // 100, replace=False)
    high[swap], low[swap] = low[swap], high[swap]
    vol = rng.integers(0, 10**6, n).astype("float64")
    vol[rng.choice(n, n // 50, replace=False)] = np.nan
    close = np.round(o * (1 + rng.normal(0, 0.01, n)), 4)
    return o, high, low, close, vol


def test_matches_brute_force_on_odd_series(spark):
    series = []
    for sid, n, seed in ((1, 1300, 7), (2, 240, 11), (3, 3, 5)):
        o, high, low, close, vol = odd_series(n, seed)
        days = weekdays(n)
        pdf = pd.DataFrame({"Date": days, "Open": o, "High": high, "Low": low, "Close": close, "Volume": vol})
        series.append((sid, pdf))
    rows = []
    for sid, pdf in series:
        for r in pdf.itertuples(index=False):
            rows.append(
                (sid, "stocks", r.Date, *(None if np.isnan(x) else float(x) for x in (r.Open, r.High, r.Low, r.Close)),
                 None if np.isnan(r.Volume) else int(r.Volume))
            )
    bars = spark.createDataFrame(rows, BAR_DDL)
    got = features(spark, bars)
    want = pd.concat([long_rows(pdf, sid) for sid, pdf in series], ignore_index=True)
    key = ["SymbolID", "AttributeID", "Horizon", "Date"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got[key].values == want[key].values).all()
    a, b = got.Value.to_numpy(), want.Value.to_numpy()
    both_nan = np.isnan(a) & np.isnan(b)
    same_inf = np.isinf(a) & (a == b)
    close = np.isclose(a, b, rtol=1e-9, atol=1e-9)
    assert (both_nan | same_inf | close).all(), got[~(both_nan | same_inf | close)].head()


def test_series_do_not_affect_each_other(spark):
    o, high, low, close, vol = odd_series(300, 3)
    rows = [(1, "stocks", d, float(a), float(b), float(c), float(e), int(v) if not np.isnan(v) else None)
            for d, a, b, c, e, v in zip(weekdays(300), np.nan_to_num(o), high, low, close, vol)]
    alone = features(spark, spark.createDataFrame(rows, BAR_DDL))
    other = [(2, "markets", d, 1.0, 2.0, 0.5, 1.0, 5) for d in weekdays(50)]
    together = features(spark, spark.createDataFrame(rows + other, BAR_DDL))
    together = together[together.SymbolID == 1]
    key = ["AttributeID", "Horizon", "Date"]
    a = alone.sort_values(key).reset_index(drop=True)
    b = together.sort_values(key).reset_index(drop=True)
    assert a[key].equals(b[key])
    assert np.allclose(a.Value, b.Value, equal_nan=True)


def test_plan_has_one_shuffle_for_window_stages(spark):
    bars = make_bars(spark, [tuple(float(x) for x in r[:4]) + (r[4],) for r in GOLDEN])
    rows = price_feature_rows(bars.repartition(*SERIES_KEYS), AS_OF)
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    lines = final.split("\n")
    shuffles = [x for x in lines if "Exchange hashpartitioning" in x and "ReusedExchange" not in x]
    assert len(shuffles) == 1
    assert any("ReusedExchange" in x for x in lines)


def test_rsi_stays_in_range(spark):
    o, high, low, close, vol = odd_series(500, 21)
    rows = [(1, "stocks", d, None if np.isnan(a) else float(a), float(b), float(c), float(e), None)
            for d, a, b, c, e in zip(weekdays(500), o, high, low, close)]
    out = features(spark, spark.createDataFrame(rows, BAR_DDL))
    rsi = out[out.AttributeID == S.RSI].Value
    assert ((rsi >= 0) & (rsi <= 100)).all()


def test_value_columns_are_doubles(spark):
    bars = make_bars(spark, [(1.0, 1.0, 1.0, 1.0, 1)])
    rows = price_feature_rows(bars, AS_OF)
    assert rows.schema == S.PRICE_FEATURES
    assert rows.where(F.col("AttributeID") == 20).first()["Value"] == 1.0
