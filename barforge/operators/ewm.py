"""Exponential averages and the MACD histogram.

The recurrence ``y[t] = (1 - a) * y[t-1] + a * x[t]`` has no built-in
window function, so it runs per series in pandas through
``groupBy(keys).applyInPandas``.  A series is one listing's bars over a
fixed span of years (one bar per trading day), so a group stays a few
thousand rows whatever the size of the universe, and the grouping reuses
the partitioning of the window stages (no extra shuffle).

Conventions (no bias adjustment):

* ``a = 1 / (1 + com)``; ``com`` is the centre of mass, not the span;
* y starts at the first non-null x;
* a NULL x repeats y; after g NULLs in a row the next x gives
  ``(b * y + a * x) / (b + a)`` with ``b = (1 - a) ** (g + 1)``.

pandas' ``ewm(com=..., adjust=False, ignore_na=False)`` implements exactly
this recurrence, so the helper delegates the inner loop to it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barforge.functions import schemas as S

# Centre of mass of the MACD signal line.
SIGNAL_COM = 9


def macd_pairs(horizons=S.PRICE_HORIZONS) -> list[tuple[int, int]]:
    """Fast/slow pairs: each horizon with the next larger one."""
    hs = list(horizons)
    return list(zip(hs[:-1], hs[1:]))


def _ewm_function():
    """The recurrence as a pandas function, built inside each caller.

    The per-group functions below are closures so that Spark ships them by
    value; Python workers then need pandas only, not this package.
    """

    def ewm(x: pd.Series, com: float) -> pd.Series:
        return x.ewm(com=com, adjust=False, ignore_na=False).mean()

    return ewm


def macd_function(horizons=S.PRICE_HORIZONS):
    """The MACD histogram of one series of prices, by fast horizon; NaN before the first price."""
    pairs, signal_com, ewm = macd_pairs(horizons), SIGNAL_COM, _ewm_function()

    def macd(x: pd.Series) -> dict[int, pd.Series]:
        avg = {c: ewm(x, c) for c in {h for pair in pairs for h in pair}}
        lines = {fast: avg[fast] - avg[slow] for fast, slow in pairs}
        return {fast: line - ewm(line, signal_com) for fast, line in lines.items()}

    return macd


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def ewm_mean(bars: DataFrame, keys: list[str], column: str = "Open", com: float = 2.0) -> DataFrame:
    """Exponential average of ``column`` per series, one row per bar from the first non-null value.

    Returns ``keys..., Date, ewm``.
    """
    schema = T.StructType(
        [T.StructField(k, _field_type(bars, k)) for k in keys]
        + [T.StructField("Date", T.DateType()), T.StructField("ewm", T.DoubleType())]
    )

    ewm = _ewm_function()

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Date", kind="stable")
        y = ewm(pdf[column].astype("float64"), com)
        out = pdf[keys + ["Date"]].copy()
        out["ewm"] = y.to_numpy()
        return out[out["ewm"].notna()]

    return bars.select(*keys, "Date", column).groupBy(*keys).applyInPandas(one_series, schema)


def macd_frame(
    bars: DataFrame,
    keys: list[str],
    horizons=S.PRICE_HORIZONS,
    column: str = "Open",
    keep_columns: bool = False,
) -> DataFrame:
    """MACD histogram per series for every fast/slow pair, wide.

    ``line = E(fast) - E(slow)`` of the price and the histogram is
    ``line - E(SIGNAL_COM)`` of the line, stored under the fast horizon in
    column ``macd_<fast>``.  The first bar gives 0; bars before the first
    price give NULL.  With ``keep_columns`` every input column is passed
    through, which lets a wide frame gain the MACD columns without a join.
    """
    names = list(macd_feature_columns(horizons))
    if keep_columns:
        base = list(bars.schema.fields)
    else:
        base = [T.StructField(k, _field_type(bars, k)) for k in keys] + [T.StructField("Date", T.DateType())]
    schema = T.StructType(base + [T.StructField(n, T.DoubleType()) for n in names])
    carried = [f.name for f in base]
    macd = macd_function(horizons)

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Date", kind="stable")
        out = pdf[carried].copy()
        for name, histogram in zip(names, macd(pdf[column].astype("float64")).values()):
            out[name] = histogram.to_numpy()
        return out

    # All bar columns go in, so this branch reads exactly the same shuffled
    # input as the window stages and the exchange is computed once.
    return bars.groupBy(*keys).applyInPandas(one_series, schema)


def macd_feature_columns(horizons=S.PRICE_HORIZONS) -> dict[str, tuple[int, int]]:
    """Wide MACD column -> (AttributeID, Horizon)."""
    return {f"macd_{fast}": (S.MACD, fast) for fast, _ in macd_pairs(horizons)}

