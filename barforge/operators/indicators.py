"""Daily price indicators over every series at once.

Input: bars with the series key columns, ``Date`` and ``Open``, ``High``,
``Low``, ``Close``, ``Volume``, at most one bar per series and date.  The
price is always ``Open``; ``Close`` is only passed through.

Several indicators differ from their textbook namesakes; the formulas
below are the ones the feature tables are defined by:

* moving average (1): mean of the last h opens, full window only;
* price ratio (2): open divided by (1);
* trend (3): ``100 * (O - P) / P``, P the open h rows earlier;
* volatility (4): sample std of h one-row returns of the carried-forward
  open, not annualised;
* RSI (5): G = mean of the changes >= 0 in the last h rows (fewer at the
  start), L = mean size of the changes < 0; a side without changes is 0.01;
  ``100 - 100 / (1 + G / L)``.  The first bar is 50 and a flat run is 0;
* stochastic K (6): ``(O - min Low) / (max High - min Low)`` as a fraction;
* stochastic D (7): mean of three consecutive K;
* OBV (8): sum of the last h signed volumes, where a bar's volume is
  positive if the NEXT bar opens higher.  It looks one bar ahead, so it
  leaks the future into any predictive use;
* MACD (9): histogram of exponential averages with centre of mass equal to
  the horizon (see ``barforge.operators.ewm``).

A series is one listing's bars, at most one for each trading day.  Spark deals
the series out, and each is computed with NumPy in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions import schemas as S
from barforge.functions.columns import defined
from barforge.operators import ewm as E

# Attribute ids computed over row windows.
WINDOW_ATTRIBUTES = (
    S.MOVING_AVERAGE,
    S.PRICE_RATIO,
    S.TREND,
    S.VOLATILITY,
    S.RSI,
    S.STOCHASTIC_K,
    S.STOCHASTIC_D,
    S.OBV,
)
RAW_ATTRIBUTES = {S.OPEN: "Open", S.HIGH: "High", S.LOW: "Low", S.CLOSE: "Close", S.VOLUME: "Volume"}
DERIVED_ATTRIBUTES = WINDOW_ATTRIBUTES + (S.MACD,)
ALL_ATTRIBUTES = DERIVED_ATTRIBUTES + tuple(RAW_ATTRIBUTES)

# Value of an empty RSI side.
RSI_FLOOR = 0.01
# Rows averaged by stochastic D.
D_SMOOTHING = 3


def _series_indicators(attributes: set[int], horizons: list[int], keep: list[str]):
    """The function that adds the array ``features`` to the bars of one series.

    Windows are put together from disjoint windows of 1, 2, 4, ... rows, so they
    cost the same at any horizon and nothing is subtracted from a running total:
    a value leaves no trace once it has left the window.  NaN marks what is
    missing.  The helpers are closures, so that Spark ships them by value.
    """
    mean, ratio, trend, volatility, rsi, fast, slow, obv = WINDOW_ATTRIBUTES
    macd_id, macd = S.MACD, E.macd_function(horizons)
    wanted = derived_features(attributes, horizons)

    def back(x: np.ndarray, rows: int, fill=np.nan) -> np.ndarray:
        return np.concatenate([np.full(min(rows, len(x)), fill, x.dtype), x[: max(len(x) - rows, 0)]])

    def windows(first, join) -> dict:
        """For each horizon, the last rows as ``join(a, n, b, m, rows)`` puts them together.

        ``a`` covers ``n`` rows, and ``b``, taken ``rows`` back, the ``m`` before them.
        """
        size, power, found = 1, first, {}
        while size <= max(horizons):
            for h in horizons:
                if h & size:  # this block comes before the shorter ones
                    found[h] = join(found[h], h % size, power, size, h % size) if h % size else power
            power, size = join(power, size, power, size, size), 2 * size
        return found

    def totals(x: np.ndarray) -> dict[int, np.ndarray]:
        """Sums of the last rows, fewer at the start."""
        return windows(x, lambda a, _, b, __, rows: a + back(b, rows, 0))

    def moments(x: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Means and sums of squared deviations; NaN unless all values are present."""

        def join(a, n, b, m, rows):
            other, dev = back(b[0], rows), back(b[1], rows)
            return (n * a[0] + m * other) / (n + m), a[1] + dev + (a[0] - other) ** 2 * (n * m / (n + m))

        return windows((x, x * 0.0), join)

    def divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a / (b + 0.0)  # turns -0.0 into 0.0

    def finite(x: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(x), x, np.nan)

    def mean_size(x: np.ndarray, chosen: np.ndarray) -> dict[int, np.ndarray]:
        sums, counts = totals(np.where(chosen, np.abs(x), 0.0)), totals(chosen.astype("int64"))
        return {h: np.where(counts[h] > 0, sums[h] / counts[h], RSI_FLOOR) for h in horizons}

    def indicators(bars: pa.Table) -> dict[tuple[int, int], np.ndarray]:
        o = bars["Open"].to_numpy().astype("float64")
        found = {}
        if trend in attributes:
            found |= {(trend, h): divide(o - back(o, h), back(o, h)) * 100.0 for h in horizons}
        if attributes & {mean, ratio}:
            for h, (average, _) in moments(finite(o)).items():
                found |= {(mean, h): average, (ratio, h): divide(o, average)}
        if volatility in attributes:
            priced = np.maximum.accumulate(np.where(np.isnan(o), -1, np.arange(len(o))))
            carried = np.where(priced >= 0, o[priced], np.nan)
            for h, (_, dev) in moments(finite(divide(carried, back(carried, 1)) - 1.0)).items():
                found[volatility, h] = np.sqrt(dev / (h - 1)) if h > 1 else dev * np.nan
        if rsi in attributes:
            change = finite(o - back(o, 1))
            gain, loss = mean_size(change, change >= 0), mean_size(change, change < 0)
            found |= {(rsi, h): 100.0 - 100.0 / (1.0 + gain[h] / loss[h]) for h in horizons}
        if attributes & {fast, slow}:
            high, low = (bars[c].to_numpy().astype("float64") for c in ("High", "Low"))
            both = np.isfinite(low) & np.isfinite(high)
            least = windows(np.where(both, low, np.nan), lambda a, _, b, __, rows: np.minimum(a, back(b, rows)))
            most = windows(np.where(both, high, np.nan), lambda a, _, b, __, rows: np.maximum(a, back(b, rows)))
            for h in horizons:
                k = found[fast, h] = divide(o - least[h], most[h] - least[h])
                found[slow, h] = sum(back(finite(k), i) for i in range(D_SMOOTHING)) / D_SMOOTHING
        if obv in attributes:
            traded = bars["Volume"].is_valid().to_numpy()
            volume = bars["Volume"].fill_null(0).to_numpy().astype("int64")
            sign = np.where(np.append(o[1:], np.nan) > o, 1, -1)
            # Bars without a volume leave the sequence after signing.  Both halves of a volume are added exactly.
            upper, lower = (totals((half * sign)[traded]) for half in (volume >> 32, volume & 0xFFFFFFFF))
            for h in horizons:
                found[obv, h] = np.full(len(o), np.nan)
                full = upper[h] * 2.0**32 + lower[h]
                full[: h - 1] = np.nan
                found[obv, h][traded] = full
        if macd_id in attributes:
            found |= {(macd_id, h): histogram.to_numpy() for h, histogram in macd(pd.Series(o)).items()}
        return found

    def one_series(bars: pa.Table) -> pa.Table:
        bars = bars.take(np.argsort(bars["Date"].to_numpy(), kind="stable"))
        with np.errstate(all="ignore"):
            found = indicators(bars)
        values = np.column_stack([found[key] for key in wanted]).ravel()
        features = pa.ListArray.from_arrays(np.arange(len(bars) + 1, dtype="int32") * len(wanted), values)
        return pa.table([*(bars[c] for c in keep), features], [*keep, "features"])

    return one_series


def derived_features(attributes=DERIVED_ATTRIBUTES, horizons=S.PRICE_HORIZONS) -> list[tuple[int, int]]:
    """``(AttributeID, Horizon)`` of the derived indicators among ``attributes``; MACD has none for the last horizon."""
    fast = [pair[0] for pair in E.macd_pairs(horizons)]
    return [(a, h) for a in DERIVED_ATTRIBUTES if a in attributes for h in (fast if a == S.MACD else horizons)]


def indicator_frame(bars: DataFrame, keys: list[str], attributes=DERIVED_ATTRIBUTES, horizons=S.PRICE_HORIZONS) -> DataFrame:
    """Add ``features``, the values of ``derived_features(attributes, horizons)`` in that order.

    ``bars`` should already be partitioned by ``keys`` (see ``plans.price``),
    which the grouping then reuses.  A group is one series: at most one bar for
    each trading day.  NaN marks an undefined value.  One array is much faster
    to pass between Python and Spark than a column for each feature.
    """
    schema = T.StructType([*bars.schema.fields, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return bars.groupBy(*keys).applyInArrow(_series_indicators(set(attributes), list(horizons), bars.columns), schema)


def series_table(first_day: dt.date) -> tuple[Callable[[pa.Table], tuple], list[tuple[int, int]]]:
    """A function for tasks that reduce a series where its features are computed, and the features' kinds.

    It takes the bars of one series and returns the days from ``first_day`` on, the
    values as a matrix of days and features (NaN where missing) and whether
    the long table has a row for each.
    """
    raw, derived = raw_features(), derived_features()
    columns, start = list(raw), np.datetime64(first_day)
    compute = _series_indicators(set(DERIVED_ATTRIBUTES), list(S.PRICE_HORIZONS), ["Date", *columns])

    def table(bars: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = compute(bars)
        days = found["Date"].to_numpy()
        indicators = found["features"].combine_chunks().flatten().to_numpy().reshape(len(days), -1)
        values = np.column_stack([indicators, *(found[c].to_numpy().astype("float64") for c in columns)])
        present = ~np.isnan(values)
        present[:, indicators.shape[1]:] = True  # missing raw values have rows, too
        kept = days >= start
        return days[kept], values[kept], present[kept]

    return table, [*derived, *raw.values()]


def raw_features(attributes=ALL_ATTRIBUTES) -> dict[str, tuple[int, int]]:
    """Bar column -> ``(AttributeID, 0)`` for the published raw values."""
    return {column: (attribute, 0) for attribute, column in RAW_ATTRIBUTES.items() if attribute in attributes}


def to_long(wide: DataFrame, ids: list[str], values: Column, kinds: list[tuple[int, int]]) -> DataFrame:
    """One row ``ids..., AttributeID, Horizon, Value`` for each of the ``values``, an array of the features ``kinds``.

    Undefined derived values (NULL or NaN) give no row.  Missing raw values
    and infinities do.
    """
    long = wide.select(*ids, F.posexplode(values).alias("_place", "Value"))
    attributes, horizons = (F.array(*map(F.lit, part)) for part in zip(*kinds))
    long = long.select(*ids, F.get(attributes, "_place").alias("AttributeID"), F.get(horizons, "_place").alias("Horizon"), "Value")
    return long.where(F.col("AttributeID").isin(list(RAW_ATTRIBUTES)) | defined(F.col("Value")))
