"""Row-by-row pandas versions of the price indicators, used as test oracles.

They follow the feature definitions directly with pandas rolling windows
over one series, without any of the library's rewrites (running sums,
doubling extrema), so agreement checks those rewrites.
"""

import numpy as np
import pandas as pd

HORIZONS = (2, 5, 20, 60, 250, 1000)


def _finite(s: pd.Series) -> pd.Series:
    return s.where(np.isfinite(s))


def series_features(bars: pd.DataFrame, horizons=HORIZONS) -> dict:
    """``{(attribute, horizon): Series indexed like bars}`` for one date-ordered series."""
    o = bars["Open"].astype("float64")
    low = bars["Low"].astype("float64")
    high = bars["High"].astype("float64")
    vol = bars["Volume"].astype("float64")
    out = {}
    f = o.ffill()
    prev = f.shift(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ret = f / prev - 1
    d = o - o.shift(1)
    nxt = o.shift(-1)
    signed = pd.Series(np.where(nxt > o, vol, -vol), index=o.index)
    signed = signed[vol.notna()]
    lh_ok = np.isfinite(low) & np.isfinite(high)
    for h in horizons:
        ma = _finite(o).rolling(h).mean()
        out[(1, h)] = ma
        with np.errstate(divide="ignore", invalid="ignore"):
            out[(2, h)] = o / ma
            p = o.shift(h)
            out[(3, h)] = (o - p) / p * 100
        out[(4, h)] = _finite(ret).rolling(h).std()
        g = d.where(d >= 0).rolling(h, min_periods=1).mean().fillna(0.01)
        los = (-d.where(d < 0)).rolling(h, min_periods=1).mean().fillna(0.01)
        out[(5, h)] = 100 - 100 / (1 + g / los)
        lo = low.where(lh_ok).rolling(h).min()
        hi = high.where(lh_ok).rolling(h).max()
        with np.errstate(divide="ignore", invalid="ignore"):
            k = (o - lo) / (hi - lo)
        out[(6, h)] = k
        out[(7, h)] = _finite(k).rolling(3).mean()
        out[(8, h)] = signed.rolling(h).sum().reindex(o.index)
    ewm = {c: o.ewm(com=c, adjust=False).mean() for c in horizons}
    for fast, slow in zip(horizons[:-1], horizons[1:]):
        line = ewm[fast] - ewm[slow]
        out[(9, fast)] = line - line.ewm(com=9, adjust=False).mean()
    return out


def long_rows(bars: pd.DataFrame, symbol_id: int, horizons=HORIZONS) -> pd.DataFrame:
    """Long feature rows of one series, undefined values dropped, infinities kept."""
    feats = series_features(bars, horizons)
    frames = []
    for (a, h), s in feats.items():
        s = s.replace([np.nan], np.nan)
        keep = s.notna()
        frames.append(pd.DataFrame({"Date": bars["Date"][keep], "SymbolID": symbol_id, "AttributeID": a, "Horizon": h, "Value": s[keep]}))
    for a, c in ((10, "Open"), (11, "High"), (12, "Low"), (13, "Close"), (20, "Volume")):
        frames.append(pd.DataFrame({"Date": bars["Date"], "SymbolID": symbol_id, "AttributeID": a, "Horizon": 0, "Value": bars[c].astype("float64")}))
    return pd.concat(frames, ignore_index=True)
