"""Implied volatility of option trades under Black-Scholes, without interest or dividends."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Greatest volatility that is looked for.
HIGHEST = 10.0
#: A price has to exceed the exercise value by this share of the spot price; below it, rounding decides the result.
LEAST_TIME_VALUE = 1e-6

_erfc = np.frompyfunc(math.erfc, 1, 1)


def _normal(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / math.sqrt(2.0)).astype(float)


def value(spot, strike, years, call, vol) -> np.ndarray:
    """Black-Scholes values; ``vol`` must be positive."""
    spread = vol * np.sqrt(years)
    d1 = np.log(spot / strike) / spread + spread / 2
    sign = np.where(call, 1.0, -1.0)
    return sign * (spot * _normal(sign * d1) - strike * _normal(sign * (d1 - spread)))


def solve(price, spot, strike, years, call) -> np.ndarray:
    """The volatility in (0, HIGHEST] at which each option is worth its price; NaN if none.

    A value rises with volatility, so every root stays bracketed: Newton steps are taken
    where they land inside the bracket, halving steps elsewhere."""
    price, spot, strike, years = (np.asarray(a, dtype=float) for a in (price, spot, strike, years))
    call, out = np.asarray(call, dtype=bool), np.full(len(price), np.nan)
    with np.errstate(all="ignore"):
        ok = (spot > 0) & (strike > 0) & (years > 0)
        exercise = np.maximum(np.where(call, spot - strike, strike - spot), 0.0)
        at = np.flatnonzero(ok & (price - exercise >= spot * LEAST_TIME_VALUE))
        at = at[price[at] <= value(spot[at], strike[at], years[at], call[at], HIGHEST)]
        low, high = np.zeros(len(at)), np.full(len(at), HIGHEST)
        vol = np.clip(np.sqrt(2 * np.abs(np.log(spot[at] / strike[at])) / years[at]), 0.05, 5.0)  # where values bend
        for _ in range(100):
            s, k, t = spot[at], strike[at], years[at]
            off = value(s, k, t, call[at], vol) - price[at]
            low, high = np.where(off <= 0, vol, low), np.where(off >= 0, vol, high)
            d1 = np.log(s / k) / (vol * np.sqrt(t)) + vol * np.sqrt(t) / 2
            step = vol - off / (s * np.sqrt(t) * np.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi))
            new = np.where((step >= low) & (step <= high), step, (low + high) / 2)
            done = np.abs(new - vol) <= 1e-14 * vol
            out[at] = new
            at, low, high, vol = (a[~done] for a in (at, low, high, new))
            if not len(at):
                break
    return out


def implied_volatility(price: Column, spot: Column, strike: Column, years: Column, call: Column) -> Column:
    """``solve`` over columns; null where an input is null or no volatility fits."""
    def batch(p: pd.Series, s: pd.Series, k: pd.Series, t: pd.Series, c: pd.Series) -> pd.Series:
        found = solve(p, s, k, t, c.fillna(False).astype(bool))
        return pd.Series(found).astype(object).where(~np.isnan(found) & c.notna().to_numpy(), None)

    return F.pandas_udf(batch, "double")(*[c.cast("double") for c in (price, spot, strike, years)], call)
