"""Additive per-key forecasts of a daily series (after Taylor and Letham, Forecasting at Scale).

Model: y(t) = trend(t) + weekly(t) + yearly(t) + holidays(t), where the trend is piecewise
linear with changepoints spread over the first 80% of the history, the seasonal terms are
Fourier series (weekly order 3, yearly order 10) and holidays are one indicator per named
calendar day. Each key is solved by ridge regression (the trend's intercept and slope are not
penalised) on its own points before ``fit_until``.

Spark does the distribution: one shuffle groups the series by key and each group, about one
row per day, is fitted with NumPy inside ``applyInPandas``. A group's size is set by the
number of days, not by the number of events, so even the busiest airport's task is small.
The calendar is a bounded lookup (a few hundred named days) handed to every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKLY_ORDER = 3
YEARLY_ORDER = 10
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

OUTPUT_SCHEMA = "key string, ds date, trend double, weekly double, yearly double, holidays double, yhat double, fitted boolean"


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2 * np.pi * days[:, None] * np.arange(1, order + 1)[None, :] / period
    return np.hstack([np.sin(x), np.cos(x)])


def _design(days: np.ndarray, t0: float, span: float, changepoints: np.ndarray, holiday_cols: list[np.ndarray]):
    t = (days - t0) / span
    trend = np.column_stack([np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in changepoints])
    weekly = _fourier(days, 7.0, WEEKLY_ORDER)
    yearly = _fourier(days, 365.25, YEARLY_ORDER)
    hol = np.column_stack(holiday_cols) if holiday_cols else np.zeros((len(days), 0))
    return trend, weekly, yearly, hol


def fit_one(
    key: str, pdf: pd.DataFrame, calendar: dict[str, set], fit_until: int, horizon: int, ridge: float,
) -> pd.DataFrame:
    """Fit one key's series and return trend, components and yhat for every day from its
    first point to ``fit_until + horizon`` (days since the epoch)."""
    days = pdf["ds"].map(lambda d: d.toordinal()).to_numpy(dtype=float) - 719163.0
    y = pdf["y"].to_numpy(dtype=float)
    train = (days < fit_until) & ~np.isnan(y)
    if train.sum() < 2:
        return pd.DataFrame(columns=["key", "ds", "trend", "weekly", "yearly", "holidays", "yhat", "fitted"])
    d_train, y_train = days[train], y[train]
    t0, t1 = d_train.min(), d_train.max()
    span = max(t1 - t0, 1.0)
    n_cp = min(CHANGEPOINTS, max(int(train.sum()) - 2, 0))
    changepoints = np.linspace(0, CHANGEPOINT_RANGE, n_cp + 2)[1:-1] if n_cp else np.array([])
    names = sorted(calendar)

    def holiday_cols(ds_days: np.ndarray) -> list[np.ndarray]:
        return [np.isin(ds_days, np.fromiter(calendar[n], dtype=float)).astype(float) for n in names]

    parts = _design(d_train, t0, span, changepoints, holiday_cols(d_train))
    x = np.hstack(parts)
    penalty = np.full(x.shape[1], ridge)
    penalty[:2] = 0.0
    scale = max(np.abs(y_train).max(), 1e-12)
    coef = np.linalg.solve(x.T @ x + np.diag(penalty) + 1e-9 * np.eye(x.shape[1]), x.T @ (y_train / scale)) * scale
    out_days = np.arange(t0, fit_until + horizon, dtype=float)
    parts_out = _design(out_days, t0, span, changepoints, holiday_cols(out_days))
    bounds = np.cumsum([0] + [p.shape[1] for p in parts_out])
    comps = [parts_out[i] @ coef[bounds[i]:bounds[i + 1]] for i in range(4)]
    return pd.DataFrame({
        "key": key,
        "ds": pd.to_datetime(out_days, unit="D").date,
        "trend": comps[0], "weekly": comps[1], "yearly": comps[2], "holidays": comps[3],
        "yhat": comps[0] + comps[1] + comps[2] + comps[3],
        "fitted": out_days < fit_until,
    })


def forecast_by_key(
    series: DataFrame, key: str, calendar_days: DataFrame, fit_until: str, horizon: int = 200, ridge: float = 1.0,
) -> DataFrame:
    """Per-key forecasts of ``series(key, ds, y)`` fitted on points before ``fit_until``.

    Returns (key, ds, trend, weekly, yearly, holidays, yhat, fitted) for every day from the
    key's first point to ``fit_until + horizon``; keys with fewer than two usable points are
    left out. ``calendar_days(holiday, day)`` supplies the holiday indicators.
    """
    cal: dict[str, set] = {}
    for r in calendar_days.select("holiday", F.unix_date("day").alias("d")).collect():
        cal.setdefault(r["holiday"], set()).add(float(r["d"]))
    until = (pd.Timestamp(fit_until).date().toordinal() - 719163)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_one(str(pdf["key"].iloc[0]), pdf, cal, until, horizon, ridge)

    rows = series.select(F.col(key).alias("key"), "ds", F.col("y").cast("double").alias("y"))
    return rows.groupBy("key").applyInPandas(fit, OUTPUT_SCHEMA).withColumnRenamed("key", key)


def attach_forecast(df: DataFrame, forecast: DataFrame, key: str, roles: dict[str, str], day: str) -> DataFrame:
    """Add ``<prefix>trend`` and ``<prefix>yhat`` per role: ``roles = {prefix: airport column}``.
    Every role reads the same (departure) series of its airport, joined on (airport, day)."""
    out = df
    for prefix, col in roles.items():
        side = forecast.select(F.col(key).alias("_k"), F.col("ds").alias("_d"),
                               F.col("trend").alias(f"{prefix}trend"), F.col("yhat").alias(f"{prefix}yhat"))
        out = out.join(side, (out[col] == side["_k"]) & (out[day] == side["_d"]), "left").drop("_k", "_d")
    return out
