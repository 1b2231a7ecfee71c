"""Least-squares models for many groups of rows from one pass over them.

A linear model needs only the sums of products of its columns. They are summed
per group (a week, a fold, a month) where the rows lie, and a few numbers per
group reach Spark's driver. Sums of groups add up, and a model with fewer
columns uses a part of them, so models that grow by a week at a time or try
other covariates read no row again.
"""

from __future__ import annotations

from collections.abc import Hashable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.shipping import ship_by_value
from wattcast.operators.regression import smallest_solution

ship_by_value(__name__)

SUMS = ["n", "abs_error", "error", "abs_actual"]


def matrices(frame: pd.DataFrame, group: str, columns: list[str]):
    """Each value of ``group`` with the ``columns`` of its rows as a matrix; rows without a value are left out."""
    codes, values = pd.factorize(frame[group])
    order = np.argsort(codes, kind="stable")
    rows, codes = frame[columns].to_numpy(float)[order], codes[order]
    ends = np.searchsorted(codes, np.arange(-1, len(values)), "right")
    for value, start, end in zip(values, ends, ends[1:]):
        yield value, rows[start:end]


def product_sums(rows: DataFrame, group: str, columns: list[str]) -> dict[Hashable, np.ndarray]:
    """For each value of ``group`` the sums of products of every two columns.

    No column may be missing in any row. ``group`` must have few values, as
    each brings one matrix to Spark's driver.
    """
    n = len(columns)

    def partial(frames):
        totals: dict[Hashable, np.ndarray] = {}
        for frame in frames:
            for value, x in matrices(frame, group, columns):
                totals[value] = totals.get(value, 0) + x.T @ x
        if totals:
            yield pd.DataFrame({group: list(totals), "sums": [x.tobytes() for x in totals.values()]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x) for x in frame["sums"]], axis=0)
        return pd.DataFrame({group: frame[group].iloc[:1], "sums": [total.tobytes()]})

    schema = f"{group} {rows.schema[group].dataType.simpleString()}, sums binary"
    found = rows.select(group, *columns).mapInPandas(partial, schema).groupBy(group).applyInPandas(add, schema)
    return {r[group]: np.frombuffer(bytes(r["sums"])).reshape(n, n) for r in found.collect()}


def coefficients(sums: np.ndarray, columns: list[str], terms: list[str], target: str) -> np.ndarray:
    """The least-squares weights of ``terms`` for ``target``, of minimum norm if they are not unique."""
    at = [columns.index(x) for x in terms]
    return smallest_solution(sums[np.ix_(at, at)], sums[at, columns.index(target)])


def weights(found: dict[str, float], terms: list[str]) -> np.ndarray:
    """Weights in the order of ``terms``, 0 for those the model lacks."""
    return np.array([found.get(x, 0.0) for x in terms])


def error_sums(rows: DataFrame, group: str, terms: list[str], target: str, models: dict[Hashable, dict[str, np.ndarray]]) -> DataFrame:
    """``group``, ``model``, ``n_hours``, and sums of ``abs_error``, ``error`` (forecast - actual) and ``abs_actual``.

    ``models`` lists for each value of ``group`` the models that forecast its
    rows, by name, as weights of ``terms``. Rows are read once for all models.
    """
    names = {g: list(m) for g, m in models.items()}
    weights = {g: np.stack(list(m.values()), 1) for g, m in models.items() if m}

    def score(frames):
        totals: dict[Hashable, np.ndarray] = {}  # the sums of a group's models side by side
        for frame in frames:
            for value, x in matrices(frame, group, [*terms, target]):
                if value not in weights:
                    continue
                actual = x[:, -1:]
                error = x[:, :-1] @ weights[value] - actual
                n = np.ones(error.shape[1])
                sums = np.stack([len(x) * n, np.abs(error).sum(0), error.sum(0), np.abs(actual).sum() * n])
                totals[value] = totals.get(value, 0) + sums
        for value, sums in totals.items():
            yield pd.DataFrame({group: [value] * len(names[value]), "model": names[value]} | dict(zip(SUMS, sums, strict=True)))

    kind = rows.schema[group].dataType.simpleString()
    schema = f"{group} {kind}, model string, " + ", ".join(f"{x} double" for x in SUMS)
    partial = rows.select(group, *terms, target).mapInPandas(score, schema)
    return partial.groupBy(group, "model").agg(F.sum("n").cast("long").alias("n_hours"), *[F.sum(x).alias(x) for x in SUMS[1:]])
