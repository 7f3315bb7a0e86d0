"""Bank levels with weekday and month factors, fitted to history.

The model is ``volume = level[bank] * factor[weekday] * factor[month]``, fitted so that fitted and
actual volumes have the same sum for every bank, weekday and month. That is the maximum-likelihood
fit of a Poisson log-linear model. Given the 19 calendar factors, each bank's level has a closed
form, so Newton's method runs on those 19 alone. Each of its few iterations scans the banks once.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell is one of the 84 (weekday, month) pairs. _DESIGN_MATRIX one-hot encodes both for each cell.
_CALENDAR_LEVELS = [("weekday", n) for n in range(1, 8)] + [
    ("month", n) for n in range(1, 13)
]
_CELL_INDEX = "weekday(transaction_date) * 12 + month(transaction_date) - 1"
_DESIGN_MATRIX = np.hstack(
    [np.repeat(np.eye(7), 12, axis=0), np.tile(np.eye(12), (7, 1))]
)
_MAX_PASSES = 200


def fit_seasonality(bank_days: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the fitted level or ``factor`` of each bank, weekday and month with positive volume.

    Weekday and month factors are each normalized to a mean of 1. The fit converges when a step
    falls below ``tolerance``, which leaves an error of about its square.
    """
    positive_df = bank_days.filter("total_volume > 0").withColumn(
        "cell", F.expr(_CELL_INDEX)
    )
    volume = F.expr("double(sum(total_volume)) AS volume")
    per_bank = positive_df.groupBy("bank_id").agg(
        volume, F.collect_list("cell").alias("cells")
    )
    per_cell = positive_df.groupBy("cell").agg(volume, F.count("*"))
    banks, cell_rows = run_concurrently(
        positive_df.sparkSession, [partial(materialize, per_bank), per_cell.collect]
    )
    cell_totals = np.zeros((len(_DESIGN_MATRIX), 2))
    for cell, *volume_and_days in cell_rows:
        cell_totals[cell] = volume_and_days
    actual, days = cell_totals.T @ _DESIGN_MATRIX
    factors = np.ones(len(_CALENDAR_LEVELS))
    if days.any():
        mean_volumes = np.divide(actual, days, out=np.ones_like(actual), where=days > 0)
        factors = np.exp(
            _maximize_likelihood(banks, actual, np.log(mean_volumes), tolerance)
        )
        for group in (slice(0, 7), slice(7, None)):
            factors[group] /= factors[group][days[group] > 0].mean()
    return _factor_table(banks, factors, days)


def _factor_table(banks: DataFrame, factors: np.ndarray, days: np.ndarray) -> DataFrame:
    exposure = (
        f"aggregate(cells, 0D, (sum, cell) -> sum + {_cell_factors(factors)}[cell])"
    )
    levels = banks.selectExpr(
        "'bank' AS kind",
        "bank_id AS member",
        f"volume / {exposure} AS factor",
        "bigint(size(cells)) AS bank_days",
    )
    calendar_rows = [
        {"kind": kind, "member": str(number), "factor": factor, "bank_days": int(count)}
        for (kind, number), factor, count in zip(_CALENDAR_LEVELS, factors, days)
        if count
    ]
    schema = "kind string, member string, factor double, bank_days bigint"
    return levels.unionByName(
        create_literal_df(levels.sparkSession, calendar_rows, schema)
    )


def _cell_factors(factors: np.ndarray) -> str:
    products = np.outer(factors[:7], factors[7:]).ravel().tolist()
    return f"array({', '.join(f'{product!r}D' for product in products)})"


def _maximize_likelihood(
    banks: DataFrame, actual: np.ndarray, log_factors: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Newton's method on the log factors, halving any step that lowers the likelihood."""
    scale = np.divide(1, np.sqrt(actual), out=np.zeros_like(actual), where=actual > 0)
    best_log_likelihood = -np.inf
    step = np.zeros_like(log_factors)
    for _ in range(_MAX_PASSES):
        log_exposure, fitted, hessian = _sum_over_banks(banks, log_factors)
        log_likelihood = (actual @ log_factors - log_exposure) / actual.sum()
        if log_likelihood < best_log_likelihood - 1e-12:
            step /= 2
            log_factors = log_factors - step
            continue
        # Use the pseudoinverse: directions in the Hessian's null space change no fitted volume.
        eigvals, eigvecs = np.linalg.eigh(hessian * np.outer(scale, scale))
        inv_eigvals = np.divide(
            1, eigvals, out=np.zeros_like(eigvals), where=eigvals > 1e-11
        )
        step = scale * (
            eigvecs @ (inv_eigvals * (eigvecs.T @ (scale * (actual - fitted))))
        )
        step /= max(1, np.abs(step).max() / 2)
        best_log_likelihood = log_likelihood
        log_factors = log_factors + step
        if np.abs(step).max() < tolerance or np.allclose(
            fitted, actual, rtol=1e-12, atol=0
        ):
            return log_factors
    raise ArithmeticError(f"the seasonal fit did not settle in {_MAX_PASSES} passes")


def _sum_over_banks(
    banks: DataFrame, log_factors: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the log-exposure term, fitted volume per calendar level and Hessian over all banks."""
    n_levels = len(_CALENDAR_LEVELS)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_levels + n_levels**2)
        for batch in batches:
            sums += _likelihood_terms(batch, log_factors)
        yield pa.record_batch({"position": np.arange(len(sums)), "term": sums})

    terms = banks.select("volume", "cells").mapInArrow(
        sum_partition, "position long, term double"
    )
    sums = np.array(
        [total for _, total in sorted(terms.groupBy("position").sum("term").collect())]
    )
    return (
        sums[0],
        sums[1 : 1 + n_levels],
        sums[1 + n_levels :].reshape(n_levels, n_levels),
    )


def _likelihood_terms(banks: pa.RecordBatch, log_factors: np.ndarray) -> np.ndarray:
    volume = banks["volume"].to_numpy()
    cells = banks["cells"]
    flat_indices = (
        cells.value_parent_indices().to_numpy() * len(_DESIGN_MATRIX)
        + cells.flatten().to_numpy()
    )
    counts = np.bincount(
        flat_indices, minlength=len(volume) * len(_DESIGN_MATRIX)
    ).reshape(-1, len(_DESIGN_MATRIX))
    weights = counts * np.exp(_DESIGN_MATRIX @ log_factors)
    exposure = weights.sum(axis=1)
    cell_shares = weights / exposure[:, None]
    fitted_cells = volume @ cell_shares
    level_shares = cell_shares @ _DESIGN_MATRIX
    hessian = (_DESIGN_MATRIX.T * fitted_cells) @ _DESIGN_MATRIX - (
        level_shares.T * volume
    ) @ level_shares
    return np.concatenate(
        [[volume @ np.log(exposure)], fitted_cells @ _DESIGN_MATRIX, hessian.ravel()]
    )
