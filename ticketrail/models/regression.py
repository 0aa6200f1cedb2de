"""Least-squares regression on a few numeric and low-cardinality categorical features, in one aggregation.

Spark sums the cross products of the numeric columns per combination of categories, which is sufficient for
the normal equations. No feature vector is built, so fitting and scoring both stay in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Regularises constant or collinear features, with no more weight than a single row.
RIDGE_PENALTY = 1.0


class LinearFit(NamedTuple):
    """A fitted linear model: an intercept, a slope per numeric feature and an effect per categorical level."""

    intercept: float
    slopes: dict[str, float]
    effects: dict[str, list[tuple[int, float]]]

    def term(self, name: str) -> Column:
        """Return one feature's contribution to the prediction, or zero for nulls and unseen levels."""
        if name in self.slopes:
            return _coalesce_zero(name) * self.slopes[name]
        cases = " ".join(
            f"WHEN {value} THEN {effect!r}D" for value, effect in self.effects[name]
        )
        return F.expr(f"CASE {name} {cases} ELSE 0D END") if cases else F.lit(0.0)

    def prediction(self) -> Column:
        """Return an expression for each row's predicted value."""
        return sum(map(self.term, [*self.slopes, *self.effects]), F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame,
    target: str,
    numeric_cols: Sequence[str],
    category_cols: Sequence[str],
) -> LinearFit:
    """Fit a linear model of ``target``.

    ``category_cols`` must be low-cardinality integer columns, as their combinations are collected to the driver.
    """
    filled = df.withColumns(
        {"_one": F.lit(1.0), **{name: _coalesce_zero(name) for name in numeric_cols}}
    )
    names = ["_one", *numeric_cols, target]
    products = (
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(names, 2)
    )
    group_sums = (
        filled.groupBy(*category_cols)
        .agg(F.expr(f"array({', '.join(products)})").alias("sums"))
        .collect()
    )

    levels = sorted(
        {
            (name, row[name])
            for row in group_sums
            for name in category_cols
            if row[name] is not None
        }
    )
    gram = _build_gram_matrix(group_sums, levels, len(names))
    features = [*levels, "_one", *numeric_cols]
    penalty = np.diag([0.0 if name == "_one" else RIDGE_PENALTY for name in features])
    solution = np.linalg.lstsq(gram[:-1, :-1] + penalty, gram[:-1, -1])[0]

    weights = dict(zip(features, solution.tolist()))
    effects = {name: [] for name in category_cols}
    for name, value in levels:
        effects[name].append((value, weights[name, value]))
    return LinearFit(
        weights["_one"], {name: weights[name] for name in numeric_cols}, effects
    )


def _build_gram_matrix(
    group_sums: Sequence[Row], levels: Sequence[tuple[str, int]], num_cols: int
) -> np.ndarray:
    """Build the Gram matrix of the one-hot encoded ``levels`` and the ``num_cols`` aggregated columns."""
    identity = np.eye(num_cols)
    gram = np.zeros((len(levels) + num_cols, len(levels) + num_cols))
    for row in group_sums:
        upper = np.zeros((num_cols, num_cols))
        upper[np.triu_indices(num_cols)] = row.sums
        # Within a group, each level's indicator equals either the intercept column (index 0) or zero.
        indicators = np.outer(
            [row[name] == value for name, value in levels], identity[0]
        )
        columns = np.vstack([indicators, identity])
        gram += columns @ (upper + np.triu(upper, 1).T) @ columns.T
    return gram


def _coalesce_zero(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))
