"""Fit multiplicative group and item factors by iterative proportional fitting."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    log,
    zip_with,
)

from tallylake.errors import NotConvergedError
from tallylake.operators.joins import null_safe_join, broadcast_if_small
from tallylake.scratch import cached, checkpoint, materialize

# Each item is one key and one factor, so this caps the broadcast at a few tens of megabytes.
_MAX_BROADCAST_ITEMS = 500_000
_HISTORY_DEPTH = 6
# Maximum distance in log space between an extrapolation and the unaccelerated update.
_MAX_EXTRAPOLATION_STEP = 2.0


def fit_factors(
    cells: DataFrame,
    tolerance: float = 0.004,
    max_sweeps: int = 500,
    task_cells: int = 50_000,
) -> DataFrame:
    """Add ``group_factor`` and ``item_factor`` to rows of (group, item, exposure, observed).

    Fitted values (exposure times both factors) sum to each group's observed total exactly, and to
    each item's total within ``tolerance``. Exposures and observations must be positive.

    Cells are partitioned by group once, so items should be the side with the hot keys, as items are
    only aggregated. A group with more than ``task_cells`` cells stays distributed across tasks, and
    its sums are joined back in each sweep; the factors are the same either way.

    Anderson acceleration (Walker and Ni, 2011) extrapolates from the last few sweeps, which greatly
    speeds up convergence when groups and items are only loosely connected.
    """
    cells = materialize(cells.toDF("group", "item", "exposure", "observed"))
    empty_history = array().cast("array<double>")
    items = checkpoint(
        cells.groupBy("item").agg(
            F.sum("observed").alias("weight"),
            log(F.sum("observed") / F.sum("exposure")).alias("log_factor"),
        )
    ).withColumns({"updates": empty_history, "errors": empty_history})
    item_count = items.count()
    can_broadcast = item_count <= _MAX_BROADCAST_ITEMS
    regular, skewed = _split_by_group_size(cells, task_cells)

    def attach_factors(grouped: DataFrame, items: DataFrame) -> DataFrame:
        factors = items.select("item", exp("log_factor").alias("item_factor"))
        return _with_factors(
            grouped, skewed, broadcast(factors) if can_broadcast else factors
        )

    with cached(regular.repartition("group").sortWithinPartitions("group")) as by_group:
        for sweep in range(1, max_sweeps + 1):
            items = checkpoint(_run_sweep(attach_factors(by_group, items), items))
            max_error, gram_matrix = _error_summary(items, min(sweep, _HISTORY_DEPTH))
            if not item_count or np.expm1(max_error) <= tolerance:
                return attach_factors(regular, items)
            items = _extrapolate_factors(items, gram_matrix)
    raise NotConvergedError(
        f"factors are still off by {np.expm1(max_error):.2%} after {sweep} sweeps"
    )


def _split_by_group_size(
    cells: DataFrame, task_cells: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split cells into groups that fit in one task and skewed groups (``None`` if absent)."""
    hot_keys = materialize(
        cells.groupBy("group").count().filter(col("count") > task_cells).drop("count")
    )
    if hot_keys.isEmpty():
        return cells, None
    hot_keys = broadcast_if_small(hot_keys)
    return null_safe_join(cells, hot_keys, ["group"], "anti"), materialize(
        null_safe_join(cells, hot_keys, ["group"], "semi")
    )


def _with_factors(
    regular: DataFrame, skewed: DataFrame | None, factors: DataFrame
) -> DataFrame:
    """Join the current item factors and compute group factors that match group totals exactly."""
    observed = F.sum("observed")
    expected = F.sum(col("exposure") * col("item_factor"))
    group_window = Window.partitionBy("group")
    fitted = regular.join(factors, "item").withColumn(
        "group_factor", observed.over(group_window) / expected.over(group_window)
    )
    if skewed is not None:
        skewed_joined = skewed.join(factors, "item")
        group_factors = skewed_joined.groupBy("group").agg(
            (observed / expected).alias("group_factor")
        )
        fitted = fitted.unionByName(
            null_safe_join(skewed_joined, group_factors, ["group"])
        )
    return fitted.select(*regular.columns, "group_factor", "item_factor")


def _run_sweep(fitted: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each item's unaccelerated update and residual, and prepend both to its history."""
    update = log(F.sum("observed") / F.sum(col("exposure") * col("group_factor")))
    new_entries = {
        "updates": col("update"),
        "errors": col("update") - col("log_factor"),
    }
    history = {
        name: F.slice(concat(array(value), name), 1, _HISTORY_DEPTH)
        for name, value in new_entries.items()
    }
    updates = fitted.groupBy("item").agg(update.alias("update"))
    return items.join(updates, "item").withColumns(history).drop("update")


def _error_summary(items: DataFrame, depth: int) -> tuple[float, np.ndarray]:
    """Return the current maximum absolute residual and the weighted Gram matrix of recent ones."""
    index_pairs = [(row, column) for row in range(depth) for column in range(depth)]
    inner_products = [
        f"sum(weight * errors[{row}] * errors[{column}])" for row, column in index_pairs
    ]
    max_error, gram_values = items.selectExpr(
        "max(abs(errors[0]))", f"array({', '.join(inner_products)})"
    ).first()
    return max_error, np.array(gram_values, dtype=float).reshape(depth, depth)


def _extrapolate_factors(items: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
    """Apply an Anderson step: combine recent updates with weights that minimize the residual."""
    weights = np.linalg.solve(
        gram_matrix + 1e-8 * np.diag(gram_matrix.diagonal()), np.ones(len(gram_matrix))
    )
    weights = lit((weights / weights.sum()).tolist())
    terms = zip_with("updates", weights, lambda update, weight: update * weight)
    extrapolated = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    latest = col("updates")[0]
    clamped = least(
        greatest(extrapolated, latest - _MAX_EXTRAPOLATION_STEP),
        latest + _MAX_EXTRAPOLATION_STEP,
    )
    return items.withColumn("log_factor", clamped)
