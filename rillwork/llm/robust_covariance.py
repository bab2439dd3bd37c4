"""Minimum covariance determinant estimates for many populations at once, in SQL.

The estimate is the mean and covariance of that share of a population which lies closest together,
so outliers cannot pull it their way. It is found by concentration steps: keep the points nearest
to the present estimate and estimate again (Rousseeuw and Van Driessen, Technometrics, 1999).
"""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.staging import stored, stores_result
from rillwork.plans.joins import lookup_join

# Coordinates are rounded to multiples of 1 / _GRID. Their sums are then exact in any order, and
# a median has few distinct values to count.
_GRID = 1024
RESOLUTION = 1 / _GRID

# Points are summed up in thin shells around the centre, so no population is ever sorted.
_SHELLS_PER_DOUBLING = 16


@stores_result
def fit_robust_covariance(
    points: DataFrame,
    min_deviations: Sequence[float],
    support: float = 0.5,
    tolerance: float = 0.05,
    max_steps: int = 30,
) -> DataFrame:
    """Return the `centre`, `covariance`, `precision` and `log_det` of `x` in each `population`.

    `support` is the share of points that an estimate rests on. The squares of `min_deviations`
    are added to the covariance's diagonal, which keeps it invertible when most points agree in a
    coordinate. Steps start both from the classical estimate and from the medians, until no log
    determinant falls by more than `tolerance`; the smaller determinant wins. Each step is one
    pre-aggregated pass over all points.
    """
    size = len(min_deviations)
    points = stored(points.select("population", _snap_to_grid(size).alias("x")))
    models = stored(_initial_models(points, min_deviations))
    for _ in range(max_steps):
        models = stored(
            _run_concentration_step(points, models, min_deviations, support)
        )
        if models.where(F.col("last_log_det") - F.col("log_det") > tolerance).isEmpty():
            break
    model = F.struct("centre", "covariance", "precision", "log_det")
    best = F.min_by(model, F.struct("log_det", "start"))
    return (
        models.groupBy("population")
        .agg(best.alias("best"))
        .select("population", "best.*")
    )


def reweight(
    points: DataFrame, models: DataFrame, size: int, limit: float
) -> DataFrame:
    """Estimate `centre` and `covariance` again from all points within `limit` of their model.

    This recovers the spread of a coordinate in which the closest points all agree. Only such a
    coordinate gets a floor, the finest `error` of the population's average point, since the other
    points may agree in it too.
    """
    near = with_distance(lookup_join(points, models, ["population"]), size)
    # A filter would be pushed below the projection, and invert once for each term of the distance.
    weight = (F.col("distance") <= limit).cast("int")
    moments = _moment_exprs(size) | {
        "finest": f"round(array_min(error) * {_GRID}) / {_GRID}"
    }
    means = (
        near.select(
            "population", "error", _snap_to_grid(size).alias("x"), weight.alias("w")
        )
        .groupBy("population")
        .agg(*(F.expr(f"sum(w * {x}) / sum(w) AS {m}") for m, x in moments.items()))
    )

    def cell(i: int, j: int) -> str:
        if i != j:
            return _covariance_sql(i, j)
        floor = f"if(covariance[{i}][{i}] < {2 * RESOLUTION**2}D, finest * finest, 0D)"
        return f"greatest({_covariance_sql(i, i)}, {floor}) + {RESOLUTION**2}D"

    centre = _array_sql(f"m{i}" for i in range(size))
    return lookup_join(means, models, ["population"]).selectExpr(
        "population", f"{centre} AS centre", f"{_matrix_sql(cell, size)} AS covariance"
    )


def with_distance(rows: DataFrame, size: int) -> DataFrame:
    """Add the Mahalanobis `distance` of `x` under `centre` and `covariance`.

    `error` holds the standard errors with which the row's own coordinates were measured. Their
    squares are added to the variances, so a roughly measured point has to lie further out.
    """

    def cell(i: int, j: int) -> str:
        return f"covariance[{i}][{j}]" + (
            f" + error[{i}] * error[{i}]" if i == j else ""
        )

    return (
        rows.withColumn(
            "precision", F.expr(_inverse_sql(_matrix_sql(cell, size), size))["m"]
        )
        .withColumn("distance", F.sqrt(squared_distance(size)))
        .drop("precision")
    )


def squared_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance of `x` under `centre` and `precision`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}] * (x[{i}] - centre[{i}])"
        f" * (x[{j}] - centre[{j}])"
        for i, j in _lower_triangle_indices(size)
    )
    return F.expr(f"abs({' + '.join(terms)})")


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the squared distance within which that share of a normal population lies."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_short = _chi_square_cdf(middle, degrees) < probability
        low, high = (middle, high) if is_short else (low, middle)
    return high


def _chi_square_cdf(bound: float, degrees: int) -> float:
    half = bound / 2
    powers = (degrees / 2 + k for k in range(int(bound) + 60))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _initial_models(points: DataFrame, min_deviations: Sequence[float]) -> DataFrame:
    """Start 1 is a ball around the medians, in quartile ranges. Start 0 finds all equally near."""
    size = len(min_deviations)
    quartiles = _array_sql(
        f"percentile(x[{i}], array(0.25, 0.5, 0.75))" for i in range(size)
    )

    def cell(i: int, j: int) -> str:
        scale = f"greatest(q[{i}][2] - q[{i}][0], {min_deviations[i]}D)"
        return f"start / pow({scale}, 2)" if i == j else "0D"

    precision = _matrix_sql(cell, size)
    return (
        points.groupBy("population")
        .agg(F.expr(quartiles).alias("q"))
        .selectExpr("*", "transform(q, own -> own[1]) AS centre")
        .selectExpr("*", "explode(array(0, 1)) AS start")
        .selectExpr("*", f"{precision} AS precision", "double('inf') AS log_det")
        .drop("q")
    )


def _run_concentration_step(
    points: DataFrame,
    models: DataFrame,
    min_deviations: Sequence[float],
    support: float,
) -> DataFrame:
    size = len(min_deviations)
    moments = _moment_exprs(size)
    fit = ["population", "start", "last_log_det"]
    shell = F.floor(F.log2(squared_distance(size) + 2.0**-10) * _SHELLS_PER_DOUBLING)
    shells = (
        lookup_join(points, models, ["population"])
        .withColumn("last_log_det", F.col("log_det"))
        .groupBy(*fit, shell.alias("shell"))
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({x}) AS {m}") for m, x in moments.items()),
        )
    )

    # The shell in which the support ends counts in part.
    outward = Window.partitionBy(*fit).orderBy("shell")
    wanted = support * F.sum("n").over(Window.partitionBy(*fit))
    part = 1 + (wanted - F.sum("n").over(outward)) / F.col("n")
    means = (
        shells.withColumn("part", F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0)))
        .groupBy(*fit)
        .agg(*(F.expr(f"sum(part * {m}) / sum(part * n) AS {m}") for m in moments))
    )

    # The inner points of a normal population vary less than all of it, by this factor.
    widening = support / _chi_square_cdf(chi_square_quantile(support, size), size + 2)
    covariance = _matrix_sql(
        lambda i, j: f"{widening}D * {_covariance_sql(i, j)} + {(i == j) * min_deviations[i] ** 2}D",
        size,
    )
    centre = _array_sql(f"m{i}" for i in range(size))
    fitted = means.selectExpr(
        *fit, f"{centre} AS centre", f"{covariance} AS covariance"
    )
    swept = fitted.selectExpr("*", f"{_inverse_sql('covariance', size)} AS swept")
    return swept.selectExpr(*fitted.columns, "swept.m AS precision", "swept.log_det")


def _snap_to_grid(size: int) -> Column:
    return F.expr(_array_sql(f"round(x[{i}] * {_GRID}) / {_GRID}" for i in range(size)))


def _moment_exprs(size: int) -> dict[str, str]:
    firsts = {f"m{i}": f"x[{i}]" for i in range(size)}
    return firsts | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _lower_triangle_indices(size)
    }


def _covariance_sql(i: int, j: int) -> str:
    return f"(m{max(i, j)}_{min(i, j)} - m{i} * m{j})"


def _inverse_sql(matrix: str, size: int) -> str:
    """Gauss-Jordan elimination in place. A positive definite matrix needs no pivoting."""
    return f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('m', {matrix}, 'log_det', 0D),
            (s, k) -> named_struct(
                'm', transform(s.m, (line, i) -> transform(line, (cell, j) -> CASE
                    WHEN i = k AND j = k THEN 1 / cell
                    WHEN i = k THEN cell / s.m[k][k]
                    WHEN j = k THEN -cell / s.m[k][k]
                    ELSE cell - line[k] * s.m[k][j] / s.m[k][k] END)),
                'log_det', s.log_det + ln(s.m[k][k])))"""


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _matrix_sql(cell: Callable[[int, int], str], size: int) -> str:
    return _array_sql(_array_sql(cell(i, j) for j in range(size)) for i in range(size))


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
