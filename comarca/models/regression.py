"""Linear models of the crime rate on income and housing shares.

Spark computes the summary statistics, and NumPy solves the small linear system on the driver.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from comarca.models.common import (
    PREDICTORS,
    NotConverged,
    complete_rows,
    parameter_frame,
)
from comarca.storage.scratch import materialize

TERMS = ["intercept", *PREDICTORS]
# Income is divided by this before fitting, so its coefficients are per INCOME_UNIT.
INCOME_UNIT = 10_000

_COLLINEARITY_TOLERANCE = 1e-11
_MIN_ROBUST_ROWS = 10
_ROBUST_SCHEMA = (
    "areas long, intercept double, income_coef double, chalet_coef double, rent_coef double, "
    "alarm_coef double, mean_abs_error double"
)


def fit_ols_by_year(panel: DataFrame) -> DataFrame:
    """Regress ln(1 + crime rate) per year and return each term's coefficient and standard error.

    Years with too few rows, or with constant or collinear predictors, are skipped.
    """
    variables = [*PREDICTORS, "target"]
    moments_df = (
        _build_design_matrix(panel)
        .withColumn("target", F.log1p("crime_rate"))
        .groupBy("periodo")
        .agg(
            F.count("*").alias("areas"),
            F.array(*map(F.avg, variables)).alias("means"),
            # A constant's variance is rounding noise rather than 0 once partitions are merged.
            F.array(*(F.min(name) < F.max(name) for name in variables)).alias(
                "varying"
            ),
            F.expr(_pairwise_agg_expr("covar_pop({}, {})", variables)).alias(
                "covariances"
            ),
        )
    )
    return parameter_frame(
        panel.sparkSession,
        [
            row
            for moments in moments_df.collect()
            for row in _solve_least_squares(moments)
        ],
        "periodo long, term string, coefficient double, std_error double, r_squared double, "
        "areas long",
    )


def fit_median_regression(
    panel: DataFrame, tolerance: float = 1e-3, max_iter: int = 200
) -> DataFrame:
    """Fit crime rate coefficients that minimise the mean absolute error to within `tolerance`.

    Newton's method minimises sqrt(error ** 2 + smoothing ** 2), with one scan of the data per
    iteration. The smoothing is reduced until the duality gap is within tolerance. Raises
    `NotConverged` if the fit does not converge in `max_iter` iterations.
    """
    design_df = materialize(_build_design_matrix(panel).select(*TERMS, "crime_rate"))
    num_areas = design_df.count()
    if num_areas < _MIN_ROBUST_ROWS:
        return parameter_frame(
            panel.sparkSession, [(num_areas, *[None] * 6)], _ROBUST_SCHEMA
        )

    target_scale = design_df.agg(F.avg(F.abs("crime_rate"))).first()[0] or 1.0
    fit = _evaluate_smoothed_loss(
        design_df, np.zeros(len(TERMS)), smoothing=4 * target_scale
    )
    step_size = 1.0
    for _ in range(max_iter):
        step = fit.newton_step()
        at_minimum = fit.descent @ step <= 0.1 * tolerance * fit.error
        if fit.error <= 1e-12 * target_scale or (
            at_minimum and fit.gap <= tolerance * fit.error
        ):
            break
        if at_minimum:
            fit = _evaluate_smoothed_loss(
                design_df, fit.coefficients, min(fit.smoothing, fit.error) / 5
            )
            continue
        trial = _evaluate_smoothed_loss(
            design_df, fit.coefficients + step_size * step, fit.smoothing
        )
        fit, step_size = (trial, 1.0) if trial.loss < fit.loss else (fit, step_size / 4)
    else:
        raise NotConverged("the median regression", max_iter)
    result = (num_areas, *fit.coefficients.tolist(), fit.error)
    return parameter_frame(panel.sparkSession, [result], _ROBUST_SCHEMA)


@dataclass(frozen=True)
class _SmoothedFit:
    """Smoothed L1 loss with its negative gradient (`descent`) and Hessian (`curvature`)."""

    coefficients: np.ndarray
    smoothing: float
    error: float
    loss: float
    gap: float
    descent: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        scale = np.sqrt(np.diag(self.curvature))
        scale[scale == 0] = 1
        scaled_hessian = self.curvature / np.outer(scale, scale)
        return (
            np.linalg.lstsq(scaled_hessian, self.descent / scale, rcond=1e-13)[0]
            / scale
        )


def _evaluate_smoothed_loss(
    df: DataFrame, coefficients: np.ndarray, smoothing: float
) -> _SmoothedFit:
    coef_terms = zip(coefficients.tolist(), TERMS, strict=True)
    fitted_expr = " + ".join(f"{coef!r}D * {term}" for coef, term in coef_terms)
    stats_df = (
        df.selectExpr("*", f"crime_rate - ({fitted_expr}) AS residual")
        .selectExpr("*", f"hypot(residual, {smoothing!r}D) AS loss")
        .selectExpr("*", "residual / loss AS slope")
        .selectExpr("*", f"pow({smoothing!r}D / loss, 2) / loss AS bend")
        .selectExpr(
            "avg(abs(residual))",
            "avg(loss)",
            "avg(abs(residual) - slope * residual)",
            f"array({', '.join(f'avg(slope * {term})' for term in TERMS)})",
            _pairwise_agg_expr("avg(bend * {} * {})", TERMS),
        )
    )
    mae, loss, gap, neg_gradient, hessian = stats_df.first()
    return _SmoothedFit(
        coefficients,
        smoothing,
        mae,
        loss,
        gap,
        np.array(neg_gradient),
        _to_symmetric_matrix(hessian),
    )


def _solve_least_squares(moments: Row) -> list[tuple]:
    cov = _to_symmetric_matrix(moments.covariances) * np.outer(
        moments.varying, moments.varying
    )
    means = np.array(moments.means)
    cov_xx = cov[:-1, :-1]
    cov_xy = cov[:-1, -1]
    var_y = cov[-1, -1]
    std_x = np.sqrt(np.diag(cov_xx))
    if moments.areas <= len(TERMS) or not std_x.all():
        return []
    scale = np.outer(std_x, std_x)
    if np.linalg.eigvalsh(cov_xx / scale)[0] < _COLLINEARITY_TOLERANCE:
        return []

    cov_xx_inv = np.linalg.inv(cov_xx / scale) / scale
    slopes, mean_x = cov_xx_inv @ cov_xy, means[:-1]
    residual_var = max(var_y - slopes @ cov_xy, 0.0)
    variance_factors = np.array(
        [1 + mean_x @ cov_xx_inv @ mean_x, *np.diag(cov_xx_inv)]
    )
    std_errors = np.sqrt(variance_factors * residual_var / (moments.areas - len(TERMS)))
    coefficients = [means[-1] - slopes @ mean_x, *slopes]
    r_squared = 1 - residual_var / var_y if var_y > 0 else None
    return [
        (moments.periodo, term, coefficient, std_error, r_squared, moments.areas)
        for term, coefficient, std_error in zip(
            TERMS, coefficients, std_errors, strict=True
        )
    ]


def _build_design_matrix(panel: DataFrame) -> DataFrame:
    return complete_rows(panel, "crime_rate").withColumns(
        {"intercept": F.lit(1.0), "income": F.col("income") / INCOME_UNIT}
    )


def _pairwise_agg_expr(agg_template: str, columns: list[str]) -> str:
    """Build a SQL array of aggregates per column pair: a symmetric matrix's upper triangle."""
    pairs = combinations_with_replacement(columns, 2)
    return f"array({', '.join(agg_template.format(*pair) for pair in pairs)})"


def _to_symmetric_matrix(upper_triangle: list[float]) -> np.ndarray:
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
