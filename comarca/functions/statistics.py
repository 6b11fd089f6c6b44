"""Correlations that return null when undefined, instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A residual variance fraction below this threshold is treated as rounding error.
_VARIANCE_EPSILON = 1e-12


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def partial_correlation(xy: Column, xz: Column, yz: Column) -> Column:
    """Compute the correlation of x and y controlling for z, from the pairwise correlations."""
    x_residual_var = 1 - xz * xz
    y_residual_var = 1 - yz * yz
    return F.when(
        F.least(x_residual_var, y_residual_var) > _VARIANCE_EPSILON,
        (xy - xz * yz) / F.sqrt(x_residual_var * y_residual_var),
    )
