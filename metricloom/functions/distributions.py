"""Tail probabilities of Student's t and the normal distribution, in Spark SQL.

With a = df/2 and w = t^2/df, the two-sided tail is the regularised incomplete beta function
I_x(a, 1/2) at x = 1/(1 + w). Both expansions below (Abramowitz and Stegun, 26.5.4 and 26.5.9)
have only positive terms, so they are numerically stable from one degree of freedom to billions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this many degrees of freedom, t equals the standard normal to double precision.
NORMAL_DF = 1e18

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12

# Gamma(a + 1/2) / Gamma(a): Stirling's series at a + 24, followed by downward recurrence.
_GAMMA_RATIO = """aggregate(
    sequence(0, 23),
    sqrt(_a + 24) * exp(-pow(_a + 24, -1) / 8 + pow(_a + 24, -3) / 192 - pow(_a + 24, -5) / 640),
    (ratio, k) -> ratio * (_a + k) / (_a + k + 0.5D))"""

# x^a * sqrt(1 - x) / Beta(a, 1/2), the prefactor shared by both expansions.
_PREFACTOR = f"exp(-_a * log1p(_w)) * sqrt(_w / (1 + _w) / pi()) * {_GAMMA_RATIO}"

_CENTRE_SERIES = """aggregate(
    sequence(49, 0), 1D,
    (rest, k) -> 1 + rest * _w / (1 + _w) * (_a + k + 0.5D) / (k + 1.5D))"""

_TAIL_FRACTION = """aggregate(
    sequence(39, 0), 1D,
    (rest, k) -> 1 + (_a + k) * (k + 0.5D) / (_w * (_a + 2 * k) * (_a + 2 * k + 1))
        / (1 + (k + 1) * (_a + k + 0.5D) / (_w * (_a + 2 * k + 1) * (_a + 2 * k + 2)) / rest))"""

_TWO_SIDED_TAIL = f"""CASE
    WHEN _w > least(3 / _a, 0.5D) THEN {_PREFACTOR} * (1 + _w) / (_a * _w) / {_TAIL_FRACTION}
    WHEN _w IS NOT NULL THEN 1 - 2 * {_PREFACTOR} * {_CENTRE_SERIES}
END"""


def with_p_value(df: DataFrame, t_stat: Column, dof: Column) -> DataFrame:
    """Add the two-sided `p_value` for `t_stat` with `dof` degrees of freedom. Nulls propagate."""
    capped_t_squared = F.when(F.abs(t_stat) > 1e100, 1e200).otherwise(t_stat**2)
    return (
        df.withColumns({"_a": dof / 2, "_w": F.try_divide(capped_t_squared, dof)})
        .withColumn("_tail", F.expr(_TWO_SIDED_TAIL))
        .withColumn(
            "p_value",
            F.when(F.col("_tail") < MIN_P_VALUE, 0.0).otherwise(F.col("_tail")),
        )
        .drop("_a", "_w", "_tail")
    )
