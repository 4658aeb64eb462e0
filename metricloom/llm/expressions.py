"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that delimits words: space, and tab through carriage return.
SPACES = r"\x20\x09-\x0D"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is reused inside a lambda."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for use in a `select` so that filter pushdown does not re-evaluate it."""
    return F.explode(F.array(value))


def total(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, n: acc + n)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by stride doubling, as appending would take quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda n, i: n + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        strides = F.transform(steps, lambda step: F.pow(2, step).cast("int"))
        return F.aggregate(strides, values, add_shifted)

    return bind(numbers, scan)
