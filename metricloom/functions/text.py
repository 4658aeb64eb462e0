"""Text formatting for report messages. Number formats are locale-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.ratios import divide_half_even, integer_divide

NO_DATA = "no data"


def fill_no_data(text: Column) -> Column:
    return F.coalesce(text, F.lit(NO_DATA))


def format_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Format a non-negative ratio to `digits` decimals, rounding half to even; null if undefined."""
    scale = F.lit(10**digits)
    scaled = divide_half_even(numerator * scale, denominator)
    decimals = F.lpad((scaled % scale).cast("string"), digits, "0")
    return F.concat(integer_divide(scaled, scale).cast("string"), F.lit("."), decimals)


def format_percent(numerator: Column, denominator: Column, digits: int) -> Column:
    """Format a non-negative ratio as a percentage, such as `20.50%`; null if undefined."""
    return F.concat(format_ratio(100 * numerator, denominator, digits), F.lit("%"))


def format_percent_change(change: Column, baseline: Column) -> Column:
    """Format `change` as a signed percentage of `baseline`, such as `+4.0%`."""
    sign = F.when(change < 0, "-").otherwise("+")
    return fill_no_data(F.concat(sign, format_percent(F.abs(change), baseline, 1)))


def format_metric_value(value: Column) -> Column:
    """Format a metric value with two decimals, or none if it is an integer."""
    value = value.cast("double")
    return (
        F.when(value.isNull(), NO_DATA)
        .when(value == F.rint(value), F.format_string("%.0f", value))
        .otherwise(F.format_string("%.2f", F.bround(value, 2)))
    )


def concat_sorted_lines(line: Column, *order_by: Column | str) -> Column:
    """Aggregate a small group of rows into a newline-delimited string, sorted by `order_by`."""
    entries = F.sort_array(F.collect_list(F.struct(*order_by, line.alias("line"))))
    return F.array_join(entries["line"], "\n")
