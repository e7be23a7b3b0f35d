"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide ``value`` by ``divisor``, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for non-negative integers, rounded half up."""
    return call_function("div", 200 * count + total, 2 * total).cast("int")
