"""Binary search over sorted array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, transform, when


def bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of the given `length`, using binary search."""
    strides = lit([2**power for power in reversed(range(length.bit_length()))])

    def search(target: Column) -> Column:
        def step(low: Column, stride: Column) -> Column:
            return when(
                get(sorted_array, low + stride - 1) <= target, low + stride
            ).otherwise(low)

        return aggregate(strides, lit(0), step)

    # Bind the value to a lambda argument so it is evaluated once rather than at every step.
    return transform(array(value), search)[0]
