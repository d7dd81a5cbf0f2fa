"""Column expressions shared by several operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    from_json,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array of any length, sent to Spark as a single JSON literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def running_totals(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array in O(log n) passes, doubling the stride each pass."""

    def add_shifted(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    steps = sequence(lit(0), length(F.bin(size(numbers))) - 1)
    return aggregate(steps, numbers.cast("array<int>"), add_shifted)
