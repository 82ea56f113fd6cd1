"""Size checks to run before broadcasting any table that grows with the input data."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16
_BYTES_PER_ELEMENT = 8


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate each row's size in a broadcast join's hash table. Supports strings, numbers and numeric arrays."""
    string_sizes = [
        octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        array_size(name) * _BYTES_PER_ELEMENT
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    variable_sizes = [coalesce(size, lit(0)) for size in string_sizes + array_sizes]
    return reduce(
        operator.add,
        variable_sizes,
        lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns)),
    )


def fits_broadcast_limit(total_bytes: int) -> bool:
    """Check whether a table's size, summed from `estimate_row_bytes`, is within the broadcast limit."""
    return total_bytes <= MAX_BROADCAST_BYTES


def is_broadcastable(table: DataFrame) -> bool:
    """Scan a stored or checkpointed table to check whether it is small enough to broadcast."""
    return fits_broadcast_limit(
        table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join for a stored or checkpointed table if it is small enough, otherwise a sort-merge join."""
    return table.hint("broadcast" if is_broadcastable(table) else "merge")
