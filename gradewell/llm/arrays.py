"""Array column expressions that run in near-linear time in the size of the row."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
)

_BLOCK_CHARS = 1024


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute running totals of an array of non-negative numbers, or running maxima with `F.greatest`.

    Uses a Hillis-Steele scan, doubling the stride each pass. Appending to an accumulator would copy it at every step.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return bind_once(values, scan)


def with_substring_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `func` with a function that extracts `[start, end)` from `text`, using zero-based code point offsets.

    `substring` scans UTF-8 from the first byte on every call, so the text is split into blocks first.
    """

    def extract_substring(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARS).cast("int")
            for offset in (start, greatest(start, end))
        )
        block_text = concat_ws(
            "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
        )
        return substring(block_text, start % _BLOCK_CHARS + 1, end - start)

    all_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return bind_once(
        all_blocks,
        lambda blocks: func(lambda start, end: extract_substring(blocks, start, end)),
    )
