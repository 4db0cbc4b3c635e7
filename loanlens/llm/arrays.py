"""Array expressions whose time grows with an array's length and not with its square.

Spark copies the state of ``aggregate`` at every step and the whole array at every ``slice`` in a lambda function, so
neither serves for arrays that a long text can make.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary logarithm of how many values, and how many blocks of values, are combined beforehand.
BLOCK_BITS = 6


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` repeats it or loops over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def part(array: Column, first: Column, count: Column) -> Column:
    """At most ``count`` elements from position ``first`` on."""
    count = F.least(count, F.size(array) - first)
    places = F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.get(array, first + i))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it, for a ``combine`` to which zero is neutral, such as a sum.

    Blocks of values are combined first, and then blocks of blocks. So no value looks back at more than two blocks
    and the blocks of blocks, and the expression is short, whatever the length of the array.
    """
    low = (1 << BLOCK_BITS) - 1

    def total(v: Column, first: Column, count: Column) -> Column:
        return F.aggregate(part(v, first, count), F.lit(0), lambda a, b: combine(a, b))

    def blocks(v: Column) -> Column:
        last = F.shiftright(F.greatest(F.size(v) - 1, F.lit(0)), BLOCK_BITS)
        return F.transform(F.sequence(F.lit(0), last), lambda n: total(v, F.shiftleft(n, BLOCK_BITS), F.lit(1 << BLOCK_BITS)))

    def looking_back(levels: Column) -> Column:
        def combined(x: Column, i: Column) -> Column:
            block = F.shiftright(i, BLOCK_BITS)
            far = total(levels["blocks_of_blocks"], F.lit(0), F.shiftright(block, BLOCK_BITS))
            near = total(levels["blocks"], block - block.bitwiseAND(low), block.bitwiseAND(low))
            return combine(combine(far, near), total(levels["values"], i - i.bitwiseAND(low), i.bitwiseAND(low) + 1))

        return F.transform(levels["values"], combined)

    def with_blocks(v: Column) -> Column:
        return bound(blocks(v), lambda b: bound(F.struct(v.alias("values"), b.alias("blocks"), blocks(b).alias("blocks_of_blocks")), looking_back))

    return bound(values, with_blocks)
