"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def inline_rows(rows: Iterable[dict[str, object]]) -> Column:
    """Return a generator column that emits one row per dict. Values may be columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def bit_mask(value: Column) -> Column:
    """Return a long with a single bit set, at the position given by the lowest six bits of `value`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def array_to_csv(numbers: Column) -> Column:
    """Format a numeric array as a comma-separated string, such as '2,3,4'."""
    return F.array_join(numbers.cast("array<string>"), ",")


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null."""
    return F.coalesce(F.sum(count), F.lit(0)).cast("long")


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts as an exact decimal, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")


def unordered_pair_count(count: Column) -> Column:
    """Return the number of unordered pairs among `count` items."""
    return F.shiftright(count * (count - 1), 1)
