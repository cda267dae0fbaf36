"""Small column helpers shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of letters, digits and every non-ASCII character; the class is what separates them.
WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

_BLOCK = 256


def constant(value: list, ddl: str) -> Column:
    """A nested Python value as one literal of the type ``ddl``."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Inclusive running totals of an array, in blocks so that long arrays stay cheap."""
    def in_blocks(values: Column) -> Column:
        count = F.greatest(F.ceil(F.size(values) / _BLOCK), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1),
                           lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))

    def summed(blocks: Column) -> Column:
        return let(F.transform(blocks, total), lambda sums: F.flatten(F.transform(
            blocks, lambda block, b: let(total(F.slice(sums, F.lit(1), b)), lambda before: F.transform(
                block, lambda _, i: before + total(F.slice(block, F.lit(1), i + 1)))))))

    return let(numbers, lambda values: let(in_blocks(values), summed))


def text_hash(text: Column) -> Column:
    """A 64-bit hash that tells texts of the same id apart; a missing text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
