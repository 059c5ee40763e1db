"""Integer sets encoded as 64-bit bitmap words, so a month of date keys fits in one or two rows.

Words are combined with ``bit_or``, which Spark runs as a hash aggregate with map-side combining.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    transform,
)

from barlake.schemas import BIGINT

_WORD_BITS = 64


def word_index(value: Column) -> Column:
    """Return the index of the bitmap word that contains an integer."""
    return shiftright(value, _WORD_BITS.bit_length() - 1)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only this integer's bit set."""
    return call_function("shiftleft", lit(1).cast(BIGINT), pmod(value, lit(_WORD_BITS)))


def members(word_idx: Column, bitmap: Column) -> Column:
    """Decode the bitmap word at ``word_idx`` into an ascending array of integers."""
    positions = F.filter(
        lit(list(range(_WORD_BITS))), lambda pos: getbit(bitmap, pos) == 1
    )
    return transform(positions, lambda pos: word_idx * _WORD_BITS + pos)
