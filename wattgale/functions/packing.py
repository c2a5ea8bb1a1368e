"""Bit-pack small integer columns into a few BIGINT columns to reduce shuffle size.

A shuffle uses eight bytes per column, and the padding between small values compresses poorly. The low ten bits of all
values are packed contiguously. The high bits rarely change between rows, so they are packed separately to compress well.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from wattgale.functions.columns import with_columns

_BITS = {"low": 10, "high": 6}
# Makes every value positive and reserves 0 for null.
_OFFSET = 2**15


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack columns into 64-bit words for `unpack_columns`. Values must be null or between -32767 and 32767."""
    words = {}
    for part, shift in (("low", 0), ("high", _BITS["low"])):
        bits = _BITS[part]
        fields = (
            f"bigint(shiftright(coalesce({name} + {_OFFSET}, 0), {shift}) & {2**bits - 1})"
            for name in columns
        )
        for word_index, word in enumerate(batched(fields, 64 // bits)):
            words[f"{part}_{word_index}"] = " | ".join(
                f"shiftleft({field}, {bits * i})" for i, field in enumerate(word)
            )
    return with_columns(df, **words).drop(*columns)


def unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_columns`, given the same column list."""

    def get_word_column(part: str, position: int) -> str:
        return f"{part}_{position // (64 // _BITS[part])}"

    def extract_bits(part: str, position: int) -> str:
        bits = _BITS[part]
        return f"int(shiftright({get_word_column(part, position)}, {position % (64 // bits) * bits}) & {2**bits - 1})"

    expressions = {
        name: f"nullif(shiftleft({extract_bits('high', i)}, {_BITS['low']}) | {extract_bits('low', i)}, 0) - {_OFFSET}"
        for i, name in enumerate(columns)
    }
    return with_columns(df, **expressions).drop(
        *{get_word_column(part, i) for part in _BITS for i in range(len(columns))}
    )
