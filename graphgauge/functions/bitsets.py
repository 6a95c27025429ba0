"""Fixed-width bitsets represented as structs of 64-bit words.

Unlike arrays or binary values, primitive words work with whole-stage codegen and hash aggregation.
The methods take column names and return SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

WORD_BITS = 64


@dataclass(frozen=True)
class BitSets:
    n_words: int = 1

    @classmethod
    def holding(cls, n_bits: int) -> BitSets:
        return cls(max(1, math.ceil(n_bits / WORD_BITS)))

    @classmethod
    def like(cls, df: DataFrame, column: str) -> BitSets:
        return cls(len(df.schema[column].dataType))

    @property
    def capacity(self) -> int:
        return self.n_words * WORD_BITS

    def _struct(self, word_expr: Callable[[int], str]) -> str:
        return f"struct({', '.join(f'{word_expr(i)} AS w{i}' for i in range(self.n_words))})"

    def single(self, position: str) -> str:
        """Build a bitset with only ``position`` set, which must be less than ``capacity``."""
        bit = f"shiftleft(1L, int(({position}) % {WORD_BITS}))"
        return self._struct(
            lambda i: f"if(({position}) div {WORD_BITS} = {i}, {bit}, 0L)"
        )

    def position(self, bits: str) -> str:
        """Return the position of the only set bit; the inverse of ``single``."""
        exprs = (
            f"{i * WORD_BITS} + log2(abs(double({bits}.w{i})))"
            for i in range(self.n_words)
        )
        return f"int(round(coalesce({', '.join(exprs)})))"

    def contains(self, bits: str, position: str) -> str:
        """Check whether the bit at ``position`` (modulo ``capacity``) is set."""
        words = ", ".join(f"{bits}.w{i}" for i in range(self.n_words))
        word = f"array({words})[int(({position}) % {self.capacity} div {WORD_BITS})]"
        return f"getbit({word}, int(({position}) % {WORD_BITS})) = 1"

    def size(self, bits: str, *masks: str) -> str:
        """Count the set bits in ``bits``, after intersecting it with any ``masks``."""
        words = (
            " & ".join(f"{name}.w{i}" for name in (bits, *masks))
            for i in range(self.n_words)
        )
        return f"({' + '.join(f'bit_count({word})' for word in words)})"

    def first_at_agg(self, bits: str, step: str, value: int) -> str:
        """Aggregate to the set of bits whose minimum ``step`` across rows equals ``value``."""
        return self._struct(
            lambda i: f"bit_or(if({step} = {value}, {bits}.w{i}, 0L))"
            f" & ~bit_or(if({step} < {value}, {bits}.w{i}, 0L))"
        )

    def union_agg(self, bits: str, barred: str | None = None) -> str:
        """Aggregate to the union of bitsets, excluding bits set in rows where ``barred`` holds."""
        if barred is None:
            return self._struct(lambda i: f"bit_or({bits}.w{i})")
        return self._struct(
            lambda i: f"bit_or({bits}.w{i}) & ~bit_or(if({barred}, {bits}.w{i}, 0L))"
        )
