"""Deterministic random number generation.

A draw is a hash of the seed, dataset, column, salt and row number (counter-based generation, see Salmon et
al., "Parallel Random Numbers: As Easy as 1, 2, 3", 2011). It is independent of partitioning, task
retries, row count and other columns.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROW_BITS = 42


@dataclass(frozen=True)
class Seed:
    """Seed value and hash mode for all random draws.

    Draws use xxHash64 by default. With `portable`, a draw is the first 13 hex digits of the MD5 of
    `seed|dataset|column|salt|row`: several times slower, but reproducible with any tool that supports MD5.
    """

    value: int = 42
    portable: bool = False

    def stream(self, dataset: Column, column: Column) -> Column:
        """Return the key of a column's random stream: the part of the hash input that is constant across rows."""
        parts = (F.lit(str(self.value)), dataset, column)
        return F.concat_ws("|", *parts) if self.portable else F.xxhash64(*parts)

    def draws(self, dataset: str, column: str, row_no: Column) -> "Draws":
        return Draws(self, self.stream(F.lit(dataset), F.lit(column)), row_no)


@dataclass(frozen=True, eq=False)
class Draws:
    """Deterministic random number generator for a given column and row."""

    seed: Seed
    stream: Column
    row_no: Column

    def below(
        self, bound: Column | int, salt: str = "v", index: Column | int | None = None
    ) -> Column:
        """Draw an integer in `[0, bound)`. Draws with a different `salt` or `index` are independent.

        The hash has at least 52 bits, so keep `bound` well below 2^52 to limit modulo bias.
        """
        if self.seed.portable:
            indexed_salt = (
                F.lit(salt)
                if index is None
                else F.concat_ws("", F.lit(salt), F.lit(index))
            )
            key = F.concat_ws("|", self.stream, indexed_salt, self.row_no)
            return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint") % bound
        # XOR all inputs into one 64-bit counter, shifting the index above the row number bits.
        counter = self.stream.bitwiseXOR(
            int.from_bytes(hashlib.sha256(salt.encode()).digest()[:8], signed=True)
        )
        if index is not None:
            counter = counter.bitwiseXOR(
                F.shiftleft(F.lit(index).cast("bigint"), _ROW_BITS)
            )
        return F.pmod(F.xxhash64(counter.bitwiseXOR(self.row_no)), bound)


DEFAULT_SEED = Seed()
