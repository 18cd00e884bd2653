"""Column expressions shared by the readers and operators.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation (or as interpreted higher-order functions) on
the executors; none calls back into Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A token counts as a decimal integer when it is digits with an optional sign.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"

# Distances are rounded to this many decimals before any arg-min, so that
# floating-point summation order cannot reorder ties.
DISTANCE_DECIMALS = 12


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_tokens(line: Column) -> Column:
    """Comma-separated tokens of ``line``, each trimmed of white space."""
    return F.transform(F.split(line, ","), trim_ws)


def non_empty(tokens: Column) -> Column:
    """The tokens that are not empty strings."""
    return F.filter(tokens, lambda t: t != F.lit(""))


def is_decimal_integer(token: Column) -> Column:
    """True when ``token`` is a decimal integer that fits in 64 bits."""
    return token.rlike(DECIMAL_INTEGER) & token.try_cast("bigint").isNotNull()


def all_decimal(tokens: Column) -> Column:
    """True when every token of the array is a decimal integer."""
    return F.forall(tokens, is_decimal_integer)


def to_sorted_ids(tokens: Column) -> Column:
    """Distinct ids of a token array, ascending, as ``array<bigint>``."""
    return F.array_sort(F.array_distinct(F.transform(tokens, lambda t: t.cast("bigint"))))


def exact_sum(value: str | Column) -> Column:
    """Sum of 64-bit integers that fails only if the total itself overflows.

    Partial sums are wider than 64 bits, so the outcome doesn't depend on how
    the rows are partitioned.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast("decimal(28,0)")).cast("bigint")


def digest_order(seed: int, id_col: Column) -> Column:
    """Lower-case MD5 hex of the decimal seed followed by the decimal id.

    Gives a reproducible pseudo-random order that any engine with ``md5`` can
    recompute, used to pick seeds without a random generator.
    """
    return F.md5(F.concat(F.lit(str(seed)), id_col.cast("string")))


def round_distance(c: Column) -> Column:
    """Round a distance or similarity for stable tie-breaking."""
    return F.round(c, DISTANCE_DECIMALS)


def minhash_signature(items: Column, n: int = 20, a: int = 3, b: int = 13, modulus: int = 100) -> Column:
    """MinHash signature ``[min_x (a*x + b*i) mod modulus for i in 0..n-1]``.

    Evaluated per row on the item array, so signatures need no shuffle.  The
    remainder is taken non-negative.  Terms are reduced modulo ``modulus``
    before they are added, so large ids cannot overflow 64 bits.
    """
    m = F.lit(modulus).cast("bigint")
    reduced = F.transform(items, lambda x: F.pmod(F.pmod(x, m) * F.lit(a % modulus), m))
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.array_min(
            F.transform(reduced, lambda r: F.pmod(r + F.pmod(i.cast("bigint") * F.lit(b), m), m))
        ),
    )


# A Mersenne prime: universal hashing modulo it keeps products within 64 bits.
MERSENNE_31 = 2_147_483_647


def hash_family(n: int, seed: int, prime: int = MERSENNE_31) -> tuple[list[int], list[int]]:
    """``n`` coefficient pairs ``(a_i, b_i)`` with ``1 ≤ a_i < prime``, ``0 ≤ b_i < prime``.

    Drawn from a seeded generator, so the family is the same on every run.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(1, prime, size=n, dtype=np.int64).tolist()
    b = rng.integers(0, prime, size=n, dtype=np.int64).tolist()
    return a, b


def minhash_universal(items: Column, a: list[int], b: list[int], prime: int = MERSENNE_31) -> Column:
    """MinHash signature ``[min_x (a_i·(x mod p) + b_i) mod p]`` over an id array.

    Computed by an Arrow-batched NumPy kernel: for each row all hashes are
    evaluated as one ``n × |items|`` array operation.  ``a_i`` and
    ``x mod p`` are below 2^31, so products fit in 64 bits.
    """
    coeff_a = np.asarray(a, dtype=np.int64)[:, None]
    coeff_b = np.asarray(b, dtype=np.int64)[:, None]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(col: pd.Series) -> pd.Series:
        out = []
        for arr in col:
            x = np.mod(np.asarray(arr, dtype=np.int64), prime)[None, :]
            out.append(np.mod(coeff_a * x + coeff_b, prime).min(axis=1))
        return pd.Series(out)

    return signature(items)
