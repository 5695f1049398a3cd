"""Bitmap offsets of user ids for the visitor bitmap.

A user's offset is a polynomial hash of the decimal text of the id: starting
from 0, ``h = h * 61 + code(character)`` in wrapping 32-bit arithmetic, and
the offset keeps the low bits, ``h AND (bits - 1)``.  Only the low bits of
``h`` ever reach the offset, so the hash is folded modulo ``bits`` with exact
long arithmetic, which gives the same value for any power-of-two ``bits``
up to 2^30 (and, unlike a 32-bit multiply, never overflows under ANSI mode).

For non-negative ids the fold is written out as a sum over at most 19 digit
positions, a plain arithmetic expression that stays inside generated code.
Negative ids (a leading ``-``) fall back to a character fold over the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the polynomial hash and the default bitmap size, 2^30 bits.
HASH_SEED = 61
DEFAULT_BITS = 1 << 30

_MAX_DIGITS = 19  # a non-negative bigint has at most 19 decimal digits
_CODE_ZERO = 48  # character code of '0'


def _check_bits(bits: int) -> int:
    if bits <= 0 or bits & (bits - 1) or bits > DEFAULT_BITS:
        raise ValueError("bits must be a power of two no larger than 2^30")
    return bits


def _digit_fold(uid: Column, bits: int) -> Column:
    """Hash of the decimal text of a non-negative id, modulo ``bits``."""
    total = F.lit(0).cast("long")
    for j in range(_MAX_DIGITS):
        weight = pow(HASH_SEED, j, bits)
        place = 10**j
        digit = F.pmod(floor_div_const(uid, place), F.lit(10))
        term = (digit + F.lit(_CODE_ZERO)) * F.lit(weight)
        # digit j exists only when the id has more than j digits (0 has one)
        present = F.lit(True) if j == 0 else (uid >= F.lit(place))
        total = total + F.when(present, term).otherwise(F.lit(0))
    return F.pmod(total, F.lit(bits))


def floor_div_const(c: Column, n: int) -> Column:
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n)) if n > 1 else c


def _text_fold(uid: Column, bits: int) -> Column:
    chars = F.split(uid.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(HASH_SEED) + F.ascii(ch), F.lit(bits)),
    )


def bitmap_offset(user_id: str | Column = "user_id", bits: int = DEFAULT_BITS) -> Column:
    """Offset of a user id in a visitor bitmap of ``bits`` bits."""
    bits = _check_bits(bits)
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.when(uid >= 0, _digit_fold(uid, bits)).otherwise(_text_fold(uid, bits))
