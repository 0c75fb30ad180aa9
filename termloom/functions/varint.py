"""Variable-length integer (varint) encoding for the compact index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, raise_error, shiftleft, shiftright, when

# Seven bytes encode 49 bits, enough for any document or word count.
_MAX_BYTES = 7


def _leb128_hex_fixed_width(value: Column, n_bytes: int) -> Column:
    groups = [shiftright(value, 7 * i).bitwiseAND(0x7F) for i in range(n_bytes)]
    packed = reduce(
        lambda high, low: shiftleft(high.bitwiseOR(0x80), 8).bitwiseOR(low), groups
    )
    return lpad(F.hex(packed), 2 * n_bytes, "0")


def leb128_hex(value: Column) -> Column:
    """Encode a bigint as minimal-length unsigned LEB128 and return it as a hex string.

    Each byte carries seven bits, low bits first; all but the last have the continuation bit set.
    """
    encoded = when(value < 1 << 7, _leb128_hex_fixed_width(value, 1))
    for n_bytes in range(2, _MAX_BYTES + 1):
        encoded = encoded.when(
            value < 1 << 7 * n_bytes, _leb128_hex_fixed_width(value, n_bytes)
        )
    return encoded.otherwise(raise_error(f"value needs more than {_MAX_BYTES} bytes"))
