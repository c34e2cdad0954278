"""Network address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = "^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$"


def ipv4_number(host: Column) -> Column:
    """Unsigned 32-bit number of a dotted IPv4 address, else null.

    Four decimal numbers 0-255 give a*2^24 + b*2^16 + c*2^8 + d as a bigint.
    Host names and malformed addresses give null.
    """
    parts = [F.regexp_extract(host, _DOTTED_QUAD, i).try_cast("bigint") for i in range(1, 5)]
    valid = host.rlike(_DOTTED_QUAD)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, number)
