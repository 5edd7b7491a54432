"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
MAX_IPV4 = 4294967295


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 to its unsigned value as ``bigint``; null unless the text is
    four dot-separated decimals, each 0-255."""
    octets = [F.regexp_extract(ip, _DOTTED, i).cast("bigint") for i in range(1, 5)]
    ok = ip.rlike(_DOTTED)
    for o in octets:
        ok = ok & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, value)
