"""Peer-address column added to replayed readings.

About one row in five pings one of four fixed addresses, the rest a uniform
random IPv4 address.  A single md5 of the seed and the row's identity feeds
all draws: 13 hex digits decide fixed-or-random, one digit picks the fixed
address (16 values, 4 each) and four hex pairs give uniform octets 0-255.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four fixed peer addresses pinged with probability 0.2, chosen uniformly.
FIXED_PEERS: list[str] = ["192.168.1.100", "192.168.1.1", "192.168.1.2", "10.0.0.5"]
FIXED_SHARE = 0.2


def peer_address(seed: int, *identity: Column | str) -> Column:
    """Dotted IPv4 text drawn reproducibly from ``seed`` and the identity columns."""
    parts = [F.lit(str(seed))] + [
        (F.col(c) if isinstance(c, str) else c).cast("string") for c in identity
    ] + [F.lit("peer")]
    h = F.md5(F.concat_ws(":", *parts))
    u = F.conv(F.substring(h, 1, 13), 16, 10).cast("bigint") / F.lit(float(2 ** 52))
    pick = (F.conv(F.substring(h, 14, 1), 16, 10).cast("int") % 4) + 1
    fixed = F.element_at(F.array(*[F.lit(a) for a in FIXED_PEERS]), pick)
    octets = [F.conv(F.substring(h, 15 + 2 * k, 2), 16, 10) for k in range(4)]
    random_ip = F.concat_ws(".", *octets)
    return F.when(u < F.lit(FIXED_SHARE), fixed).otherwise(random_ip)


def peer_address_sql(seed: int, *identity: str) -> str:
    """The same draw as DuckDB SQL text, for oracle queries."""
    h = f"md5(concat_ws(':', {seed}, {', '.join(identity)}, 'peer'))"
    u = f"(('0x' || substr({h}, 1, 13))::BIGINT / 4503599627370496.0)"
    pick = f"((('0x' || substr({h}, 14, 1))::INT % 4) + 1)"
    fixed = "[" + ", ".join(f"'{a}'" for a in FIXED_PEERS) + f"][{pick}]"
    octs = " || '.' || ".join(
        f"(('0x' || substr({h}, {15 + 2 * k}, 2))::INT)::VARCHAR" for k in range(4)
    )
    return f"(CASE WHEN {u} < {FIXED_SHARE} THEN {fixed} ELSE {octs} END)"
