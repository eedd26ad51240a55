"""Column expressions shared by the operators; all run inside the JVM."""

from cumulus.functions.dates import utc_date, days_in_month, month_start
from cumulus.functions.tiers import tier
from cumulus.functions.bits import datelist_bits, bit_count_masked
from cumulus.functions.text import parse_minutes, ipv4_to_long, md5_bucket

__all__ = [
    "utc_date",
    "days_in_month",
    "month_start",
    "tier",
    "datelist_bits",
    "bit_count_masked",
    "parse_minutes",
    "ipv4_to_long",
    "md5_bucket",
]
