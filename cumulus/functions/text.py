"""Parsing helpers for text columns, written with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal octets, nothing else.
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

# Plain decimal numbers, parted by colons.
MINUTES_PATTERN = r"^\s*[0-9]+(\.[0-9]+)?\s*(:\s*[0-9]+(\.[0-9]+)?\s*)*\z"

# Days, hours, minutes and seconds; only seconds may have decimals.
DURATION_PATTERN = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z"


def parse_minutes(text: Column | str) -> Column:
    """Minutes played from ``MM:SS`` text as a DOUBLE.

    The part before the first ``:`` is minutes and the part after it seconds
    (``MM:SS:00`` reads as ``MM:SS``); text without ``:`` is whole minutes.
    NULL or unparsable text, such as ``12d`` or ``12:3f``, gives NULL and
    never fails the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    mins = F.split_part(col, F.lit(":"), F.lit(1)).try_cast("double")
    secs = F.split_part(col, F.lit(":"), F.lit(2)).try_cast("double")
    minutes = F.when(col.contains(":"), mins + secs / F.lit(60.0)).otherwise(mins)
    return F.when(col.rlike(MINUTES_PATTERN), minutes)


def duration_seconds(text: Column | str) -> Column:
    """Seconds of an ISO-8601 duration of days, hours, minutes and seconds, such
    as ``PT12M43.344S``; 0 for NULL and any other text."""
    col = F.col(text) if isinstance(text, str) else text
    part = lambda i: F.coalesce(F.regexp_extract(col, DURATION_PATTERN, i).try_cast("double"), F.lit(0.0))
    return part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)


def ipv4_to_long(ip: Column | str) -> Column:
    """IPv4 text to a*2^24 + b*2^16 + c*2^8 + d; NULL unless four octets 0-255."""
    col = F.col(ip) if isinstance(ip, str) else ip
    octets = [F.regexp_extract(col, IPV4_PATTERN, i).try_cast("long") for i in range(1, 5)]
    valid = col.rlike(IPV4_PATTERN)
    for o in octets:
        valid = valid & (o <= 255)
    number = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(valid, number)


def md5_bucket(salt: str, unit: Column | str) -> Column:
    """First 8 hex digits of md5(salt || unit text) as an unsigned 32-bit number."""
    col = F.col(unit) if isinstance(unit, str) else unit
    digest = F.md5(F.concat(F.lit(salt), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
