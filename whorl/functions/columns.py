"""Reusable column expressions.

Each function returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The control and space characters \x00-\x20 that every text field is stripped of.
CONTROL_CHARS = "".join(chr(c) for c in range(0x00, 0x21))

# Number of values of an unsigned 32-bit hash: samples keep h < fraction * HASH_RANGE.
HASH_RANGE = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove characters \\x00-\\x20 from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def normalise_station(c: Column | str) -> Column:
    """Station code stripped of control characters and upper-cased."""
    return F.upper(strip_control(c))


def hash32(c: Column | str) -> Column:
    """First eight hex digits of the MD5 of the UTF-8 text, as an unsigned bigint."""
    return F.conv(F.substring(F.md5(F.encode(_col(c), "UTF-8")), 1, 8), 16, 10).cast("bigint")


def sample_key(seed: int, name: str, key: Column | str) -> Column:
    """``hash32(seed + ':' + name + ':' + key)`` with the key in decimal."""
    return hash32(F.concat(F.lit(f"{seed}:{name}:"), _col(key).cast("string")))


def in_sample(seed: int, name: str, key: Column | str, fraction: float) -> Column:
    """Repeatable Bernoulli sample: keep a row when its hash falls below the fraction.

    The hash depends only on the seed, the sample's name and the key, so the same
    arguments select the same rows whatever the partitioning or the run.
    """
    return sample_key(seed, name, key) < F.lit(fraction * HASH_RANGE)


def int_be_decode(c: Column | str) -> Column:
    """Four bytes read as a two's-complement big-endian int; null unless 4 bytes."""
    v = _col(c)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(HASH_RANGE)).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


def int_be_encode(c: Column | str) -> Column:
    """A signed 32-bit int as 4 two's-complement big-endian bytes (499 -> 000001F3)."""
    v = _col(c).cast("bigint")
    unsigned = F.when(v < 0, v + F.lit(HASH_RANGE)).otherwise(v)
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8 when they are valid UTF-8, else null."""
    return F.try_validate_utf8(_col(c).cast("string"))


def is_utf8(c: Column | str) -> Column:
    """Whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(_col(c).cast("string"))


def report_line(probe: Column | str, gallery: Column | str, score: Column | str) -> Column:
    """``'<probe> -> <gallery>: <score>'``; a null id prints as 'null'."""
    return F.concat(
        F.coalesce(_col(probe).cast("string"), F.lit("null")), F.lit(" -> "),
        F.coalesce(_col(gallery).cast("string"), F.lit("null")), F.lit(": "),
        F.coalesce(_col(score).cast("string"), F.lit("null")),
    )
