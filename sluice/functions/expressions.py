"""Column expressions shared by the gate jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag value that reads as "open" when no flag is in force.
DEFAULT_FLAG = "INACTIVE"

# Separator between flag and payload in a tagged envelope.
ENVELOPE_SEP = "::"

# Text placed between a stamped payload and its clock value.
STAMP_TEXT = " | processed at "

PREDICATES = ("contains", "exact_active", "exact_inactive", "ignore_case")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_flag(flag) -> Column:
    """A missing or deleted flag reads as ``INACTIVE`` (open)."""
    return F.coalesce(_col(flag), F.lit(DEFAULT_FLAG))


def gate_open(flag, mode: str = "contains") -> Column:
    """Whether the gate is open for a record that sees ``flag``.

    Modes:
      contains        open when the flag (null read as INACTIVE) contains INACTIVE;
      exact_active    open unless the flag is exactly ACTIVE (null is open);
      exact_inactive  open only when the flag is exactly INACTIVE (null is closed);
      ignore_case     open unless the flag equals ACTIVE ignoring case (null stays null).
    """
    flag = _col(flag)
    if mode == "contains":
        return default_flag(flag).contains(DEFAULT_FLAG)
    if mode == "exact_active":
        return ~flag.eqNullSafe(F.lit("ACTIVE"))
    if mode == "exact_inactive":
        return flag.eqNullSafe(F.lit("INACTIVE"))
    if mode == "ignore_case":
        return F.lower(flag) != F.lit("active")
    raise ValueError(f"unknown gate predicate {mode!r}; expected one of {PREDICATES}")


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, truncated to whole milliseconds."""
    return F.unix_millis(_col(ts))


def stamp(value, clock) -> Column:
    """Upper-case the payload and append the clock as epoch milliseconds.

    Upper-casing is Java's full Unicode mapping (``ß`` becomes ``SS``).
    """
    return F.concat(F.upper(_col(value)), F.lit(STAMP_TEXT),
                    epoch_millis(clock).cast("string"))


def tag(flag, value) -> Column:
    """Envelope ``flag::value`` with the flag defaulted to INACTIVE."""
    return F.concat(default_flag(flag), F.lit(ENVELOPE_SEP), _col(value))


def untag(tagged) -> tuple[Column, Column]:
    """Split an envelope at its first separator into (flag, payload).

    Only the first separator splits, so payloads that contain it come back
    unchanged. A value without a separator gives a null payload.
    """
    parts = F.split(_col(tagged), ENVELOPE_SEP, 2)
    return F.get(parts, 0), F.get(parts, 1)


def has_envelope(value) -> Column:
    """Whether a value carries a flag: it has the envelope's separator."""
    return F.contains(_col(value), F.lit(ENVELOPE_SEP))


def demo_amount(n) -> Column:
    """The demo producer's payload ``{"amount":"<n>.00"}``."""
    return F.format_string('{"amount":"%d.00"}', _col(n))


def hash_lane(key, lanes: int) -> Column:
    """Lane for a key from a source without partitions.

    64-bit xxHash (seed 42) of the key's UTF-8 bytes, modulo ``lanes``, made
    non-negative. A null key hashes to the seed, so it lands on 42 mod lanes.
    """
    return F.pmod(F.xxhash64(_col(key)), F.lit(lanes)).cast("int")
