"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only behaviour value that counts as a page view; the match is exact.
PAGE_VIEW = "pv"
CART, FAVOURITE, PURCHASE = "cart", "fav", "buy"

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Sliding hot-items window: one hour long, a new window every five minutes.
SLIDING_SIZE_SECONDS = 3600
SLIDING_SLIDE_SECONDS = 300

# Bloom-style visitor bitmap: one hash, multiplier 61, 2^29 bits.
OFFSET_SEED = 61
OFFSET_BITS = 29

# Longest decimal text of a signed 64-bit integer: a sign and 19 digits.
_MAX_LONG_TEXT = 20


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_view(behavior: str | Column = "behavior", value: str = PAGE_VIEW) -> Column:
    """True only where the behaviour equals ``value`` exactly.

    Case, spaces and look-alike characters matter; null is not a view
    (the comparison yields null, which a filter drops).
    """
    return _col(behavior) == F.lit(value)


def event_time(ts: str | Column = "ts") -> Column:
    """Epoch seconds as a timestamp instant."""
    return F.timestamp_seconds(_col(ts))


def tumbling_end_ms(ts: str | Column = "ts", size_seconds: int = HOUR_SECONDS) -> Column:
    """Exclusive end, in epoch milliseconds, of the epoch-aligned window holding ``ts``.

    ``pmod`` keeps the floor correct for times before the epoch as well.
    """
    t = _col(ts)
    return (t - F.pmod(t, F.lit(size_seconds)) + F.lit(size_seconds)) * F.lit(1000)


def hour_end_ms(ts: str | Column = "ts") -> Column:
    """Exclusive end of the clock hour holding ``ts``, in epoch milliseconds."""
    return tumbling_end_ms(ts, HOUR_SECONDS)


def pane_index(ts: str | Column = "ts", slide_seconds: int = SLIDING_SLIDE_SECONDS) -> Column:
    """Index of the slide-long pane holding ``ts``: floor(ts / slide), in exact integer arithmetic."""
    t = _col(ts)
    return F.call_function("div", t - F.pmod(t, F.lit(slide_seconds)), F.lit(slide_seconds))


def panes_per_window(size_seconds: int, slide_seconds: int) -> int:
    if size_seconds <= 0 or slide_seconds <= 0 or size_seconds % slide_seconds:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_seconds // slide_seconds


def sliding_ends_from_pane(
    pane: str | Column,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
) -> Column:
    """Array of the ends (epoch ms) of every sliding window that covers a pane.

    A pane p lies in the windows ending at (p + k) * slide for k = 1 .. size/slide.
    """
    k = panes_per_window(size_seconds, slide_seconds)
    p = _col(pane)
    step = F.lit(slide_seconds * 1000)
    first = (p + F.lit(1)) * step
    return F.sequence(first, first + F.lit((k - 1) * slide_seconds * 1000), step)


def day_of(ts: str | Column = "ts") -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    t = _col(ts)
    return F.date_from_unix_date(F.floor(t / F.lit(DAY_SECONDS)).cast("int"))


def visitor_offset(
    user_id: str | Column = "user_id",
    bits: int = OFFSET_BITS,
    seed: int = OFFSET_SEED,
) -> Column:
    """Bit offset of a visitor in the one-hash bitmap.

    The user id is written in decimal (with ``-`` when negative). Starting at
    0, each character multiplies the hash by ``seed`` and adds its character
    code, with 64-bit wraparound; the low ``bits`` bits are kept.

    A character k places from the right end is multiplied by seed^k, so the
    hash is the sum of each digit times its power, plus what the character
    codes add: 48 a digit and 45 for the sign. That part depends on the text's
    length and sign alone and comes from a table. Digits that are not there
    are 0. Since 2^bits divides 2^64, sums modulo 2^bits equal wrapping at 64
    bits and keeping the low bits.
    """
    if not 1 <= bits <= 56:
        raise ValueError("bits must be between 1 and 56")
    modulus = 1 << bits
    u = _col(user_id)
    weights = [pow(seed, j, modulus) for j in range(_MAX_LONG_TEXT)]
    digits = _MAX_LONG_TEXT - 1
    total = None
    for j in range(digits):
        term = F.abs(F.call_function("div", u, F.lit(10**j)) % F.lit(10)) * F.lit(weights[j])
        total = term if total is None else total + term
    codes = [48 * sum(weights[:n]) % modulus for n in range(1, digits + 1)]
    signed = [0, *((code + 45 * weights[n]) % modulus for n, code in enumerate(codes, 1))]
    length = F.length(u.cast("string"))

    def of_length(values: list[int]) -> Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), length - 1)

    return (total + F.when(u < F.lit(0), of_length(signed)).otherwise(of_length(codes))).bitwiseAND(F.lit(modulus - 1))


def salt(cols: list[str | Column], buckets: int = 10) -> Column:
    """Deterministic salt in 0 .. buckets-1 from a hash of the given columns.

    Reruns over the same rows give the same salt, so retried tasks agree.
    """
    return F.pmod(F.xxhash64(*[_col(c) for c in cols]), F.lit(buckets)).cast("int")


def utc_text_ms(ms: str | Column) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-dd HH:mm:ss.S``.

    Computed from the number itself, so the session time zone has no effect.
    """
    m = _col(ms)
    secs = F.floor(m / F.lit(1000))
    day = F.floor(secs / F.lit(DAY_SECONDS)).cast("int")
    sod = F.pmod(secs, F.lit(DAY_SECONDS))
    hh = F.floor(sod / F.lit(3600))
    mi = F.floor(F.pmod(sod, F.lit(3600)) / F.lit(60))
    ss = F.pmod(sod, F.lit(60))
    tenth = F.floor(F.pmod(m, F.lit(1000)) / F.lit(100))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        F.lit(" "),
        two(hh),
        F.lit(":"),
        two(mi),
        F.lit(":"),
        two(ss),
        F.lit("."),
        tenth.cast("string"),
    )
