"""Per-row helpers of the betting model as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def bet_key(match="match", outcome="outcome") -> Column:
    """The log key of a bet: ``match:outcome``."""
    return F.concat(_c(match), F.lit(":"), _c(outcome))


def bet_gain(amount="amount", odds="odds") -> Column:
    """Potential payout: stake times odds in double precision, rounded half up."""
    return F.floor(_c(amount).cast("double") * _c(odds) + F.lit(0.5)).cast("bigint")


def match_sides(match="match") -> tuple[Column, Column]:
    """Home and away team of a ``home-away`` match name.

    Both are null unless the name has exactly one hyphen with text on both
    sides; a team whose own name holds a hyphen therefore gives no split.
    """
    parts = F.split(_c(match), "-", -1)
    clear = (F.size(parts) == 2) & (parts.getItem(0) != "") & (parts.getItem(1) != "")
    return (F.when(clear, parts.getItem(0)), F.when(clear, parts.getItem(1)))


def backed_team(match="match", outcome="outcome") -> Column:
    """The team a bet backs: home for ``H``, away for ``A``, else null."""
    home, away = match_sides(match)
    o = _c(outcome)
    return F.when(o == "H", home).when(o == "A", away)


def score_text(home="home", away="away") -> Column:
    """A score as ``home:away``."""
    return F.concat_ws(":", _c(home).cast("string"), _c(away).cast("string"))


def score_result(home="home", away="away") -> Column:
    """Outcome a final score settles: ``H``, ``A`` or ``D``; null without a score."""
    h, a = _c(home), _c(away)
    return (F.when(h.isNull() | a.isNull(), F.lit(None).cast("string"))
            .when(h > a, "H").when(a > h, "A").otherwise("D"))


def apply_goal(score: Column, side: Column) -> Column:
    """Add a goal for ``side`` ('H' or 'A') to a ``struct<home,away>``; 0:0 by default."""
    zero = F.struct(F.lit(0).alias("home"), F.lit(0).alias("away"))
    s = F.coalesce(score, zero)
    return (F.when(side == "H", s.withField("home", s["home"] + 1))
            .when(side == "A", s.withField("away", s["away"] + 1))
            .otherwise(s))


def epoch_ms(ts) -> Column:
    """A timestamp as epoch milliseconds (truncated)."""
    return F.unix_millis(_c(ts))


def ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_c(ms))


def long_to_bytes(x) -> Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_c(x).cast("bigint")), 16, "0"))


def bytes_to_long(b) -> Column:
    """8 big-endian two's-complement bytes back to a bigint; null otherwise."""
    b = _c(b)
    return F.when(F.octet_length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("bigint"))


def utf8_text(b) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(b).cast("string"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_ms(ms) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(86_400_000)).cast("int"))
