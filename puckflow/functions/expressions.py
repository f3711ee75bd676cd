"""Column expressions shared by the flatteners and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Goal-type labels counted as power-play and short-handed goals (the stored
# goal_type is the feed's strength, lower-cased).
POWER_PLAY_LABELS = ("powerplay",)
SHORT_HANDED_LABELS = ("short handed",)

# \z is the very end; $ would also match before a last line break.
_MMSS = r"^[0-9]+:[0-9]{2}\z"
_DIGITS = r"^[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def arr(c: Column | str) -> Column:
    """An array column, with an absent (null) array read as empty."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.array())


def iso_date(c: Column | str) -> Column:
    """A `YYYY-MM-DD` text as a date; null when null or not such a valid date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def toi_form(c: Column | str) -> Column:
    """How a time-on-ice text is written: 'mm:ss', 'seconds', 'null' or 'other'."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(_MMSS), F.lit("mm:ss"))
        .when(c.rlike(_DIGITS), F.lit("seconds"))
        .otherwise(F.lit("other"))
    )


def toi_seconds(c: Column | str) -> Column:
    """Time on ice in seconds from 'M:SS' (any number of minute digits) or plain
    seconds; null, anything else and what does not fit an int give 0."""
    c = F.col(c) if isinstance(c, str) else c
    minutes = F.split_part(c, F.lit(":"), F.lit(1)).try_cast("bigint")
    seconds = F.split_part(c, F.lit(":"), F.lit(2)).try_cast("bigint")
    return F.coalesce(
        F.when(c.rlike(_MMSS), F.try_add(F.try_multiply(minutes, F.lit(60)), seconds).try_cast("int")).when(
            c.rlike(_DIGITS), c.try_cast("int")
        ),
        F.lit(0),
    )


def whole_number(c: Column | str) -> Column:
    """A text of decimal digits as a number; null for any other text and beyond 64 bits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def goal_key(game_id: Column | str, event_id: Column | str) -> Column:
    """The goal id `<game_id>_<eventId>`; null when either part is null."""
    g = F.col(game_id) if isinstance(game_id, str) else game_id
    e = F.col(event_id) if isinstance(event_id, str) else event_id
    return F.concat(g.cast("string"), F.lit("_"), e.cast("string"))


def goal_type(strength: Column | str) -> Column:
    """Stored goal type: the strength lower-cased, untrimmed, or '' when absent."""
    s = F.col(strength) if isinstance(strength, str) else strength
    return F.lower(F.coalesce(s, F.lit("")))


def is_label(c: Column | str, labels) -> Column:
    """True when the value equals one of the labels exactly; false for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(list(labels)), F.lit(False))


def season_of_game(game_id: Column | str) -> Column:
    """Season start year carried in the first four digits of a 12-digit game id."""
    g = F.col(game_id) if isinstance(game_id, str) else game_id
    return F.floor(g / F.lit(100_000_000)).cast("int")


def season_of_date(d: Column | str) -> Column:
    """Season start year of a game date: its year from July on, else the year before."""
    d = F.col(d) if isinstance(d, str) else d
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)
