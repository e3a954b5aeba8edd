"""Column expressions for basketball statistics.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period lengths in seconds: four 12-minute quarters, then 5-minute overtimes.
QUARTER_SECONDS = 720
OVERTIME_SECONDS = 300


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_id(c) -> Column:
    """Ids are text everywhere in the warehouse."""
    return _col(c).cast("string")


def pct(made, attempted) -> Column:
    """made / attempted rounded half up to two places, as a double; null at zero attempts.

    The rounding is done in integer arithmetic, so 29/200 gives 0.15 and 1/8 gives 0.13
    exactly, whatever the binary value of the quotient.
    """
    m = _col(made).cast("bigint")
    a = _col(attempted).cast("bigint")
    return F.when(a != 0, F.floor((m * 200 + a) / (a * 2)) / F.lit(100.0))


def ratio(num, den) -> Column:
    """num / den as a double, null when den is zero or null."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def rebounds(oreb, dreb) -> Column:
    """Total rebounds; a null part gives null."""
    return (_col(oreb) + _col(dreb)).cast("int")


def player_points(fg3m, fg2m, ftm) -> Column:
    """Points from made threes, twos and free throws."""
    return (_col(fg3m) * 3 + _col(fg2m) * 2 + _col(ftm)).cast("int")


def team_points(fgm, fg3m, ftm, legacy: bool = False) -> Column:
    """Points from field goals, of which fg3m were threes, and free throws.

    ``legacy=True`` reproduces the older formula 3*fg3m + (fgm - 2*fg3m) + ftm, which
    undercounts by exactly fgm; it is kept so old star tables can be rebuilt as they were.
    """
    fgm, fg3m, ftm = _col(fgm), _col(fg3m), _col(ftm)
    if legacy:
        return (fg3m * 3 + (fgm - fg3m * 2) + ftm).cast("int")
    return (fg3m * 3 + (fgm - fg3m) * 2 + ftm).cast("int")


def full_name(first, last) -> Column:
    """First and last name joined by one space, as landed (no trimming)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def fill_template(template: str, placeholder: str, value) -> Column:
    """Replace ``placeholder`` in a URL template with a column's text."""
    head, sep, tail = template.partition(placeholder)
    if not sep:
        return F.lit(template)
    parts = [F.lit(head), as_id(value)]
    rest = tail
    while placeholder in rest:
        head, _, rest = rest.partition(placeholder)
        parts += [F.lit(head), as_id(value)]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def home_marker(matchup) -> Column:
    """True for a home line ('AAA vs. BBB'), false for an away line ('AAA @ BBB')."""
    m = _col(matchup)
    return F.when(m.contains("vs."), F.lit(True)).when(m.contains("@"), F.lit(False))


def split_score(score) -> tuple[Column, Column]:
    """Split 'away - home' into (home points, visitor points) as integers."""
    parts = F.split(_col(score), "-", 2)
    visitor = _try_int(F.trim(F.get(parts, 0)))
    home = _try_int(F.trim(F.get(parts, 1)))
    return home, visitor


def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def clock_seconds(clock) -> Column:
    """Seconds on an 'M:SS' clock; null when it does not parse."""
    parts = F.split(_col(clock), ":")
    ok = _col(clock).rlike(r"^\d+:\d{1,2}$")
    return F.when(ok, _try_int(F.get(parts, 0)) * 60 + _try_int(F.get(parts, 1)))


def period_start_seconds(period) -> Column:
    """Game seconds elapsed before a period starts."""
    p = _col(period).cast("int")
    return F.when(p <= 4, (p - 1) * QUARTER_SECONDS).otherwise(
        4 * QUARTER_SECONDS + (p - 5) * OVERTIME_SECONDS)


def period_length(period) -> Column:
    p = _col(period).cast("int")
    return F.when(p <= 4, F.lit(QUARTER_SECONDS)).otherwise(F.lit(OVERTIME_SECONDS))


def elapsed_seconds(period, clock) -> Column:
    """Game time elapsed at a countdown clock reading in a period."""
    return (period_start_seconds(period) + period_length(period) - clock_seconds(clock)).cast("int")


def duration_seconds(text) -> Column:
    """Seconds in a 'PT<m>M<s>S' duration, seconds truncated; empty or unparseable gives 0."""
    t = _col(text)
    m = F.regexp_extract(t, r"^PT(\d+)M(\d+)(\.\d+)?S$", 1)
    s = F.regexp_extract(t, r"^PT(\d+)M(\d+)(\.\d+)?S$", 2)
    return F.when(m != "", m.cast("bigint") * 60 + s.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def flag(text) -> Column:
    """'1'/'0' text flags as 0/1 small integers."""
    return _col(text).try_cast("smallint")
