"""Play-by-play payloads: decoding, quarantine and the score timeline built from them.

A payload is one fetch of a game: a header list and rows of text values positioned by those
headers.  Two header orders are in use, so every field is read by name: the header position of
each field is found once per payload, before the rows are exploded.  A game's *usable* payload
is its newest successful fetch that has headers; it is picked through a narrow (game_id,
fetched_at) aggregate joined back, so the payloads themselves are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id, elapsed_seconds, split_score
from courtlake.operators.payloads import decode_rows, first_result_set
from courtlake.operators.relational import join_dim
from courtlake.schemas import PBP_FIELDS

OK_STATUS = 200
# The payload's own GAME_ID field is carried under this name inside the plans, because column
# names are case-insensitive and the landing column game_id would clash with it.
PAYLOAD_GAME_ID = "PAYLOAD_GAME_ID"


def _field_name(name: str) -> str:
    return PAYLOAD_GAME_ID if name == "GAME_ID" else name


def _first_set(pbp: DataFrame) -> DataFrame:
    return pbp.withColumn("_rs", F.get(F.col("resultSets"), 0))


def _explode_rows(payloads: DataFrame, keep: str) -> DataFrame:
    """One row per payload row with the fields by name; ``keep`` is 'equal' or 'long_enough'."""
    headers, rows = first_result_set()
    return decode_rows(payloads, headers, rows, PBP_FIELDS, ["game_id", "fetched_at"],
                       {"GAME_ID": PAYLOAD_GAME_ID}, min_length_only=(keep != "equal"))


def decode_payloads(pbp: DataFrame) -> DataFrame:
    """Every successful fetch decoded: one named-column row per full-length payload row."""
    good = _first_set(pbp).filter(
        (F.col("http_status") == OK_STATUS) & F.col("_rs.headers").isNotNull()
        & F.col("_rs.rowSet").isNotNull())
    rows = _explode_rows(good, "equal")
    return rows.select("game_id", "fetched_at", "row_ord",
                       *[_field_name(n) for n in PBP_FIELDS])


def quarantine(pbp: DataFrame) -> DataFrame:
    """Failed or malformed fetches and ragged rows, each with a reason."""
    p = _first_set(pbp)
    reason = (F.when(F.col("http_status") != OK_STATUS, "http_error")
              .when(F.col("resultSets").isNull() | (F.size("resultSets") == 0), "no_result_set")
              .when(F.col("_rs.headers").isNull() | F.col("_rs.rowSet").isNull(), "no_headers"))
    fetch_level = p.filter(reason.isNotNull()).select(
        "game_id", "fetched_at", reason.alias("reason"), F.lit(None).cast("int").alias("row_ord"))
    ragged = (p.filter(reason.isNull())
              .select("game_id", "fetched_at", F.size("_rs.headers").alias("_n"),
                      F.posexplode("_rs.rowSet").alias("_i", "_row"))
              .filter(F.coalesce(F.size("_row"), F.lit(-1)) != F.col("_n"))
              .select("game_id", "fetched_at", F.lit("ragged_row").alias("reason"),
                      (F.col("_i") + 1).cast("int").alias("row_ord")))
    return fetch_level.unionByName(ragged)


def _usable_filter(p: DataFrame) -> DataFrame:
    return p.filter((F.col("http_status") == OK_STATUS) & F.col("_rs.headers").isNotNull())


def usable_payloads(pbp: DataFrame) -> DataFrame:
    """Each game's newest successful fetch with headers (identical copies of it all kept)."""
    ok = _usable_filter(_first_set(pbp))
    marks = ok.groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"))
    return join_dim(ok, marks, ["game_id", "fetched_at"], "left_semi")


def usable_events(pbp: DataFrame) -> DataFrame:
    """Rows of each game's usable payload; rows shorter than the headers are skipped."""
    return _explode_rows(usable_payloads(pbp), "long_enough")


def score_timeline(events: DataFrame) -> DataFrame:
    """First event of every distinct score per game, split into home and visitor points."""
    scored = events.filter(F.col("SCORE").isNotNull())
    first = scored.groupBy("game_id", "SCORE").agg(
        F.min_by(F.struct("PERIOD", "PCTIMESTRING"), "row_ord").alias("e"))
    home, visitor = split_score("SCORE")
    return first.select(
        "game_id", F.col("e.PERIOD").try_cast("smallint").alias("current_period"),
        F.col("e.PCTIMESTRING").alias("time_left"), home.alias("htm_pts"), visitor.alias("vtm_pts"),
    ).distinct()


def lead_tracker(timeline: DataFrame, game_id: str | None = None) -> DataFrame:
    """Margin and leader at each score change on a game-time axis."""
    if game_id is not None:
        timeline = timeline.filter(F.col("game_id") == game_id)
    margin = (F.col("htm_pts") - F.col("vtm_pts")).cast("int")
    return timeline.select(
        "game_id", "current_period", "time_left", "htm_pts", "vtm_pts",
        elapsed_seconds("current_period", "time_left").alias("elapsed_seconds"),
        margin.alias("margin"),
        F.when(margin > 0, "home").when(margin < 0, "visitor").otherwise("tie").alias("leader"))


def game_order():
    """Timeline order within a game: elapsed time, then total points (unknown times last)."""
    return Window.partitionBy("game_id").orderBy(
        F.col("elapsed_seconds").asc_nulls_last(), (F.col("htm_pts") + F.col("vtm_pts")).asc_nulls_last(),
        F.col("htm_pts").asc_nulls_last())


def lead_changes(timeline: DataFrame) -> DataFrame:
    """Per game: lead changes, ties after the first points, and each side's largest lead.

    The window is per game, so its size is bounded by one game's score changes.
    """
    t = lead_tracker(timeline)
    w = game_order()
    sign = F.signum("margin").cast("int")
    prev_nonzero = F.last(F.when(sign != 0, sign), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    first_points = F.min(F.when((F.col("htm_pts") + F.col("vtm_pts")) > 0, F.col("_pos"))).over(
        Window.partitionBy("game_id"))
    marked = (t.withColumn("_pos", F.row_number().over(w))
               .withColumn("_change", (sign != 0) & (sign != prev_nonzero))
               .withColumn("_tie", (F.col("margin") == 0) & (F.col("_pos") > first_points)))
    return marked.groupBy("game_id").agg(
        F.count_if(F.coalesce("_change", F.lit(False))).cast("int").alias("lead_changes"),
        F.count_if(F.coalesce("_tie", F.lit(False))).cast("int").alias("times_tied"),
        F.greatest(F.lit(0), F.max("margin")).cast("int").alias("largest_home_lead"),
        F.greatest(F.lit(0), -F.min("margin")).cast("int").alias("largest_visitor_lead"))


def period_line_scores(events: DataFrame) -> DataFrame:
    """Points scored by each side in each period (cumulative maxima differenced)."""
    home, visitor = split_score("SCORE")
    per = events.select("game_id", F.col("PERIOD").try_cast("int").alias("period"),
                        home.alias("h"), visitor.alias("v")) \
        .filter(F.col("period").isNotNull()) \
        .groupBy("game_id", "period").agg(F.max("h").alias("h"), F.max("v").alias("v"))
    w = Window.partitionBy("game_id").orderBy("period")
    cum = per.select(
        "game_id", "period",
        F.coalesce(F.max("h").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("ch"),
        F.coalesce(F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("cv"))
    return cum.select(
        "game_id", "period",
        (F.col("ch") - F.coalesce(F.lag("ch").over(w), F.lit(0))).cast("int").alias("home_points"),
        (F.col("cv") - F.coalesce(F.lag("cv").over(w), F.lit(0))).cast("int").alias("visitor_points"))


def last_scores(events: DataFrame) -> DataFrame:
    """(game_id, pbp_home, pbp_visitor) from the last scored row of each usable payload."""
    last = events.filter(F.col("SCORE").isNotNull()).groupBy("game_id").agg(
        F.max_by("SCORE", "row_ord").alias("SCORE"))
    home, visitor = split_score("SCORE")
    return last.select("game_id", home.alias("pbp_home"), visitor.alias("pbp_visitor"))


def reconcile_final_scores(events: DataFrame, final_rows: DataFrame) -> DataFrame:
    """Last play-by-play score against the final game-log points of each side.

    A side that no row or more than one row claims has no points.
    """
    home = F.col("MATCHUP").contains("vs.")
    away = F.col("MATCHUP").contains("@")
    log = final_rows.groupBy(F.col("GAME_ID").alias("game_id")).agg(
        *[F.when(F.count_if(side) == 1, F.max(F.when(side, F.col("PTS")))).cast("int").alias(name)
          for name, side in (("log_home", home), ("log_visitor", away & ~home))])
    j = last_scores(events).join(log, "game_id", "full_outer")
    ok = (F.col("pbp_home").isNotNull() & F.col("pbp_visitor").isNotNull()
          & F.col("log_home").isNotNull() & F.col("log_visitor").isNotNull()
          & (F.col("pbp_home") == F.col("log_home")) & (F.col("pbp_visitor") == F.col("log_visitor")))
    return j.select("game_id", "pbp_home", "pbp_visitor", "log_home", "log_visitor",
                    F.coalesce(ok, F.lit(False)).alias("ok"))


def home_visiting(known_lines: DataFrame, known: DataFrame, events: DataFrame) -> DataFrame:
    """Each game's sides from the first-listed known player (smallest id as text) of each side.

    Only games whose usable payload has a score are kept.  This keeps the current-team
    shortcut even for players traded since the game.
    """
    firsts = known_lines.groupBy("game_id").agg(
        F.min(F.when(F.col("homeoraway") == "Home", F.col("player_id"))).alias("home_player"),
        F.min(F.when(F.col("homeoraway") == "Away", F.col("player_id"))).alias("away_player"))
    teams = known.select("player_id", "team_id")
    scored = events.filter(F.col("SCORE").isNotNull()).select("game_id").distinct()
    h = teams.select(F.col("player_id").alias("home_player"), F.col("team_id").alias("home_team_id"))
    v = teams.select(F.col("player_id").alias("away_player"), F.col("team_id").alias("visiting_team_id"))
    sides = join_dim(join_dim(firsts, h, "home_player", "left"), v, "away_player", "left")
    return scored.join(sides, "game_id", "left").select("game_id", "home_team_id", "visiting_team_id")


def clutch_shooting(shots: DataFrame, events: DataFrame) -> DataFrame:
    """Shooting per player in the last five minutes of the fourth period or overtime, within five.

    The score before each shot is an as-of lookup: shots and scored events of a game are
    ordered together by event number and each shot takes the last score strictly before it.
    The window is per game, bounded by one game's events.
    """
    home, visitor = split_score("SCORE")
    scores = events.filter(F.col("SCORE").isNotNull()).select(
        "game_id", F.col("EVENTNUM").try_cast("int").alias("num"), F.lit(1).alias("kind"),
        home.alias("h"), visitor.alias("v"), F.lit(None).cast("string").alias("player_id"),
        F.lit(None).cast("int").alias("period"), F.lit(None).cast("int").alias("minutes"),
        F.lit(None).cast("int").alias("made"))
    with_payload = events.select("game_id").distinct()
    s = join_dim(shots.withColumnRenamed("GAME_ID", "game_id"), with_payload, "game_id", "left_semi")
    shot_rows = s.select(
        "game_id", F.col("GAME_EVENT_ID").alias("num"), F.lit(0).alias("kind"),
        F.lit(None).cast("int").alias("h"), F.lit(None).cast("int").alias("v"), "player_id",
        F.col("PERIOD").alias("period"), F.col("MINUTES_REMAINING").alias("minutes"),
        F.col("SHOT_MADE_FLAG").alias("made"))
    w = Window.partitionBy("game_id").orderBy("num", "kind").rowsBetween(Window.unboundedPreceding, -1)
    both = scores.filter(F.col("num").isNotNull()).unionByName(shot_rows)
    asof = both.select(
        "*", F.last(F.when(F.col("kind") == 1, F.struct("h", "v")), ignorenulls=True).over(w).alias("before"))
    shots_before = asof.filter(F.col("kind") == 0).select(
        "player_id", "period", "minutes", "made",
        F.coalesce(F.col("before.h"), F.lit(0)).alias("h"), F.coalesce(F.col("before.v"), F.lit(0)).alias("v"))
    clutch = shots_before.filter((F.col("period") >= 4) & (F.col("minutes") < 5)
                                 & (F.abs(F.col("h") - F.col("v")) <= 5))
    from courtlake.functions.stats import pct
    agg = clutch.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("made") == 1).alias("made"))
    return agg.withColumn("fg_pct", pct("made", "attempts"))


# ---------------------------------------------------------------------------------------
# Result SQL, used by the tests (DuckDB dialect, landed feeds as views).

_FIELDS_SQL = ",\n         ".join(
    f"CASE WHEN list_position(h, '{n}') IS NOT NULL THEN r[list_position(h, '{n}')] END AS {_field_name(n)}"
    for n in PBP_FIELDS)

DECODE_PBP_PAYLOADS_SQL = f"""
WITH p AS (
  SELECT game_id, fetched_at, resultSets[1].headers AS h, resultSets[1].rowSet AS rs FROM pbp_payloads
  WHERE http_status = 200 AND resultSets[1].headers IS NOT NULL AND resultSets[1].rowSet IS NOT NULL),
r AS (SELECT game_id, fetched_at, h, unnest(rs) AS r, generate_subscripts(rs, 1) AS row_ord FROM p)
SELECT game_id, fetched_at, CAST(row_ord AS INTEGER) AS row_ord,
         {_FIELDS_SQL}
FROM r WHERE len(r) = len(h)
"""

QUARANTINE_BAD_PAYLOADS_SQL = """
WITH p AS (SELECT *, resultSets[1] AS rs0 FROM pbp_payloads),
f AS (
  SELECT game_id, fetched_at,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN resultSets IS NULL OR len(resultSets) = 0 THEN 'no_result_set'
              WHEN rs0.headers IS NULL OR rs0.rowSet IS NULL THEN 'no_headers' END AS reason,
         rs0.headers AS h, rs0.rowSet AS rows
  FROM p)
SELECT game_id, fetched_at, reason, CAST(NULL AS INTEGER) AS row_ord FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT game_id, fetched_at, 'ragged_row', CAST(row_ord AS INTEGER) FROM (
  SELECT game_id, fetched_at, h, unnest(rows) AS r, generate_subscripts(rows, 1) AS row_ord
  FROM f WHERE reason IS NULL)
WHERE COALESCE(len(r), -1) <> len(h)
"""

USABLE_EVENTS_CTE = f"""
up AS (
  SELECT game_id, fetched_at, resultSets[1].headers AS h, resultSets[1].rowSet AS rs FROM pbp_payloads
  WHERE http_status = 200 AND resultSets[1].headers IS NOT NULL),
latest AS (
  SELECT up.* FROM up JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM up GROUP BY game_id) m
  USING (game_id, fetched_at)),
ur AS (SELECT game_id, fetched_at, h, unnest(rs) AS r, generate_subscripts(rs, 1) AS row_ord FROM latest),
ev AS (
  SELECT game_id, row_ord,
         {_FIELDS_SQL}
  FROM ur WHERE len(r) >= len(h))
"""

TIMELINE_CTE = USABLE_EVENTS_CTE + """,
tl AS (
  SELECT DISTINCT game_id, TRY_CAST(e.PERIOD AS SMALLINT) AS current_period, e.PCTIMESTRING AS time_left,
         TRY_CAST(trim(split_part(SCORE, '-', 2)) AS INTEGER) AS htm_pts,
         TRY_CAST(trim(split_part(SCORE, '-', 1)) AS INTEGER) AS vtm_pts
  FROM (SELECT game_id, SCORE, arg_min(struct_pack(PERIOD, PCTIMESTRING), row_ord) AS e
        FROM ev WHERE SCORE IS NOT NULL GROUP BY game_id, SCORE))
"""

LOAD_SCORE_TIMELINE_SQL = "WITH " + TIMELINE_CTE.strip() + "\nSELECT * FROM tl\n"

_ELAPSED_SQL = """
CASE WHEN regexp_full_match(time_left, '\\d+:\\d{1,2}') THEN
  CAST((CASE WHEN current_period <= 4 THEN (current_period - 1) * 720 ELSE 2880 + (current_period - 5) * 300 END)
     + (CASE WHEN current_period <= 4 THEN 720 ELSE 300 END)
     - (CAST(split_part(time_left, ':', 1) AS INTEGER) * 60 + CAST(split_part(time_left, ':', 2) AS INTEGER))
   AS INTEGER) END"""

LEAD_TRACKER_SQL = "WITH " + TIMELINE_CTE.strip() + """
SELECT game_id, current_period, time_left, htm_pts, vtm_pts, """ + _ELAPSED_SQL + """ AS elapsed_seconds,
       htm_pts - vtm_pts AS margin,
       CASE WHEN htm_pts - vtm_pts > 0 THEN 'home' WHEN htm_pts - vtm_pts < 0 THEN 'visitor' ELSE 'tie' END AS leader
FROM tl
"""

LEAD_CHANGES_SQL = "WITH " + TIMELINE_CTE.strip() + """,
lt AS (SELECT *, """ + _ELAPSED_SQL + """ AS el, htm_pts - vtm_pts AS margin FROM tl),
o AS (
  SELECT *, row_number() OVER w AS pos,
         last(CASE WHEN sign(margin) <> 0 THEN sign(margin) END IGNORE NULLS)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_sign
  FROM lt
  WINDOW w AS (PARTITION BY game_id ORDER BY el ASC NULLS LAST, htm_pts + vtm_pts ASC NULLS LAST,
                                            htm_pts ASC NULLS LAST)),
f AS (SELECT *, min(CASE WHEN htm_pts + vtm_pts > 0 THEN pos END) OVER (PARTITION BY game_id) AS first_pts FROM o)
SELECT game_id,
       CAST(count(*) FILTER (WHERE sign(margin) <> 0 AND sign(margin) <> prev_sign) AS INTEGER) AS lead_changes,
       CAST(count(*) FILTER (WHERE margin = 0 AND pos > first_pts) AS INTEGER) AS times_tied,
       CAST(greatest(0, max(margin)) AS INTEGER) AS largest_home_lead,
       CAST(greatest(0, -min(margin)) AS INTEGER) AS largest_visitor_lead
FROM f GROUP BY game_id
"""

PERIOD_LINE_SCORES_SQL = "WITH " + USABLE_EVENTS_CTE.strip() + """,
per AS (
  SELECT game_id, TRY_CAST(PERIOD AS INTEGER) AS period,
         max(TRY_CAST(trim(split_part(SCORE, '-', 2)) AS INTEGER)) AS h,
         max(TRY_CAST(trim(split_part(SCORE, '-', 1)) AS INTEGER)) AS v
  FROM ev WHERE TRY_CAST(PERIOD AS INTEGER) IS NOT NULL GROUP BY ALL),
cum AS (
  SELECT game_id, period,
         COALESCE(max(h) OVER (PARTITION BY game_id ORDER BY period ROWS UNBOUNDED PRECEDING), 0) AS ch,
         COALESCE(max(v) OVER (PARTITION BY game_id ORDER BY period ROWS UNBOUNDED PRECEDING), 0) AS cv
  FROM per)
SELECT game_id, period,
       CAST(ch - COALESCE(lag(ch) OVER (PARTITION BY game_id ORDER BY period), 0) AS INTEGER) AS home_points,
       CAST(cv - COALESCE(lag(cv) OVER (PARTITION BY game_id ORDER BY period), 0) AS INTEGER) AS visitor_points
FROM cum
"""


def _reconcile_final_scores_sql() -> str:
    return "WITH " + USABLE_EVENTS_CTE.strip() + """,
all_rows AS (SELECT * FROM game_log WHERE WL IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY fetched_at DESC) = 1),
ls AS (
  SELECT game_id, TRY_CAST(trim(split_part(s, '-', 2)) AS INTEGER) AS pbp_home,
         TRY_CAST(trim(split_part(s, '-', 1)) AS INTEGER) AS pbp_visitor
  FROM (SELECT game_id, arg_max(SCORE, row_ord) AS s FROM ev WHERE SCORE IS NOT NULL GROUP BY game_id)),
lg AS (
  SELECT GAME_ID AS game_id,
         CASE WHEN count(*) FILTER (WHERE MATCHUP LIKE '%vs.%') = 1
              THEN CAST(max(CASE WHEN MATCHUP LIKE '%vs.%' THEN PTS END) AS INTEGER) END AS log_home,
         CASE WHEN count(*) FILTER (WHERE MATCHUP LIKE '%@%' AND MATCHUP NOT LIKE '%vs.%') = 1
              THEN CAST(max(CASE WHEN MATCHUP LIKE '%@%' AND MATCHUP NOT LIKE '%vs.%' THEN PTS END) AS INTEGER) END AS log_visitor
  FROM all_rows GROUP BY GAME_ID)
SELECT COALESCE(ls.game_id, lg.game_id) AS game_id, pbp_home, pbp_visitor, log_home, log_visitor,
       COALESCE(pbp_home = log_home AND pbp_visitor = log_visitor, false) AS ok
FROM ls FULL OUTER JOIN lg ON ls.game_id = lg.game_id
"""


RECONCILE_FINAL_SCORES_SQL = _reconcile_final_scores_sql()


def _home_visiting_sql() -> str:
    from courtlake.plans.boxscores import FINAL_BOX_CTE
    from courtlake.plans.dimensions import KNOWN_PLAYERS_CTE
    return ("WITH " + USABLE_EVENTS_CTE.strip() + ",\n" + KNOWN_PLAYERS_CTE.strip() + ",\n"
            + FINAL_BOX_CTE.strip() + """,
kl AS (SELECT game_id, homeoraway, CAST(p.personId AS VARCHAR) AS player_id FROM lines
       WHERE CAST(p.personId AS VARCHAR) IN (SELECT player_id FROM known)),
firsts AS (SELECT game_id, min(player_id) FILTER (WHERE homeoraway = 'Home') AS hp,
                  min(player_id) FILTER (WHERE homeoraway = 'Away') AS ap FROM kl GROUP BY game_id),
scored AS (SELECT DISTINCT game_id FROM ev WHERE SCORE IS NOT NULL)
SELECT s.game_id, kh.team_id AS home_team_id, ka.team_id AS visiting_team_id
FROM scored s LEFT JOIN firsts f ON f.game_id = s.game_id
LEFT JOIN known kh ON kh.player_id = f.hp LEFT JOIN known ka ON ka.player_id = f.ap
""")


LOAD_HOME_VISITING_SQL = _home_visiting_sql()


def _clutch_sql() -> str:
    from courtlake.plans.dimensions import KNOWN_PLAYERS_CTE
    from courtlake.plans.shots import SHOTS_CTE
    return ("WITH " + USABLE_EVENTS_CTE.strip() + ",\n" + KNOWN_PLAYERS_CTE.strip() + ",\n"
            + SHOTS_CTE.strip() + """,
sc AS (SELECT game_id, TRY_CAST(EVENTNUM AS INTEGER) AS num,
              TRY_CAST(trim(split_part(SCORE, '-', 2)) AS INTEGER) AS h,
              TRY_CAST(trim(split_part(SCORE, '-', 1)) AS INTEGER) AS v
       FROM ev WHERE SCORE IS NOT NULL AND TRY_CAST(EVENTNUM AS INTEGER) IS NOT NULL),
ks AS (SELECT * FROM zoned WHERE pid IN (SELECT player_id FROM known)
       AND GAME_ID IN (SELECT game_id FROM ev)),
j AS (SELECT ks.pid, ks.PERIOD, ks.MINUTES_REMAINING, ks.SHOT_MADE_FLAG,
             COALESCE(sc.h, 0) AS h, COALESCE(sc.v, 0) AS v
      FROM ks ASOF LEFT JOIN sc ON ks.GAME_ID = sc.game_id AND ks.GAME_EVENT_ID > sc.num)
SELECT pid AS player_id, count(*) AS attempts, count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS made,
       CASE WHEN count(*) <> 0 THEN (200 * count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) + count(*))
            // (2 * count(*)) / 100.0 END AS fg_pct
FROM j WHERE PERIOD >= 4 AND MINUTES_REMAINING < 5 AND abs(h - v) <= 5
GROUP BY pid
""")


CLUTCH_SHOOTING_SQL = _clutch_sql()
