"""Who was on court, and what happened to the score meanwhile.

Changes of a team's players are folded in event order within one game, so a fold never spans
more than a game's substitutions.  Each score change then looks up the last state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id, split_score
from courtlake.operators.relational import keep_known, latest_per_key

PERIOD_START, SUBSTITUTION = 12, 8
UNIT_SIZE = 5


def on_court(lineup_changes: DataFrame) -> DataFrame:
    """game_id, team_id, num, side and players after each change of a team's players.

    Of several fetches of a change the newest counts.  A period start sets the players; a
    substitution takes players off, then puts players on, and nobody is on twice.
    """
    newest = latest_per_key(lineup_changes, ["GAME_ID", "TEAM_ID", "EVENTNUM"], [F.col("fetched_at").desc()])
    change = F.struct(F.col("EVENTNUM").alias("num"), F.col("EVENTMSGTYPE").alias("kind"), F.col("SIDE").alias("side"),
                      F.col("PLAYERS_IN").alias("on"), F.col("PLAYERS_OUT").alias("off"))
    nobody = F.array().cast("array<bigint>")
    states = F.array().cast("array<struct<num:int,side:string,players:array<bigint>>>")

    def apply(held, change):
        players = F.when(change["kind"] == PERIOD_START, F.array_distinct(change["on"])).when(
            change["kind"] == SUBSTITUTION, F.array_union(F.array_except(held["players"], change["off"]), change["on"])).otherwise(held["players"])
        state = F.struct(change["num"].alias("num"), change["side"].alias("side"), players.alias("players"))
        return F.struct(players.alias("players"), F.concat(held["states"], F.array(state)).alias("states"))

    folded = F.aggregate(F.array_sort(F.collect_list(change)), F.struct(nobody.alias("players"), states.alias("states")), apply)
    return (newest.groupBy(F.col("GAME_ID").alias("game_id"), as_id("TEAM_ID").alias("team_id"))
            .agg(folded["states"].alias("states")).select("game_id", "team_id", F.inline("states")))


def score_gains(events: DataFrame) -> DataFrame:
    """game_id, num, home and visitor points gained at each change of the score, in feed order."""
    order = Window.partitionBy("game_id").orderBy("row_ord")
    home, visitor = split_score("SCORE")
    scores = events.where(F.col("SCORE").isNotNull()).select(
        "game_id", "row_ord", F.col("EVENTNUM").try_cast("int").alias("num"), home.alias("home"), visitor.alias("visitor"))
    gains = scores.select("game_id", "num", *[(F.col(side) - F.coalesce(F.lag(side).over(order), F.lit(0))).alias(side)
                                              for side in ("home", "visitor")])
    return gains.where("home != 0 or visitor != 0")


def lineup_plus_minus(lineup_changes: DataFrame, events: DataFrame) -> DataFrame:
    """Points for and against each unit of five players, over all games in which the score changed with them on court.

    A change of the score belongs to the players after all changes with a smaller event number.  It counts for
    no unit of a team that seems to have more or fewer than five players then.
    """
    states = on_court(lineup_changes)
    teams = states.select("game_id", "team_id").distinct()
    gains = score_gains(events).join(teams, "game_id").select(
        "game_id", "team_id", "num", F.lit(0).alias("is_change"), "home", "visitor", F.lit(None).alias("state"))
    changes = states.select("game_id", "team_id", "num", F.lit(1).alias("is_change"), F.lit(None).alias("home"),
                            F.lit(None).alias("visitor"), F.struct("side", "players").alias("state"))
    before = Window.partitionBy("game_id", "team_id").orderBy("num", "is_change").rowsBetween(Window.unboundedPreceding, -1)
    scored = (gains.union(changes).withColumn("state", F.last("state", ignorenulls=True).over(before))
              .where((F.col("is_change") == 0) & (F.size("state.players") == UNIT_SIZE)))
    at_home = F.col("state.side") == "Home"
    per_game = (scored.groupBy("game_id", "team_id", F.array_join(F.array_sort("state.players").cast("array<string>"), "-").alias("unit"))
                .agg(F.sum(F.when(at_home, F.col("home")).otherwise(F.col("visitor"))).alias("points_for"),
                     F.sum(F.when(at_home, F.col("visitor")).otherwise(F.col("home"))).alias("points_against")))
    return (per_game.groupBy("team_id", "unit")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("points_for").alias("points_for"), F.sum("points_against").alias("points_against"))
            .withColumn("plus_minus", F.col("points_for") - F.col("points_against")))


def with_without_player(results: DataFrame, listed: DataFrame, known: DataFrame) -> DataFrame:
    """Each team's games, wins and mean margin with a listed player and without.

    ``listed`` has the player lines of final boxscores.  A traded player has a row for each team;
    games that don't list the player count for neither side.
    """
    margins = results.select("game_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("margin")),
        F.struct(F.col("visiting_team_id").alias("team_id"), (-F.col("margin")).alias("margin")))))
    there = (keep_known(listed, known.select("player_id"), "player_id")
             .groupBy("game_id", "player_id", as_id("side_team_id").alias("team_id"))
             .agg(F.max(F.coalesce(F.col("p.played") == "1", F.lit(False))).alias("there")))
    measures = []
    for name, present in (("with", F.col("there")), ("without", ~F.col("there"))):
        measures += [F.count_if(present).alias(f"games_{name}"), F.count_if(present & (F.col("margin") > 0)).alias(f"wins_{name}"),
                     F.avg(F.when(present, F.col("margin"))).alias(f"margin_{name}")]
    return there.join(margins, ["game_id", "team_id"]).groupBy("player_id", "team_id").agg(*measures)


def _with_without_sql() -> str:
    from courtlake.plans.boxscores import FINAL_BOX_CTE
    from courtlake.plans.dimensions import KNOWN_PLAYERS_CTE
    from courtlake.plans.games import GAME_RESULTS_SQL
    return ("WITH " + KNOWN_PLAYERS_CTE.strip() + ",\n" + FINAL_BOX_CTE.strip() + ",\nresults AS (" + GAME_RESULTS_SQL + """),
sides AS (SELECT game_id, home_team_id AS team_id, margin FROM results
          UNION ALL SELECT game_id, visiting_team_id, -margin FROM results),
docs AS (SELECT DISTINCT game_id, CAST(homeTeam.teamId AS VARCHAR) AS h, CAST(awayTeam.teamId AS VARCHAR) AS a FROM final_docs),
listed AS (SELECT DISTINCT l.game_id, CAST(l.p.personId AS VARCHAR) AS player_id,
                  CASE WHEN l.homeoraway = 'Home' THEN d.h ELSE d.a END AS team_id, COALESCE(l.p.played = '1', false) AS there
           FROM lines l JOIN docs d USING (game_id))
SELECT player_id, team_id, count(*) FILTER (WHERE there) AS games_with,
       count(*) FILTER (WHERE there AND margin > 0) AS wins_with, avg(margin) FILTER (WHERE there) AS margin_with,
       count(*) FILTER (WHERE NOT there) AS games_without, count(*) FILTER (WHERE NOT there AND margin > 0) AS wins_without,
       avg(margin) FILTER (WHERE NOT there) AS margin_without
FROM listed JOIN sides USING (game_id, team_id) WHERE player_id IN (SELECT player_id FROM known)
GROUP BY player_id, team_id
""")


WITH_WITHOUT_PLAYER_SQL = _with_without_sql()
