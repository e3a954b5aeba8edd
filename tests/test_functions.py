"""Column expressions on hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from courtlake.functions import stats
from courtlake.plans import games, shots


def one(spark, expr, ddl, row):
    return spark.createDataFrame([row], ddl).select(expr.alias("x")).first().x


def test_pct_rounds_half_up_on_the_exact_ratio(spark):
    df = spark.createDataFrame([(1, 8), (29, 200), (2, 3), (0, 0), (None, 4)], "m int, a int")
    got = [r.x for r in df.select(stats.pct("m", "a").alias("x")).collect()]
    assert got == [0.13, 0.15, 0.67, None, None]


def test_points_formulas(spark):
    assert one(spark, stats.player_points("fg3m", "fg2m", "ftm"), "fg3m int, fg2m int, ftm int", (3, 5, 4)) == 23
    ddl = "fgm int, fg3m int, ftm int"
    assert one(spark, stats.team_points("fgm", "fg3m", "ftm"), ddl, (40, 12, 15)) == 107
    assert one(spark, stats.team_points("fgm", "fg3m", "ftm", legacy=True), ddl, (40, 12, 15)) == 67


def test_split_score_is_away_then_home(spark):
    df = spark.createDataFrame([("3 - 2",), ("0 - 12",), ("TIE",), (None,)], "s string")
    home, visitor = stats.split_score("s")
    got = [(r.h, r.v) for r in df.select(home.alias("h"), visitor.alias("v")).collect()]
    assert got == [(2, 3), (12, 0), (None, None), (None, None)]


def test_elapsed_seconds_and_overtime(spark):
    df = spark.createDataFrame([(1, "12:00"), (1, "7:42"), (4, "0:00"), (5, "4:30"), (6, "0:00"), (2, "bad")],
                               "p int, c string")
    got = [r.x for r in df.select(stats.elapsed_seconds("p", "c").alias("x")).collect()]
    assert got == [0, 258, 2880, 2910, 3480, None]


def test_duration_seconds(spark):
    df = spark.createDataFrame([("PT34M12.00S",), ("PT05M07S",), ("",), (None,), ("34:12",)], "d string")
    got = [r.x for r in df.select(stats.duration_seconds("d").alias("x")).collect()]
    assert got == [2052, 307, 0, 0, 0]


def test_fill_template_and_full_name(spark):
    ddl = "id bigint, first string, last string"
    assert one(spark, stats.fill_template("https://x/{player_id}.png", "{player_id}", F.col("id")), ddl,
               (7, "A", "B")) == "https://x/7.png"
    assert one(spark, stats.full_name("first", "last"), ddl, (7, "Jr. O'Neal ", "Ñúñez")) == "Jr. O'Neal  Ñúñez"


def test_court_regions(spark):
    df = spark.createDataFrame([(0, 0), (0, 100), (150, 100), (230, 0), (0, 300), (0, 500), (-230, 90)],
                               "x int, y int")
    got = [r.r for r in df.select(shots.court_region("x", "y").alias("r")).collect()]
    assert got == ["restricted", "paint", "mid_range", "corner_three", "arc_three", "backcourt", "corner_three"]


def test_density_cells_floor_toward_minus_infinity(spark):
    df = spark.createDataFrame([("g", "p", -5, 0, 1), ("g", "p", 5, -11, 0)],
                               "GAME_ID string, player_id string, LOC_X int, LOC_Y int, SHOT_MADE_FLAG int")
    got = sorted((r.cell_x, r.cell_y) for r in shots.shot_density(df, 10).collect())
    assert got == [(-1, 0), (0, -2)]


def test_game_sides_from_matchups(spark):
    # Made-up game-log lines: one normal game listed in either order, one with '@' on both lines.
    rows = [("0000000001", 1, "AAA vs. BBB"), ("0000000001", 2, "BBB @ AAA"),
            ("0000000002", 2, "BBB @ AAA"), ("0000000002", 1, "AAA vs. BBB"),
            ("0000000003", 1, "AAA @ BBB"), ("0000000003", 2, "BBB @ AAA")]
    df = spark.createDataFrame(rows, "GAME_ID string, TEAM_ID bigint, MATCHUP string") \
        .withColumn("game_date", F.lit(dt.date(2025, 1, 1)))
    got = {r.GAME_ID: (r.home_team_id, r.visiting_team_id) for r in games.game_sides(df).collect()}
    assert got["0000000001"] == ("1", "2")
    assert got["0000000002"] == ("1", "2")
    assert got["0000000003"][0] is None


def test_decode_rows_reads_both_envelopes_by_name(spark):
    from courtlake.operators.payloads import decode_rows, first_result_set, flat_envelope
    # Made-up payloads: the same two rows under two header orders, one ragged row.
    flat = spark.createDataFrame(
        [("a", ["X", "Y"], [["1", "2"], ["3", "4"], ["5"]]), ("b", ["Y", "X"], [["2", "1"]])],
        "k string, headers array<string>, data array<array<string>>")
    h, r = flat_envelope()
    got = sorted(tuple(x) for x in decode_rows(flat, h, r, ["X", "Y", "Z"], ["k"]).collect())
    assert got == [("a", 1, "1", "2", None), ("a", 2, "3", "4", None), ("b", 1, "1", "2", None)]
    nested = flat.select("k", F.array(F.struct(F.col("headers"), F.col("data").alias("rowSet"))).alias("resultSets"))
    h2, r2 = first_result_set()
    assert sorted(tuple(x) for x in decode_rows(nested, h2, r2, ["X", "Y", "Z"], ["k"]).collect()) == got


def test_pct_equals_exact_rational_half_up_on_generated_pairs(spark):
    from fractions import Fraction

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=300))
    def check(pairs):
        pairs = [(min(m, a), a) for m, a in pairs]
        df = spark.createDataFrame(pairs, "m int, a int")
        got = [r.x for r in df.select(stats.pct("m", "a").alias("x")).collect()]
        for (m, a), x in zip(pairs, got):
            if a == 0:
                assert x is None
            else:
                exact = Fraction(m, a) * 100 + Fraction(1, 2)
                assert x == (exact.numerator // exact.denominator) / 100.0

    check()
