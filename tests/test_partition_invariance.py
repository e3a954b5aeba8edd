"""Results do not depend on how the input is split into partitions, nor on a hot key."""

from pyspark.sql import functions as F

from courtlake.plans import shots
from courtlake.sources.feeds import read_feed
from conftest import rows_of


def test_shot_results_survive_repartitioning(spark, sf_dir):
    raw = read_feed(spark, sf_dir, "shot_chart")
    known = spark.read.parquet(f"{sf_dir}/player_index.parquet").select(
        F.col("PERSON_ID").cast("string").alias("player_id")).distinct()
    locations = shots.location_dimension(raw)

    def run(df):
        s = shots.dedup_shots(df)
        return (rows_of(shots.shooting_by_zone(shots.known_shots(s, known), locations)),
                rows_of(shots.make_streaks(s)), rows_of(shots.player_shot_share(s)))

    one = run(raw.coalesce(1))
    many = run(raw.repartition(37))
    by_player = run(raw.repartition(5, "PLAYER_ID"))
    assert one == many == by_player


def test_hot_shooter_with_a_third_of_rows(spark):
    # Made-up shots: one player takes a third of all attempts, spread over many games.
    rows = []
    for g in range(30):
        for e in range(30):
            player = 1 if e % 3 == 0 else 2 + (e % 7)
            rows.append((f"00{g:08d}", e, player, 10, (e * 7) % 250 - 120, (e * 11) % 300, e % 2, "2PT Field Goal",
                         "Mid-Range", "Center(C)", "8-16 ft.", 12))
    df = spark.createDataFrame(rows, "GAME_ID string, GAME_EVENT_ID int, PLAYER_ID bigint, TEAM_ID bigint, "
                                     "LOC_X int, LOC_Y int, SHOT_MADE_FLAG int, SHOT_TYPE string, "
                                     "SHOT_ZONE_BASIC string, SHOT_ZONE_AREA string, SHOT_ZONE_RANGE string, "
                                     "SHOT_DISTANCE int").withColumn("fetched_at", F.current_timestamp())
    doubled = df.unionByName(df)  # every response landed twice
    s = shots.dedup_shots(doubled)
    share = {(r.game_id, r.player_id): r.share for r in shots.player_shot_share(s).collect()}
    assert all(abs(share[(f"00{g:08d}", "1")] - 10 / 30) < 1e-12 for g in range(30))
    streaks = {(r.game_id, r.player_id): r for r in shots.make_streaks(s).collect()}
    hot = streaks[("0000000000", "1")]
    assert hot.attempts == 10
    assert hot.longest_make_streak == 1 and hot.longest_miss_streak == 1  # events 0, 3, 6... alternate
