from pyspark.sql import functions as F

from courtlake import jobs
from courtlake.plans import playbyplay, shots
from conftest import assert_matches_sql, rows_of


def land_in_batches(spark, sf_dir, name, dest, batches=3):
    """Land one feed as several batches in fetched_at order, to be read as a stream."""
    df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    secs = F.unix_timestamp("fetched_at").cast("double")
    cuts = df.select(secs.alias("s")).approxQuantile("s", [i / batches for i in range(1, batches)], 0.0)
    edges = [float("-inf"), *cuts, float("inf")]
    for i in range(batches):
        df.filter((secs > edges[i]) & (secs <= edges[i + 1])) \
          .write.parquet(f"{dest}/{name}.parquet/batch-{i:03d}")
    return dest


def test_stream_shot_events_equals_batch_load(spark, sf_dir, tmp_path):
    landing = land_in_batches(spark, sf_dir, "shot_chart", str(tmp_path / "landing"))
    out = jobs.stream_shot_events(spark, sf_dir, landing_dir=landing, warehouse_dir=str(tmp_path / "wh"))
    assert_matches_sql(out, sf_dir, shots.LOAD_SHOT_EVENTS_SQL)


def test_stream_restart_resumes_without_duplicates(spark, sf_dir, tmp_path):
    landing = str(tmp_path / "landing")
    df = spark.read.parquet(f"{sf_dir}/shot_chart.parquet")
    df.filter("PERIOD <= 2").write.parquet(f"{landing}/shot_chart.parquet/batch-000")
    wh, ck = str(tmp_path / "wh"), str(tmp_path / "ck")
    first = jobs.stream_shot_events(spark, sf_dir, landing, wh, ck).count()
    df.filter("PERIOD > 2").write.parquet(f"{landing}/shot_chart.parquet/batch-001")
    again = jobs.stream_shot_events(spark, sf_dir, landing, wh, ck)
    assert again.count() > first
    assert_matches_sql(again, sf_dir, shots.LOAD_SHOT_EVENTS_SQL)


def test_stream_score_timeline_equals_batch(spark, sf_dir, tmp_path):
    landing = land_in_batches(spark, sf_dir, "pbp_payloads", str(tmp_path / "landing"))
    out = jobs.stream_score_timeline(spark, sf_dir, landing_dir=landing, warehouse_dir=str(tmp_path / "wh"))
    assert_matches_sql(out, sf_dir, playbyplay.LOAD_SCORE_TIMELINE_SQL)


def test_stream_boxscores_equals_batch(spark, sf_dir, tmp_path):
    landing = land_in_batches(spark, sf_dir, "boxscore_docs", str(tmp_path / "landing"))
    out = jobs.stream_boxscores(spark, sf_dir, landing_dir=landing, warehouse_dir=str(tmp_path / "wh"))
    batch = jobs.load_boxscores(spark, sf_dir).select(
        "game_id", "player_id", "homeoraway", "pts", "reb", F.col("assists").alias("ast"))
    assert rows_of(out) == rows_of(batch)


def _payload_rows(fetch_hour, scores):
    import datetime as dt
    from courtlake import schemas
    names = list(schemas.PBP_FIELDS)
    rows = []
    for i, score in enumerate(scores, start=1):
        r = {"GAME_ID": "0000000009", "EVENTNUM": str(i), "PERIOD": "1", "PCTIMESTRING": f"11:{59 - i:02d}",
             "SCORE": score}
        rows.append([r.get(n) for n in names])
    return ("0000000009", dt.datetime(2025, 1, 1, fetch_hour), 200, "playbyplay", [("PlayByPlay", names, rows)])


def test_newer_payload_replaces_a_game_and_older_one_changes_nothing(spark, tmp_path):
    from courtlake import schemas
    ddl = schemas.FEED_DDL["pbp_payloads"]
    landing = str(tmp_path / "landing")
    wh, ck = str(tmp_path / "wh"), str(tmp_path / "ck")
    # Made-up fetches of one game: a live one with two scores, then a fuller one that revised them.
    live = _payload_rows(1, ["0 - 2", "0 - 4"])
    full = _payload_rows(3, ["0 - 2", "3 - 2", "3 - 4"])
    stale = _payload_rows(2, ["0 - 2", "2 - 2"])
    spark.createDataFrame([live], ddl).write.parquet(f"{landing}/pbp_payloads.parquet/b0")
    first = jobs.stream_score_timeline(spark, "unused", landing, wh, ck)
    assert sorted((r.htm_pts, r.vtm_pts) for r in first.collect()) == [(2, 0), (4, 0)]
    spark.createDataFrame([full], ddl).write.parquet(f"{landing}/pbp_payloads.parquet/b1")
    second = jobs.stream_score_timeline(spark, "unused", landing, wh, ck)
    assert sorted((r.htm_pts, r.vtm_pts) for r in second.collect()) == [(2, 0), (2, 3), (4, 3)]
    spark.createDataFrame([stale], ddl).write.parquet(f"{landing}/pbp_payloads.parquet/b2")
    third = jobs.stream_score_timeline(spark, "unused", landing, wh, ck)
    assert sorted((r.htm_pts, r.vtm_pts) for r in third.collect()) == [(2, 0), (2, 3), (4, 3)]


def test_streamed_boxscores_take_the_newest_final_fetch(spark, sf_dir, tmp_path):
    import datetime as dt
    from courtlake import schemas
    ddl = schemas.FEED_DDL["boxscore_docs"]
    known = spark.read.parquet(f"{sf_dir}/player_index.parquet").orderBy("snapshot_date", ascending=False) \
        .filter("TEAM_ID IS NOT NULL").select("PERSON_ID", "TEAM_ID").first()
    team_ids = {r.id for r in spark.read.parquet(f"{sf_dir}/team_records.parquet").collect()}
    assert known.TEAM_ID in team_ids

    def doc(hour, status, points):
        stat_type = schemas.feed_schema("boxscore_docs")["homeTeam"].dataType["players"].dataType \
            .elementType["statistics"].dataType
        zero = {"IntegerType": 0, "DoubleType": 0.0, "StringType": ""}
        stats = {f.name: zero[type(f.dataType).__name__] for f in stat_type.fields}
        stats.update(points=points, minutes="PT30M00.00S", minutesCalculated="PT30M")
        player = {"personId": known.PERSON_ID, "starter": "1", "played": "1", "statistics": stats}
        side = {"teamId": known.TEAM_ID, "players": [player]}
        return {"game_id": "0000000011", "fetched_at": dt.datetime(2025, 1, 1, hour), "gameStatus": status,
                "homeTeam": side, "awayTeam": None}

    # Made-up fetches of one game: live, final, corrected final, then a late-landing older final.
    landing = str(tmp_path / "landing")
    wh, ck = str(tmp_path / "wh"), str(tmp_path / "ck")
    for i, d in enumerate([doc(1, 2, 5), doc(2, 3, 20), doc(4, 3, 22), doc(3, 3, 21)]):
        spark.createDataFrame([d], ddl).write.parquet(f"{landing}/boxscore_docs.parquet/b{i}")
        out = jobs.stream_boxscores(spark, sf_dir, landing, wh, ck).collect()
        expected = {0: [], 1: [20], 2: [22], 3: [22]}[i]
        assert [r.pts for r in out] == expected
