"""Raw shot chart responses: one per requested player and game, values positioned by headers.

A usable response becomes rows shaped like the shot chart feed, so shot events and court locations are built by the
same plans for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.payloads import decode_rows, flat_envelope
from courtlake.operators.relational import keep_known
from courtlake.schemas import FEED_DDL

OK_STATUS = 200
REQUEST = ["game_id", "player_id", "fetched_at"]
#: Fields of a shot and their types; ids stay text, so leading zeros are kept.
FIELDS = {name: "string" if name in ("GAME_ID", "GAME_EVENT_ID", "PLAYER_ID") else kind.lower()
          for name, kind in (field.split() for field in FEED_DDL["shot_chart"].split(", ")) if name != "fetched_at"}
KEY = ("GAME_ID", "GAME_EVENT_ID", "PLAYER_ID")


def _fault():
    return (F.when(~F.col("http_status").eqNullSafe(OK_STATUS), "http_error").when(F.col("headers").isNull(), "no_headers")
            .when(F.col("data").isNull(), "no_data").when(~F.forall(F.array(*map(F.lit, KEY)), lambda name: F.array_contains("headers", name)), "no_key"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Failed and malformed responses, and rows whose length differs from the headers, each with a reason."""
    whole = responses.where(_fault().isNotNull()).select(*REQUEST, _fault().alias("reason"), F.lit(None).cast("int").alias("row_ord"))
    rows = (responses.where(_fault().isNull()).select(*REQUEST, F.size("headers").alias("n"), F.posexplode("data").alias("at", "row"))
            .where(F.coalesce(F.size("row"), F.lit(-1)) != F.col("n"))
            .select(*REQUEST, F.lit("ragged_row").alias("reason"), (F.col("at") + 1).cast("int").alias("row_ord")))
    return whole.unionByName(rows)


def response_shots(responses: DataFrame) -> DataFrame:
    """Shot chart rows of the newest usable response of each requested player and game."""
    usable = responses.where(_fault().isNull())
    newest = usable.groupBy("game_id", "player_id").agg(F.max("fetched_at").alias("fetched_at"))
    requests = keep_known(usable, newest, REQUEST).select(F.col("fetched_at"), "headers", "data")
    headers, rows = flat_envelope()
    shots = decode_rows(requests, headers, rows, list(FIELDS), ["fetched_at"])
    return shots.select(*[F.col(name).try_cast(kind).alias(name) for name, kind in FIELDS.items()], "fetched_at").dropna(subset=list(KEY))


def _load_shot_responses_sql() -> str:
    from courtlake.plans.dimensions import KNOWN_PLAYERS_CTE
    fields = ", ".join(f"r[list_position(headers, '{name}')] AS {name}" for name in FIELDS)
    return "WITH " + KNOWN_PLAYERS_CTE.strip() + f""",
usable AS (SELECT * FROM shot_responses WHERE http_status = 200 AND headers IS NOT NULL AND data IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY fetched_at DESC) = 1),
rows AS (SELECT headers, unnest(data) AS r FROM usable),
named AS (SELECT {fields} FROM rows WHERE len(r) = len(headers))
SELECT DISTINCT GAME_ID AS game_id, GAME_EVENT_ID AS event_id, PLAYER_ID AS player_id,
       CAST(PERIOD AS SMALLINT) AS current_period, CAST(MINUTES_REMAINING AS INTEGER) AS minutes_remaining,
       CAST(SECONDS_REMAINING AS INTEGER) AS seconds_remaining, CAST(LOC_X AS INTEGER) AS loc_x, CAST(LOC_Y AS INTEGER) AS loc_y,
       CAST(SHOT_ATTEMPTED_FLAG AS SMALLINT) AS shot_attempted, CAST(SHOT_MADE_FLAG AS SMALLINT) AS shot_made
FROM named WHERE PLAYER_ID IN (SELECT player_id FROM known)
"""


LOAD_SHOT_RESPONSES_SQL = _load_shot_responses_sql()
