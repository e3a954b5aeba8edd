"""Declared warehouse tables: column types, keys, NOT NULL rules, text lengths and references.

Two layers are declared: ``normalized`` (each fact stored once, dimensions split by
dependency) and ``star`` (denormalized dimensions and facts carrying computed measures).
Parquet enforces none of these rules, so the quality reports check them instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

NORMALIZED = "normalized"
STAR = "star"
LAYERS = (NORMALIZED, STAR)

_BOX_COUNTS = (
    "assists smallint, blocks smallint, blocks_received smallint, fgm smallint, fga smallint, "
    "fouls_offensive smallint, fouls_drawn smallint, fouls_personal smallint, "
    "fouls_technical smallint, ftm smallint, fta smallint, plus_minus smallint, "
    "points_fast_break smallint, points_in_paint smallint, points_second_chance smallint")
_BOX_REST = ("oreb smallint, dreb smallint, stl smallint, fg3m smallint, fg3a smallint, "
             "turnovers smallint, fg2m smallint, fg2a smallint")
_PLAYER = (
    "player_id string, team_id string, player_last_name string, player_first_name string, "
    "jersey_number string, position string, player_height string, player_weight string, "
    "college string, country string, draft_year smallint, draft_round smallint, "
    "draft_number smallint, pts decimal(5,3), reb decimal(5,3), ast decimal(5,3), "
    "player_picture_url string")
_PLAYER_LENGTHS = {"player_id": 20, "team_id": 20, "player_last_name": 20, "player_first_name": 20,
                   "jersey_number": 5, "position": 20, "player_height": 20, "player_weight": 20,
                   "college": 40, "country": 50}
_EVENTS = ("game_id string, event_id string, player_id string, current_period smallint, "
           "minutes_remaining int, seconds_remaining int, loc_x int, loc_y int, "
           "shot_attempted smallint, shot_made smallint")
_TEAM_COUNTS = ("game_id string, team_id string, wl string, min int, fgm smallint, fga smallint, "
                "fg3m smallint, fg3a smallint, ftm smallint, fta smallint, oreb smallint, "
                "dreb smallint, ast smallint, stl smallint, blk smallint, pf smallint, "
                "plus_minus smallint")


@dataclass(frozen=True)
class Table:
    layer: str
    name: str
    ddl: str
    keys: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    lengths: dict = field(default_factory=dict)
    references: tuple[tuple[tuple[str, ...], str, tuple[str, ...]], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in _split_ddl(self.ddl)]

    @property
    def by_game(self) -> bool:
        """Whether the table holds several rows a game; such tables are stored in blocks of games."""
        return "game_id" in self.keys and len(self.keys) > 1

    @property
    def group(self) -> tuple[str, ...]:
        """What is replaced as a whole: all rows of a game, or the row of a key."""
        return ("game_id",) if self.by_game else self.keys


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return [p for p in parts if p.strip()]


def _t(layer, name, ddl, keys, not_null=(), lengths=None, references=()):
    return Table(layer, name, ddl, tuple(keys), tuple(not_null), dict(lengths or {}), tuple(references))


_TEAM_REF = (("team_id",), "teams", ("team_id",))
_GAME_REF = (("game_id",), "games", ("game_id",))
_PLAYER_REF = (("player_id",), "players", ("player_id",))

TABLES: tuple[Table, ...] = (
    # Normalized layer.
    _t(NORMALIZED, "teams", "team_id string, full_name string, abbreviation string, nickname string, "
       "year_founded int, team_url_logo string", ["team_id"],
       ["team_id", "full_name", "abbreviation", "nickname", "team_url_logo"],
       {"team_id": 20, "full_name": 50, "abbreviation": 10, "nickname": 20}),
    _t(NORMALIZED, "team_states", "team_id string, team_state string", ["team_id"],
       ["team_id", "team_state"], {"team_id": 20, "team_state": 20}, [_TEAM_REF]),
    _t(NORMALIZED, "team_cities", "team_id string, team_city string", ["team_id"],
       ["team_id", "team_city"], {"team_id": 20, "team_city": 20}, [_TEAM_REF]),
    _t(NORMALIZED, "players", _PLAYER, ["player_id"], ["player_id", "team_id", "player_picture_url"],
       _PLAYER_LENGTHS, [_TEAM_REF]),
    _t(NORMALIZED, "games", "game_id string, game_date date", ["game_id"], ["game_id", "game_date"],
       {"game_id": 20}),
    _t(NORMALIZED, "home_visiting_team", "game_id string, home_team_id string, visiting_team_id string",
       ["game_id"], ["game_id"], {"game_id": 20, "home_team_id": 20, "visiting_team_id": 20},
       [_GAME_REF, (("home_team_id",), "teams", ("team_id",)),
        (("visiting_team_id",), "teams", ("team_id",))]),
    _t(NORMALIZED, "team_game_stats", _TEAM_COUNTS, ["game_id", "team_id"], ["game_id", "team_id"],
       {"game_id": 20, "team_id": 20, "wl": 10}, [_GAME_REF, _TEAM_REF]),
    _t(NORMALIZED, "boxscores", "game_id string, player_id string, homeoraway string, starter smallint, "
       f"played smallint, minutes_played string, {_BOX_COUNTS}, {_BOX_REST}",
       ["game_id", "player_id"], ["game_id", "player_id"],
       {"game_id": 20, "player_id": 20, "homeoraway": 5, "minutes_played": 20}, [_GAME_REF, _PLAYER_REF]),
    _t(NORMALIZED, "injury_report", "game_id string, player_id string, not_playing_reason string, "
       "not_playing_description string", ["game_id", "player_id"], ["game_id", "player_id"],
       {"game_id": 20, "player_id": 20}, [_GAME_REF, _PLAYER_REF]),
    _t(NORMALIZED, "score_timeline", "game_id string, current_period smallint, time_left string, "
       "htm_pts int, vtm_pts int", ["game_id", "current_period", "time_left", "htm_pts", "vtm_pts"],
       ["game_id", "current_period", "time_left", "htm_pts", "vtm_pts"],
       {"game_id": 20, "time_left": 25}, [_GAME_REF]),
    _t(NORMALIZED, "game_events", _EVENTS, ["game_id", "event_id", "player_id"],
       ["game_id", "event_id", "player_id"], {"game_id": 20, "event_id": 20, "player_id": 20},
       [_GAME_REF, _PLAYER_REF]),
    _t(NORMALIZED, "shot_distance", "loc_x int, loc_y int, shot_distance int", ["loc_x", "loc_y"],
       ["loc_x", "loc_y"]),
    _t(NORMALIZED, "shot_type", "loc_x int, loc_y int, shot_type string", ["loc_x", "loc_y"],
       ["loc_x", "loc_y"], {"shot_type": 30}),
    _t(NORMALIZED, "shot_zone_range", "loc_x int, loc_y int, shot_zone_range string", ["loc_x", "loc_y"],
       ["loc_x", "loc_y"], {"shot_zone_range": 30}),
    _t(NORMALIZED, "shot_zone_area", "loc_x int, loc_y int, shot_zone_area string", ["loc_x", "loc_y"],
       ["loc_x", "loc_y"], {"shot_zone_area": 30}),
    _t(NORMALIZED, "shot_zone_basic", "loc_x int, loc_y int, shot_zone_basic string", ["loc_x", "loc_y"],
       ["loc_x", "loc_y"], {"shot_zone_basic": 30}),
    # Star layer.
    _t(STAR, "teams", "team_id string, full_name string, abbreviation string, nickname string, "
       "team_city string, team_state string, year_founded int, team_url_logo string", ["team_id"],
       ["team_id", "full_name", "abbreviation", "nickname", "team_city", "team_state", "team_url_logo"],
       {"team_id": 20, "full_name": 50, "abbreviation": 10, "nickname": 20, "team_city": 20,
        "team_state": 20}),
    _t(STAR, "games", "game_id string, game_date date, home_team_id string, visiting_team_id string",
       ["game_id"], ["game_id", "game_date", "home_team_id", "visiting_team_id"],
       {"game_id": 20, "home_team_id": 20, "visiting_team_id": 20},
       [(("home_team_id",), "teams", ("team_id",)), (("visiting_team_id",), "teams", ("team_id",))]),
    _t(STAR, "players", _PLAYER, ["player_id"], ["player_id", "team_id", "player_picture_url"],
       _PLAYER_LENGTHS, [_TEAM_REF]),
    _t(STAR, "team_game_stats", "game_id string, team_id string, wl string, min int, pts smallint, "
       "fgm smallint, fga smallint, fg_pct float, fg3m smallint, fg3a smallint, fg3_pct float, "
       "ftm smallint, fta smallint, ft_pct float, oreb smallint, dreb smallint, reb smallint, "
       "ast smallint, stl smallint, blk smallint, pf smallint, plus_minus smallint",
       ["game_id", "team_id"], ["game_id", "team_id"], {"game_id": 20, "team_id": 20, "wl": 10},
       [_GAME_REF, _TEAM_REF]),
    _t(STAR, "score_timeline", "game_id string, current_period smallint, time_left string, "
       "htm_pts int, vtm_pts int", ["game_id", "current_period", "time_left", "htm_pts", "vtm_pts"],
       ["game_id", "current_period", "time_left", "htm_pts", "vtm_pts"],
       {"game_id": 20, "time_left": 25}, [_GAME_REF]),
    _t(STAR, "boxscores", "game_id string, player_id string, homeoraway string, starter smallint, "
       f"played smallint, minutes_played string, {_BOX_COUNTS}, pts smallint, oreb smallint, "
       "dreb smallint, reb smallint, stl smallint, fg3m smallint, fg3a smallint, turnovers smallint, "
       "fg2m smallint, fg2a smallint, fg_pct float, ft_pct float, fg3_pct float, fg2_pct float",
       ["game_id", "player_id"], ["game_id", "player_id"],
       {"game_id": 20, "player_id": 20, "homeoraway": 5, "minutes_played": 20}, [_GAME_REF, _PLAYER_REF]),
    _t(STAR, "injury_report", "game_id string, player_id string, not_playing_reason string, "
       "not_playing_description string", ["game_id", "player_id"], ["game_id", "player_id"],
       {"game_id": 20, "player_id": 20}, [_GAME_REF, _PLAYER_REF]),
    _t(STAR, "game_events", _EVENTS, ["game_id", "event_id", "player_id"],
       ["game_id", "event_id", "player_id"], {"game_id": 20, "event_id": 20, "player_id": 20},
       [_GAME_REF, _PLAYER_REF]),
    _t(STAR, "shot_locations", "loc_x int, loc_y int, shot_distance int, shot_type string, "
       "shot_zone_range string, shot_zone_area string, shot_zone_basic string", ["loc_x", "loc_y"],
       ["loc_x", "loc_y"], {"shot_type": 30, "shot_zone_range": 30, "shot_zone_area": 30,
                            "shot_zone_basic": 30}),
    _t(STAR, "game_players", "game_id string, player_id string", ["game_id", "player_id"],
       ["game_id", "player_id"], {"game_id": 20, "player_id": 20}, [_GAME_REF, _PLAYER_REF]),
)

BY_NAME = {(t.layer, t.name): t for t in TABLES}


def table(layer: str, name: str) -> Table:
    return BY_NAME[(layer, name)]
