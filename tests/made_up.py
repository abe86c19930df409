"""Synthetic test data. All leagues, teams and results are fictional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchform.schema import METRIC_COLUMNS, REQUIRED_COLUMNS
from matchform.sources.landed import (
    FIXTURES,
    MATCH_CSV_LINES,
    MATCH_FEED,
    STORED_MATCHES,
    LandedTable,
)

EDGE_CASE_NAMES = [
    'Quote "Us" FC',
    "Comma, Town",
    " padded ",
    "",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "Ünïon 蹴球",
    "𝐀stral",
    "ﬁve",
]
HOT_KEY_TEAM = "Guests"
HOT_KEY_KICK_OFF = datetime(2023, 3, 12, 2, 30)


def write_rows(path: Path, table: LandedTable, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the landed table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all landed tables to a folder and return its path. Omitted tables are written empty."""
    for table in (STORED_MATCHES, MATCH_FEED, FIXTURES, MATCH_CSV_LINES):
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def make_match(
    game_id: int, date: datetime | str, home: str = "A", away: str = "B", **values
) -> dict:
    """Build a match record. Metrics default to 1, and ``values`` overrides or adds fields."""
    date = datetime.fromisoformat(date) if isinstance(date, str) else date
    base_fields = {
        "game_id": game_id,
        "league": "L",
        "date": date,
        "home_team": home,
        "away_team": away,
    }
    return base_fields | dict.fromkeys(METRIC_COLUMNS, 1) | values


def make_delivery(delivery_id: int, fetched_at: str, match: dict) -> dict:
    """Build a feed record by adding delivery metadata to a match."""
    return match | {
        "delivery_id": delivery_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
    }


def generate_skewed_tables(
    n_matches: int = 600, seed: int = 7
) -> dict[str, list[dict]]:
    """Generate stored matches, a feed and fixtures with hot keys that each hold about a third of the rows."""
    rng = random.Random(seed)
    game_ids = rng.sample(range(2**40, 2**40 + 10 * n_matches), n_matches)
    matches = [_generate_match(rng, game_id) for game_id in game_ids]
    stored = [
        row
        for row in matches
        if rng.random() < (0.5 if row["date"] >= datetime(2024, 8, 1) else 0.9)
    ]
    return {
        "stored_matches": stored,
        "match_feed": _generate_feed(rng, matches),
        "fixtures": _generate_fixtures(rng, matches),
    }


def _generate_match(rng: random.Random, game_id: int) -> dict:
    league = rng.choices(["Open", "North", "north", "Sparse"], [12, 4, 1, 2])[0]
    team_names = (
        EDGE_CASE_NAMES if league == "Open" else ["A", "B", "C", "a", HOT_KEY_TEAM]
    )
    home, away = (
        (
            HOT_KEY_TEAM
            if league == "Open" and rng.random() < hot_key_rate
            else rng.choice(team_names)
        )
        for hot_key_rate in (0.6, 0.1)
    )
    season_start = datetime(
        rng.choice([2013, 2014, 2021, 2022, 2023, 2023, 2024, 2024]), 8, 1
    )
    date = season_start + timedelta(
        days=rng.randrange(-1, 220), hours=rng.choice([0, 0, 15, 23])
    )
    if league == "Open" and rng.random() < 0.3:
        date = HOT_KEY_KICK_OFF
    row = make_match(game_id, date, home, away, league=league)
    for name in METRIC_COLUMNS:
        if name.endswith(("goals", "completions")):
            row[name] = rng.choices([rng.randrange(5), None], [19, 1])[0]
        else:
            typical_value = rng.uniform(0.1, 3)
            edge_cases = [
                None,
                float("nan"),
                float("inf"),
                float("-inf"),
                0.0,
                -1.0,
                typical_value * 15,
            ]
            row[name] = rng.choice(edge_cases) if rng.random() < 0.12 else typical_value
    if league == "Sparse":
        row |= {
            "home_ppda": None,
            "away_ppda": None,
            "home_deep_completions": 3,
            "away_deep_completions": 3,
        }
    return row


def _generate_feed(rng: random.Random, matches: list[dict]) -> list[dict]:
    hot_match = max(matches, key=lambda row: row["date"])
    polled = [row for row in matches for _ in range(rng.choice([0, 1, 1, 3]))]
    polled += [hot_match] * (len(polled) // 2)
    rows = []
    for delivery_id, row in zip(
        rng.sample(range(10 * len(polled)), len(polled)), polled
    ):
        if rng.random() < 0.2:
            row = _generate_match(rng, row["game_id"])
        fetched_at = row["date"].replace(hour=0, minute=0) + timedelta(
            days=rng.choice([-3, 1, 1, 8, 30, 200])
        )
        null_overrides = (
            {rng.choice(REQUIRED_COLUMNS): None} if rng.random() < 0.05 else {}
        )
        extra_fields = {
            "remarks": rng.choice([None, "", "a\nb"]),
            "home_possession": rng.choice([None, float("nan"), 50.0]),
        }
        rows.append(
            row
            | null_overrides
            | extra_fields
            | {"delivery_id": delivery_id, "fetched_at": fetched_at}
        )
    rows += rng.sample(rows, 30) + [rows[-1]] * 100
    rng.shuffle(rows)
    return rows


def _generate_fixtures(rng: random.Random, matches: list[dict]) -> list[dict]:
    hot_match = make_match(
        0, "2024-12-01", HOT_KEY_TEAM, EDGE_CASE_NAMES[0], league="Open"
    )
    rows = []
    for fixture_id in range(len(matches) // 2):
        match = hot_match if rng.random() < 0.33 else rng.choice(matches)
        match_date = match["date"] + timedelta(days=rng.choice([0, 0, 0, 1, 40, -4000]))
        row = {name: match[name] for name in ("league", "home_team", "away_team")} | {
            "match_date": match_date
        }
        if rng.random() < 0.1:
            row[rng.choice(list(row))] = None
        elif rng.random() < 0.05:
            row[rng.choice(["home_team", "away_team"])] = "Unknown"
        requested_at = match["date"].replace(hour=0, minute=0) + timedelta(
            days=rng.choice([-90, -3, 1, 8, 400])
        )
        rows.append(row | {"fixture_id": fixture_id, "requested_at": requested_at})
    return rows
