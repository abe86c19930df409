"""Cleaning normalises team names and deduplicates matches. All names are fictional."""

from matchform.ingest.cleaning import clean_matches
from matchform.jobs.loading import write_clean_matches
from matchform.plans.ingest import clean_match_store
from matchform.sources.landed import STORED_MATCHES
from tests import made_up
from tests.helpers import assert_same_rows, collect_tuples
from tests.made_up import make_match

STORED = [
    make_match(1, "2024-09-01", "Weiß FC", "Café", home_xg=float("nan")),
    make_match(2, "2024-09-01", " WEISS\u00a0 FC", "Cafe\u0301"),
    make_match(3, "2024-09-01", "Weiß FC", "Café"),
    make_match(4, "2024-09-08", "Cafe", "ﬁve"),
    make_match(5, "2024-09-15", "five", "Weiß FC"),
    make_match(6, "2024-09-01", "WEISS FC", "Café", league="Other"),
]


def test_normalises_team_names_and_identifies_duplicates(spark, tmp_path, either_join):
    result = clean_match_store(
        spark, made_up.write_tables(tmp_path, stored_matches=STORED)
    )
    assert sorted(collect_tuples(result.drop("league", "date"))) == [
        (1, "Weiß FC", "Café", False, 2),
        (2, "Weiß FC", "Café", True, 2),
        (3, "Weiß FC", "Café", False, 2),
        (4, "Cafe", "five", True, 4),
        (5, "five", "Weiß FC", False, 5),
        (6, "WEISS FC", "Café", False, 6),
    ]


def test_cleaning_writes_output_tables_and_is_idempotent(spark, workspace, tmp_path):
    write_clean_matches(
        workspace,
        STORED_MATCHES.read(
            spark, made_up.write_tables(tmp_path, stored_matches=STORED)
        ),
    )
    table_names = "matches", "respellings", "dropped_matches"
    clean_df, respellings_df, dropped_df = (
        workspace.table(f"clean/{name}").read() for name in table_names
    )
    assert sorted(collect_tuples(dropped_df.select("game_id", "kept_game_id"))) == [
        (1, 2),
        (3, 2),
    ]
    assert ("L", "ﬁve", "five") in collect_tuples(
        respellings_df
    ) and respellings_df.count() == 3
    assert_same_rows(clean_matches(clean_df).kept, clean_df)


def test_empty_store_returns_no_rows(spark, empty_dir):
    assert clean_match_store(spark, empty_dir).isEmpty()
