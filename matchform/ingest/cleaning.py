"""Match cleaning: standardize team names and deduplicate matches."""

import unicodedata
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.arrow_tasks import register_pickle_by_value
from matchform.operators.lookup import lookup_join, total_bytes_expr
from matchform.schema import MATCH_COLUMNS, METRIC_COLUMNS
from matchform.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

_TEAM_COLUMNS = ("home_team", "away_team")
_MATCH_DEDUP_KEYS = ("league", "date", *_TEAM_COLUMNS)


class CleaningResult(NamedTuple):
    """The applied team name mapping (``respellings``) and all ``matches`` with ``is_respelt`` and ``kept_game_id``."""

    respellings: DataFrame
    matches: DataFrame

    @property
    def kept(self) -> DataFrame:
        """The cleaned, deduplicated matches."""
        return self.matches.filter("game_id = kept_game_id").select(*MATCH_COLUMNS)

    @property
    def dropped(self) -> DataFrame:
        """The rows dropped as duplicates."""
        return self.matches.filter("game_id != kept_game_id")


def clean_matches(matches: DataFrame) -> CleaningResult:
    """Standardize each team name to its most frequent spelling, then deduplicate, keeping the most complete row.

    Within a league, names that differ only in case, whitespace or Unicode form are the same team; accents matter.
    Ties are broken by code point order for spellings and by lowest id for rows. Cleaning is idempotent.
    """
    spelling_map = _build_spelling_map(matches)
    spelling_map, metrics = materialize_with_metrics(
        spelling_map, n_bytes=total_bytes_expr(spelling_map)
    )
    standardized = matches.withColumn("is_respelt", F.lit(False))
    for team_col in _TEAM_COLUMNS:
        lookup = spelling_map.withColumnRenamed("spelling", team_col)
        updates = {
            team_col: F.coalesce("replacement", team_col),
            "is_respelt": F.expr("is_respelt OR replacement IS NOT NULL"),
        }
        standardized = lookup_join(
            standardized, lookup, ["league", team_col], "left", metrics["n_bytes"]
        ).withColumns(updates)
        standardized = standardized.drop("replacement")

    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in METRIC_COLUMNS)
    most_complete_id = F.expr(
        f"min(struct({null_count_expr}, game_id)).game_id AS kept_game_id"
    )
    duplicates = (
        standardized.groupBy(*_MATCH_DEDUP_KEYS)
        .agg(most_complete_id, F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    flagged = lookup_join(standardized, duplicates, _MATCH_DEDUP_KEYS)
    kept_id_expr = "coalesce(kept_game_id, game_id) AS kept_game_id"
    return CleaningResult(
        spelling_map,
        materialize(flagged.selectExpr(*MATCH_COLUMNS, "is_respelt", kept_id_expr)),
    )


def _normalize_names(names: pa.Array) -> pa.Array:
    """Normalize Unicode form, case and whitespace.

    Spark supports neither NFKC nor full case folding, so this runs in Python, once per distinct name in a league.
    """
    casefolded = (
        unicodedata.normalize("NFKC", name).casefold() for name in names.to_pylist()
    )
    return pa.array([" ".join(name.split()) for name in casefolded], names.type)


def _build_spelling_map(matches: DataFrame) -> DataFrame:
    """Map each non-canonical ``spelling`` to its canonical ``replacement`` within its ``league``."""
    counts = (
        matches.select("league", F.explode(F.array(*_TEAM_COLUMNS)).alias("spelling"))
        .groupBy("league", "spelling")
        .count()
    )
    normalized = counts.withColumn(
        "folded", F.arrow_udf(_normalize_names, "string")("spelling")
    )
    canonical_expr = "first(spelling) OVER (PARTITION BY league, folded ORDER BY count DESC, spelling) AS replacement"
    return normalized.selectExpr("league", "spelling", canonical_expr).filter(
        "spelling != replacement"
    )
