"""Single-machine reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from tests.helpers import run_reference_query

KEY_COLUMNS = ["game_id", "is_home"]
LABEL_COLUMN = "target_xg"


def load_table_with_splits(
    data_dir: str, table: str = "modeling_table"
) -> pd.DataFrame:
    """Load a modeling table with each row's split and fold, using the reference SQL queries."""
    splits = run_reference_query("train_test_split", data_dir).to_pandas()[
        [*KEY_COLUMNS, "split", "fold"]
    ]
    return (
        run_reference_query(table, data_dir)
        .to_pandas()
        .merge(splits, how="left")
        .set_index(KEY_COLUMNS)
        .sort_index()
    )


def select_features(df: pd.DataFrame) -> pd.DataFrame:
    return df.loc[:, "gameweek":"xg_overperformance"].astype(float)


def impute_and_scale(
    df: pd.DataFrame,
    train_mask: pd.Series,
    coverage_mask: pd.Series | slice = slice(None),
) -> pd.DataFrame:
    """Impute missing values with the training median, then center on that median and scale by the training IQR.

    Keeps only features that are non-null in at least half of the ``coverage_mask`` rows and at least one training row.
    """
    features = select_features(df)
    features = features.loc[
        :,
        (features[coverage_mask].notna().mean() >= 0.5)
        & features[train_mask].notna().any(),
    ]
    median = features[train_mask].median()
    imputed = features.fillna(median)
    return (imputed - median) / (
        imputed[train_mask].quantile(0.75) - imputed[train_mask].quantile(0.25)
    ).replace(0, 1)


def least_squares(
    features: pd.DataFrame, label: pd.Series, train_mask: pd.Series
) -> pd.Series:
    """Fit ordinary least squares on the training rows and return predictions for all rows."""
    design_matrix = features.assign(intercept=1.0)
    return (
        design_matrix @ np.linalg.lstsq(design_matrix[train_mask], label[train_mask])[0]
    )


def has_full_rank(features: pd.DataFrame) -> bool:
    return np.linalg.matrix_rank(features.assign(intercept=1.0)) > features.shape[1]


def mse(predicted, actual: pd.Series) -> float:
    return float(((predicted - actual) ** 2).mean())


def mae(predicted, actual: pd.Series) -> float:
    return float((predicted - actual).abs().mean())


def outcome_probabilities(home_rate: float, away_rate: float) -> list[float]:
    """Return the home win, draw and away win probabilities, summed over Poisson scorelines up to 9-9."""
    goals = np.arange(10)
    factorials = np.cumprod(np.maximum(goals, 1))
    grid = np.outer(
        *(np.exp(-rate) * rate**goals / factorials for rate in (home_rate, away_rate))
    )
    return [np.tril(grid, -1).sum(), np.trace(grid), np.triu(grid, 1).sum()]


def compute_ratings(data_dir: str) -> pd.DataFrame:
    """Compute opponent-adjusted ratings using ten iterations."""
    team_matches = (
        run_reference_query("team_matches", data_dir)
        .to_pandas()
        .query("xg >= 0 and opponent_xg >= 0")
    )
    start_year = team_matches.date.dt.year - (team_matches.date.dt.month < 8)
    season_ratings = []
    for (league, year), season in team_matches.groupby(["league", start_year]):
        mean_xg = season.xg.mean()
        if mean_xg == 0:
            continue
        teams = season.groupby("team")
        defence = teams.size() * 0 + 1.0
        for _ in range(10):
            attack = (teams.xg.sum() + mean_xg) / (
                mean_xg * (season.opponent.map(defence).groupby(season.team).sum() + 1)
            )
            opponent_attack = season.opponent.map(attack).groupby(season.team).sum()
            defence = (teams.opponent_xg.sum() + mean_xg) / (
                mean_xg * (opponent_attack + 1)
            )
        ratings = {
            "team": attack.index,
            "played": teams.size(),
            "attack": attack,
            "defence": defence,
        }
        season_ratings.append(
            pd.DataFrame({"league": league, "season": f"{year}/{year + 1}", **ratings})
        )
    return pd.concat(season_ratings, ignore_index=True)
