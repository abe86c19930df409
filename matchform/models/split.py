"""Deterministic train/test split and fold assignment, based on a hash of each row's key."""

from pyspark.sql import DataFrame

from matchform.schema import LABEL

SPLIT_SEED = 42
TEST_PERCENT = 20
N_FOLDS = 5

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def with_split(
    df: DataFrame,
    seed: int = SPLIT_SEED,
    test_percent: int = TEST_PERCENT,
    label: str = LABEL,
) -> DataFrame:
    """Add ``split`` (null for unlabelled rows) and a 1-based ``fold`` (training rows only).

    Rows are assigned by hashing the match and team. Unlike ``randomSplit``, the result is stable across
    repartitioning, executor loss and the addition of other rows.
    """
    split = split_expr(label, seed, test_percent)
    fold = f"if({IS_TRAIN}, CAST(1 + {_split_hash_expr(seed + 1)} % {N_FOLDS} AS INT), NULL)"
    return (
        df.drop("split", "fold")
        .selectExpr("*", f"{split} AS split")
        .selectExpr("*", f"{fold} AS fold")
    )


def split_expr(
    label: str, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT
) -> str:
    """Build the SQL expression for a row's split. ``label`` is the SQL expression for its label."""
    return f"if({label} IS NULL, NULL, if({_split_hash_expr(seed)} % 100 < {test_percent}, 'test', 'train'))"


def _split_hash_expr(seed: int) -> str:
    return f"CAST(conv(substr(md5(concat('{seed}|', game_id, '|', team)), 1, 8), 16, 10) AS BIGINT)"
