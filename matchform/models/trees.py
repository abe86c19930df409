"""Random forest and gradient boosting models, both fitted on the full training set."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from matchform.functions import sql
from matchform.models.binned.growing import BinnedRows
from matchform.models.binned.levels import gains_by_feature
from matchform.models.binned.model import WeightedTrees
from matchform.models.preprocessing import Design
from matchform.models.store import XgModel
from matchform.schema import SIDE_KEY
from matchform.sources.scratch import checkpoint, create_small_df

TreeModel = RandomForestRegressionModel | GBTRegressionModel | WeightedTrees

# Each task sends a histogram for every active tree node, so it needs enough rows to amortise that overhead.
MIN_TASK_ROWS = 4_000
MAX_TASK_ROWS = 250_000
DEFAULT_NUM_TASKS = 8


def get_training_partition_count(n_rows: int) -> int:
    """Return the training partition count. MLlib samples per partition, so it must depend only on the row count."""
    return math.ceil(
        max(n_rows / MAX_TASK_ROWS, min(DEFAULT_NUM_TASKS, n_rows / MIN_TASK_ROWS))
    )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for both tree models.

    MLlib splits features only at quantile bin edges. Its first boosted tree has full weight, and each later tree
    removes twice ``learning_rate`` of the residual, because it is fitted to the gradient of the squared error.

    Training sets above the ``mllib_`` row limits use the ``models.binned`` learners, which are faster at that scale.
    They follow the same algorithm, but draw their own bootstrap samples and their own sample for the bin edges.
    """

    n_trees: int = 100
    forest_depth: int = 10
    forest_bins: int = 32
    min_leaf_rows: int = 1
    n_stages: int = 100
    boosting_depth: int = 3
    boosting_bins: int = 32
    learning_rate: float = 0.1
    seed: int = 42
    mllib_forest_rows: int = 100_000
    mllib_boosting_rows: int = 1_000_000

    def is_large(self, model_type: str, n_rows: int) -> bool:
        """Return whether ``n_rows`` exceeds the MLlib row limit for ``forest`` or ``boosting``."""
        return (
            n_rows
            > {"forest": self.mllib_forest_rows, "boosting": self.mllib_boosting_rows}[
                model_type
            ]
        )


def forest_learner(
    settings: TreeSettings, label: str, output: str
) -> RandomForestRegressor:
    """Build a random forest estimator that uses bootstrap samples and considers all features at each split."""
    return RandomForestRegressor(
        numTrees=settings.n_trees,
        maxDepth=settings.forest_depth,
        maxBins=settings.forest_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        **_common_params(settings, label, output),
    )


def boosting_learner(settings: TreeSettings, label: str, output: str) -> GBTRegressor:
    """Build a gradient boosting estimator with shallow trees and squared-error loss."""
    return GBTRegressor(
        maxIter=settings.n_stages,
        maxDepth=settings.boosting_depth,
        maxBins=settings.boosting_bins,
        stepSize=settings.learning_rate,
        **_common_params(settings, label, output),
    )


def _common_params(
    settings: TreeSettings, label: str, output: str
) -> dict[str, object]:
    return {
        "labelCol": label,
        "predictionCol": output,
        "featureSubsetStrategy": "all",
        "seed": settings.seed,
    }


LEARNERS = {"forest": forest_learner, "boosting": boosting_learner}


def prepare_training_vectors(
    train_df: DataFrame, n_partitions: int, label: str
) -> DataFrame:
    """Repartition, sort and checkpoint the label and ``features`` columns for the MLlib learners."""
    # Partition and sort by key so that the bootstrap samples do not depend on the input layout.
    sorted_df = train_df.repartition(n_partitions, *SIDE_KEY).sortWithinPartitions(
        *SIDE_KEY
    )
    # The learners run hundreds of short stages. Checkpointing avoids serializing the SQL plan for each one,
    # and lets rows be reread instead of recomputed after executor loss.
    return checkpoint(sorted_df.select(label, "features"))


def prepare_keyed_rows(
    train_df: DataFrame, feature_exprs: Iterable[str], label: str, seed: int
) -> DataFrame:
    """Project training rows to the ``values``, ``target`` and ``key`` columns used by the large-table learners."""
    key_expr = f"xxhash64({seed}L, {', '.join(SIDE_KEY)}) AS key"
    return train_df.selectExpr(
        f"{sql.array(feature_exprs)} AS values",
        f"double({sql.quoted(label)}) AS target",
        key_expr,
    )


def large_forest(
    rows: DataFrame | BinnedRows, n_rows: int, settings: TreeSettings, output: str
) -> WeightedTrees:
    """Fit the large-table equivalent of ``forest_learner`` on ``prepare_keyed_rows`` output.

    All trees contribute equally to the feature importances.
    """
    binned = _ensure_binned(rows, n_rows, settings.forest_bins)
    trees = binned.forest(
        settings.n_trees, settings.forest_depth, settings.min_leaf_rows
    )
    gains = (gains_by_feature(tree, len(binned.edges)) for tree in trees)
    return WeightedTrees.of(
        trees,
        [1 / len(trees)] * len(trees),
        sum(gain / (gain.sum() or 1) for gain in gains),
        output,
    )


def large_boosting(
    rows: DataFrame | BinnedRows, n_rows: int, settings: TreeSettings, output: str
) -> WeightedTrees:
    """Fit the large-table equivalent of ``boosting_learner`` on ``prepare_keyed_rows`` output."""
    binned = _ensure_binned(rows, n_rows, settings.boosting_bins)
    weights = [1.0] + [settings.learning_rate] * (settings.n_stages - 1)
    trees = binned.boosting(weights, settings.boosting_depth, settings.min_leaf_rows)
    return WeightedTrees.of(
        trees,
        weights,
        sum(gains_by_feature(tree, len(binned.edges)) for tree in trees),
        output,
    )


def _ensure_binned(
    rows: DataFrame | BinnedRows, n_rows: int, n_bins: int
) -> BinnedRows:
    return rows if isinstance(rows, BinnedRows) else BinnedRows.of(rows, n_rows, n_bins)


LARGE_TABLE_LEARNERS = {"forest": large_forest, "boosting": large_boosting}


class TreeModels:
    """Fits both tree models on a design's training rows, prepared as feature vectors or bin indices."""

    def __init__(self, design: Design, settings: TreeSettings = TreeSettings()):
        self.design = design
        self.settings = settings
        self.assembler = VectorAssembler(
            inputCols=design.preprocessing.outputs, outputCol="features"
        )
        self._n_rows = design.preprocessing.n_train
        self._vectors = None
        self._rows = prepare_keyed_rows(
            design.train, design.preprocessing.outputs, design.label, settings.seed
        )
        if not all(
            settings.is_large(model_type, self._n_rows) for model_type in LEARNERS
        ):
            assembled_df = self.assembler.transform(design.train)
            self._vectors = prepare_training_vectors(
                assembled_df, get_training_partition_count(self._n_rows), design.label
            )
        elif settings.forest_bins == settings.boosting_bins:
            self._rows = BinnedRows.of(self._rows, self._n_rows, settings.forest_bins)

    def forest(self, output: str) -> TreeModel:
        """Fit the random forest."""
        return self._fit("forest", output)

    def boosting(self, output: str) -> TreeModel:
        """Fit the gradient boosting model."""
        return self._fit("boosting", output)

    def with_preprocessing(self, model: TreeModel) -> XgModel:
        """Wrap a fitted tree model in a pipeline that scores raw feature rows."""
        stages = [self.design.preprocessing.stage(), self.assembler, model]
        return XgModel.of(stages, model.getPredictionCol(), self.design.label)

    def importances(self, models: Mapping[str, TreeModel]) -> DataFrame:
        """Return feature importances (share of total split gain), ranked within each model."""
        records = []
        for name, model in models.items():
            importances = zip(
                self.design.preprocessing.features,
                model.featureImportances.toArray().tolist(),
            )
            ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
            records += [
                (name, *pair, rank) for rank, pair in enumerate(ranked, start=1)
            ]
        schema = "model STRING, feature STRING, importance DOUBLE, importance_rank INT"
        return create_small_df(self.design.rows.sparkSession, records, schema)

    def _fit(self, model_type: str, output: str) -> TreeModel:
        design, settings = self.design, self.settings
        if settings.is_large(model_type, self._n_rows):
            model = LARGE_TABLE_LEARNERS[model_type](
                self._rows, self._n_rows, settings, output
            )
            return model.setInputCols(design.preprocessing.outputs)
        return LEARNERS[model_type](settings, design.label, output).fit(self._vectors)
