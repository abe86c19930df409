"""Save, load and apply a fitted model together with its preprocessing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from matchform.schema import LABEL
from matchform.sources.files import ManagedFolder
from matchform.sources.table import VersionLog


@dataclass(frozen=True)
class XgModel:
    """An MLlib pipeline that predicts ``label`` from raw features into the ``output`` column."""

    pipeline: PipelineModel
    output: str
    label: str

    @classmethod
    def of(
        cls, stages: Sequence[Transformer], output_col: str, label: str
    ) -> "XgModel":
        """Build a model from fitted pipeline stages."""
        return cls(PipelineModel(list(stages)), output_col, label)

    @classmethod
    def load(cls, spark: SparkSession, *locations: str) -> "XgModel":
        """Load the model from the first location that contains one."""
        for location in locations:
            if state := VersionLog(spark, location).current():
                pipeline = PipelineModel.load(f"{location}/{state['folder']}")
                return cls(pipeline, state["output"], state.get("label", LABEL))
        raise FileNotFoundError(
            f"No saved model at {' or '.join(locations)}; run the training job first"
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Replace the model at ``location``. Readers see the previous version until the new one is committed."""
        version_log = VersionLog(spark, location)
        previous = version_log.current()
        folder = ManagedFolder(spark, location, "model")
        self.pipeline.save(f"{folder.path}/pipeline")
        version_log.publish(
            previous,
            folder=f"{folder.name}/pipeline",
            output=self.output,
            label=self.label,
        )

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the unclipped xG prediction as ``prediction_col``."""
        # Preserve the input in a struct, since the stages add intermediate columns whose names may collide with it.
        scored_df = self.pipeline.transform(df.selectExpr("*", "struct(*) AS _given"))
        return scored_df.selectExpr("_given.*", f"{self.output} AS {prediction_col}")
