"""Storage layout for job outputs."""

from pyspark.sql import SparkSession

from matchform.ingest.store import MatchStore
from matchform.models.run_report import validate_run_id
from matchform.sources.export import CsvExport
from matchform.sources.scratch import create_scratch_folder
from matchform.sources.splits import partition_by_season
from matchform.sources.table import Table


class Workspace:
    """The tables, models and reports under one output folder. Each job reads the outputs of upstream jobs from here.

    In an ``incremental`` workspace the modeling table is partitioned by season, so an update rewrites only the
    affected seasons. Tables that are written only once are better left unpartitioned.
    """

    def __init__(self, spark: SparkSession, folder: str, incremental: bool = True):
        self._incremental = incremental
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.store = MatchStore(spark, self.folder)
        self.modeling = self.table("modeling", dated_by="date")
        self.predictions = self.table("predictions")
        self.unscorable = self.table("unscorable_fixtures")
        self.training_reports = f"{self.folder}/reports/training"

    @classmethod
    def temporary(cls, spark: SparkSession, incremental: bool = False) -> "Workspace":
        """Create an empty workspace in scratch storage, for jobs whose outputs do not need to persist."""
        return cls(spark, create_scratch_folder(spark), incremental)

    def table(self, name: str, dated_by: str | None = None) -> Table:
        """Return the Parquet table with the given name."""
        partitioning = (
            partition_by_season(dated_by) if dated_by and self._incremental else None
        )
        return Table(self.spark, f"{self.folder}/{name}", partitioning)

    def report(self, name: str) -> Table:
        """Return the table that holds the latest report with the given name."""
        return self.table(f"reports/{name}")

    def training_table(self, run_id: str, name: str) -> Table:
        """Return a table scoped to one training run."""
        return Table(
            self.spark, f"{self.training_reports}/{validate_run_id(run_id)}/{name}"
        )

    def export(self, name: str) -> CsvExport:
        """Return a CSV export for downstream tools."""
        return CsvExport(self.spark, f"{self.folder}/exports", name)

    def model_locations(self, name: str) -> tuple[str, str]:
        """Return a model's paths in lookup order: the manually pinned model, then the most recently trained one."""
        return (
            f"{self.folder}/models/{name}/pinned",
            f"{self.folder}/models/{name}/trained",
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.folder}/checkpoints/{stream_name}"
