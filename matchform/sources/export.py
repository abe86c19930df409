"""CSV exports for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from matchform.sources import files
from matchform.sources.formats import CSV


class CsvExport:
    """A plain folder of CSV files that contains only the latest export, readable by any CSV reader.

    A new export is written to a staging folder and swapped in once complete. Previous exports are archived in the
    sibling ``_earlier`` folder until a retention job removes them.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.spark = spark
        self._name = name.replace("/", "_")
        self._earlier = f"{parent}/_earlier"
        self.path = f"{parent}/{self._name}"

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the export with ``df`` and return the written data, read back with the same schema."""
        staging = files.ManagedFolder(self.spark, self._earlier, self._name)
        CSV.writer(df).save(f"{staging.path}/incoming")
        is_first_export = not files.exists(self.spark, self.path)
        if not is_first_export:
            files.move(self.spark, self.path, f"{staging.path}/{self._name}")
        files.move(self.spark, f"{staging.path}/incoming", self.path)
        if is_first_export:
            staging.remove()
        return CSV.reader(self.spark).schema(df.schema).load(self.path)

    def earlier_folders(self) -> list[str]:
        """List the folders of replaced or incomplete exports, which are safe to remove while no export is running."""
        names = files.list_names(self.spark, self._earlier, "*")
        return [
            f"{self._earlier}/{name}"
            for name in names
            if name.rpartition("-")[0] == self._name
        ]
