"""The landing zone: one folder with a Parquet table for each raw source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from comarca import settings
from comarca.storage import filesystem


@dataclass(frozen=True)
class LandingZone:
    """Reader for the raw tables stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def contact_log(self) -> DataFrame:
        """Read the telephone questionnaire log, one row per answer."""
        return self._table("contact_log")

    def income_rows(self) -> DataFrame:
        """Read household income by municipality, district or census section and year, as strings."""
        return self._table("income_rows")

    def income_revisions(self) -> DataFrame:
        """Read the corrections and new income figures that were published later."""
        return self._table("income_revisions")

    def crime_lines(self) -> DataFrame:
        """Read the lines of each region's crime report."""
        return self._table("crime_lines")

    def archive(self, source: str) -> DataFrame:
        """Read the files delivered for `source` (contact, income or crime), one row per file."""
        files = self._table(f"{source}_files")
        num_partitions = settings.shuffle_partitions(self.spark)
        # Each row is a whole file to parse, so repartition if too few Parquet files limit parallelism.
        if (
            filesystem.count_input_files(files)
            < self.spark.sparkContext.defaultParallelism
        ):
            return files.repartition(num_partitions, "file_id")
        return files

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
