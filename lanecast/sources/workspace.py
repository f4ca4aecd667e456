"""The output directory that jobs use to share results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanecast.errors import JobError
from lanecast.session import new_staging_path
from lanecast.sources import files

# Always overwrite the whole table and write a _SUCCESS marker, regardless of session defaults.
_TABLE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Use standard quoting and preserve whitespace and fractional seconds so that CSV files round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so each file is read by a single task.
MAX_ROWS_PER_CSV_FILE = 250_000


class Workspace:
    """Reads and writes named tables, reports and JSON documents under a root directory.

    Names are prefixed with their area: ``processed/``, ``models/``, ``reports/`` or ``quarantine/``.
    Saving to an existing name overwrites only that output. The root defaults to a new directory under
    ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_staging_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output exists, even if it is incomplete."""
        return files.exists(self.spark, self.path(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a directory, non-recursively."""
        return files.list_dir(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        """Return whether the named table is complete, based on its ``_SUCCESS`` marker."""
        return self.has(f"{name}/_SUCCESS")

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back. The partition column, if any, comes last."""
        df.write.options(**_TABLE_OPTIONS).parquet(
            self.path(name), mode="overwrite", partitionBy=partition_by
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def load(self, name: str) -> DataFrame:
        """Read a Parquet table. Raises ``JobError`` if it is missing or incomplete."""
        if not self.has_table(name):
            raise JobError(
                f"{self.root} has no complete table {name}; run the job that writes it first"
            )
        return self.spark.read.parquet(self.path(name))

    def save_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as a directory of CSV files, each with a header."""
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE).csv(
            self.path(name), mode="overwrite"
        )

    def save_report(
        self, name: str, summary_df: DataFrame, order: str | list[str]
    ) -> None:
        """Write a small summary, such as one row per model or feature, as a single sorted CSV file."""
        self.save_csv(name, summary_df.coalesce(1).sortWithinPartitions(order))

    def load_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the output of ``save_csv``, failing on any value or header that does not match the schema."""
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        return reader.csv(self.path(name), schema)

    def save_json(self, name: str, document: dict) -> None:
        """Write a JSON document."""
        files.write_json(self.spark, self.path(name), document)

    def load_json(self, name: str) -> dict:
        """Read a JSON document."""
        return files.read_json(self.spark, self.path(name))
