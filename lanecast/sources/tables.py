"""Input table schemas, with batch and streaming readers."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanecast.errors import JobError, SchemaError
from lanecast.sources import files

# Columns reported by a station, in CSV export order.
SOURCE_COLUMNS = {
    "holiday": "string",
    "temp": "double",
    "rain_1h": "double",
    "snow_1h": "double",
    "clouds_all": "int",
    "weather_main": "string",
    "weather_description": "string",
    "date_time": "timestamp_ntz",
    "traffic_volume": "bigint",
}
NUMERIC_COLUMNS = ("temp", "rain_1h", "snow_1h", "clouds_all", "traffic_volume")
LABEL_COLUMNS = ("weather_main", "weather_description")
TEXT_COLUMNS = ("holiday", *LABEL_COLUMNS)
STATION_TIME = ("station_id", "date_time")

# Maps each declared type to the stored types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint", "bigint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "timestamp_ntz": ("timestamp",),
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named ``<name>.parquet`` in the data directory."""

    name: str
    columns: dict[str, str]

    @property
    def file_name(self) -> str:
        """The table's file or directory name within the data directory."""
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.file_name}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. Raises ``SchemaError`` listing every mismatch."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: " + "; ".join(mismatches))
        return df.select(
            *(
                name if actual_types[name] == dtype else col(name).cast(dtype)
                for name, dtype in self.columns.items()
            )
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table and validate it against the declared schema."""
        if not files.exists(spark, self.path(data_dir)):
            raise JobError(f"{data_dir} has no table {self.file_name}")
        return self.conform(spark.read.parquet(self.path(data_dir)))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # The file source only accepts a single file through a glob pattern, which also matches a directory.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
        reader = spark.readStream.schema(to_ddl(self.columns)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(f"{escaped_dir}/{{{self.file_name}}}")


READINGS = InputTable(
    "readings",
    {
        "ingest_seq": "bigint",
        "station_id": "bigint",
        **SOURCE_COLUMNS,
        "received_at": "timestamp_ntz",
    },
)
FEED_LINES = InputTable(
    "feed_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "station_id": "bigint",
        "received_at": "timestamp_ntz",
        "raw_line": "string",
    },
)
FORECAST_REQUESTS = InputTable(
    "forecast_requests",
    {
        "request_id": "bigint",
        "station_id": "bigint",
        "requested_at": "timestamp_ntz",
        "target_date": "date",
        "target_hour": "int",
        "is_holiday": "boolean",
        "weather_label": "string",
        "weather_desc": "string",
        "temp_c": "double",
        "rain_1h": "double",
        "snow_1h": "double",
        "clouds_all": "int",
        "lag_1h": "int",
        "lag_24h": "int",
        "lag_168h": "int",
        "roll_3h": "int",
        "roll_24h": "int",
    },
)
FORECAST_LOG = InputTable(
    "forecast_log",
    {
        "forecast_id": "bigint",
        "station_id": "bigint",
        "model_name": "string",
        "date_time": "timestamp_ntz",
        "issued_at": "timestamp_ntz",
        "prediction": "double",
    },
)
FORM_OPTIONS = InputTable(
    "form_options",
    {"option_label": "string", "form_field": "string", "category": "string"},
)
EVENTS = InputTable("events", {"ts": "timestamp_ntz", "event_type": "string"})
