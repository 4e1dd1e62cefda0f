"""Versioned job outputs that are published atomically and never overwritten in place.

Each job run writes a new numbered subfolder and commits it by adding a small report file. Readers
use the latest subfolder that has a report, so an interrupted job does not affect them. Cleanup of
earlier versions is left to the storage retention policy. Each output assumes a single writer.
"""

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rolesieve.session import map_concurrently
from rolesieve.sources.csv_tables import read_exact_csv, write_csv
from rolesieve.sources.scratch import create_scratch_folder
from rolesieve.sources.storage import HadoopPath, literal_path, read_parquet

REPORT_FILE = "_REPORT.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputVersion:
    """The output of one job run: its tables, their schemas and the reported metrics."""

    spark: SparkSession
    path: str
    number: int
    report: dict
    schemas: dict[str, StructType] = field(default_factory=dict)
    formats: dict[str, str] = field(default_factory=dict)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table as ``parquet`` or ``csv`` and read it back."""
        writers = {"parquet": self.write_parquet, "csv": self.write_csv}
        if file_format not in writers:
            raise ValueError(
                f"The format must be {' or '.join(writers)}, not {file_format}"
            )
        return writers[file_format](name, df, partition_by=partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a table using its recorded schema and file format."""
        readers = {"parquet": self.parquet, "csv": self.csv, "json": self.json}
        return readers[self.formats.get(name, "parquet")](name)

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.path_of(name))
        self.schemas[name] = df.schema
        return self.parquet(name)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        byte_order_mark: bool = False,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table as CSV and read it back. Empty strings are read back as null."""
        write_csv(df, self.path_of(name), byte_order_mark, partition_by)
        self.schemas[name], self.formats[name] = df.schema, "csv"
        return self.csv(name)

    def write_csv_tables(
        self, tables: Mapping[str, DataFrame], byte_order_mark: bool = False
    ) -> None:
        """Write several CSV tables concurrently."""
        map_concurrently(
            self.spark,
            lambda name: self.write_csv(name, tables[name], byte_order_mark),
            tables,
        )

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write a table as JSON Lines, including null fields."""
        df.write.json(self.path_of(name), ignoreNullFields=False)
        self.schemas[name], self.formats[name] = df.schema, "json"

    def parquet(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path_of(name), schema=self.schemas[name])

    def csv(self, name: str) -> DataFrame:
        """Read a CSV table with its recorded schema, failing on any header mismatch."""
        return read_exact_csv(self.spark, self.path_of(name), self.schemas[name])

    def json(self, name: str) -> DataFrame:
        return self.spark.read.json(
            literal_path(self.path_of(name)), self.schemas[name]
        )


class Output:
    """The folder that holds all versions of one job's output."""

    def __init__(
        self, spark: SparkSession, path: str, tags: Mapping[str, object] | None = None
    ):
        """``tags`` are added to the report of every version published through this object."""
        self.spark = spark
        self.path = path.rstrip("/")
        self._tags = dict(tags or {})

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Output":
        """Create a temporary output that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    def path_of(self, version_number: int) -> str:
        """Return the folder path of a version."""
        return f"{self.path}/v{version_number:08d}"

    def history(self) -> Iterator[OutputVersion]:
        """Yield the published versions, newest first."""
        for version_number in self._numbers():
            report_path = HadoopPath(
                self.spark, f"{self.path_of(version_number)}/{REPORT_FILE}"
            )
            if report_path.exists():
                metadata = json.loads(report_path.read_text())
                schemas = {
                    k: StructType.fromJson(v) for k, v in metadata["schemas"].items()
                }
                version_args = (
                    metadata["report"],
                    schemas,
                    metadata.get("formats", {}),
                )
                yield OutputVersion(
                    self.spark,
                    self.path_of(version_number),
                    version_number,
                    *version_args,
                )

    def latest(self) -> OutputVersion | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(self.history(), None)

    def current(self) -> OutputVersion:
        """Return the latest published version, or raise ``FileNotFoundError`` if there is none."""
        if version := self.latest():
            return version
        raise FileNotFoundError(f"No finished output under {self.path}")

    @contextmanager
    def publish(self) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and publish it if the block exits without an error."""
        version_number = next(self._numbers(), 0) + 1
        version = OutputVersion(
            self.spark, self.path_of(version_number), version_number, dict(self._tags)
        )
        HadoopPath(self.spark, version.path).create_folder()
        yield version
        schemas = {name: schema.jsonValue() for name, schema in version.schemas.items()}
        metadata = {
            "report": version.report,
            "formats": version.formats,
            "schemas": schemas,
        }
        report_path = HadoopPath(self.spark, version.path_of(REPORT_FILE))
        report_path.create_text(json.dumps(metadata, indent=2) + "\n")
        log.info("Published %s: %s", version.path, version.report)

    def _numbers(self) -> Iterator[int]:
        """Return all version numbers, including unpublished ones, newest first."""
        names = HadoopPath(self.spark, self.path).child_names()
        return (int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{8}", name))
