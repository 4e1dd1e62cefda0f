"""Incremental Parquet tables where each job run or micro-batch appends one partition.

The partition ``NAME/load_no=N`` becomes visible once version N of the job's output is published, so
a load commits atomically across all its tables. The job that owns a table defines the query for its
current rows, and compacts the table by writing those rows as a new load marked ``COMPLETE``.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame

from rolesieve.operators.frames import union_by_name
from rolesieve.sources.outputs import Output, OutputVersion
from rolesieve.sources.storage import HadoopPath, literal_path, read_parquet

LOAD_COLUMN = "load_no"
# Report key that marks a load as a full snapshot, so earlier loads are skipped.
COMPLETE = "complete"


def get_current_loads(output: Output, draft: OutputVersion | None = None) -> list[int]:
    """Return published load numbers from the latest full snapshot onward, then the ``draft``."""
    load_numbers = []
    for version in chain([draft] if draft else [], output.history()):
        load_numbers.append(version.number)
        if version.report.get(COMPLETE):
            break
    return load_numbers[::-1]


class IncrementalTable:
    """A table made up of the given loads' partitions, defaulting to ``get_current_loads``."""

    def __init__(self, output: Output, name: str, loads: Sequence[int] | None = None):
        self._spark = output.spark
        self._path = f"{output.path}/{name}"
        load_numbers = get_current_loads(output) if loads is None else loads
        self.loads = [
            n
            for n in load_numbers
            if HadoopPath(self._spark, self._partition(n)).exists()
        ]

    def read(self) -> DataFrame:
        """Read all rows with their ``load_no``, using the latest partition's schema."""
        if not self.loads:
            raise FileNotFoundError(f"Nothing has been loaded into {self._path}")
        reader = self._spark.read.schema(self._newest().schema).option(
            "basePath", self._path
        )
        return reader.parquet(*(literal_path(self._partition(n)) for n in self.loads))

    def append(self, draft: OutputVersion, df: DataFrame) -> DataFrame:
        """Write the draft's partition, including all existing table columns, and read it back."""
        if self.loads:
            df = union_by_name([self._newest().limit(0), df])
        df.write.parquet(path := self._partition(draft.number))
        return read_parquet(self._spark, path, schema=df.schema)

    def _newest(self) -> DataFrame:
        return read_parquet(self._spark, self._partition(self.loads[-1]))

    def _partition(self, load_number: int) -> str:
        return f"{self._path}/{LOAD_COLUMN}={load_number}"
