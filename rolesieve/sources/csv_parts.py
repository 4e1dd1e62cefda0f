"""Reader for multi-part CSV tables whose part files may have different headers.

Spark maps CSV columns by position, so the executors first read the headers into a DataFrame with
one row per file. All files are then read in one scan as positional string columns, and each row's
fields are resolved against its file's header. The query plan does not grow with the number of
distinct headers, and no list of files or headers is collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolesieve.functions.csv_text import leading_lines_pattern
from rolesieve.functions.expressions import quote_identifier, string_array
from rolesieve.operators.csv_files import parse_files
from rolesieve.operators.frames import (
    collect_at_most,
    create_literal_df,
    deduplicate_headers,
)
from rolesieve.sources.csv_tables import CSV_OPTIONS, try_parse_as
from rolesieve.sources.folders import Folder
from rolesieve.sources.scratch import materialize_with_metric
from rolesieve.sources.storage import HadoopPath, literal_path

# Spark's CSV parser rejects files with more columns than this.
MAX_COLUMNS = 20_480

# Metadata columns added to each row: its source file, and its unparseable values by column name.
SOURCE_FILE, MISFITS = "_source_file", "_misfits"

# Matches the files Spark reads: non-hidden files in the root or in partition folders like ``a=1``.
_PART_PATH_PATTERN = r"\A([^/.][^/]*=[^/]*/)*([^/._]|_[^/]*=)[^/]*(?<!\._COPYING_)\z"

# Maps a column name to a function that parses its raw string, returning null if it is invalid.
Parsers = Mapping[str, Callable[[Column], Column]]


class UnreadableHeaderError(ValueError):
    """Raised when a part file's header is malformed, so its columns cannot be identified."""


class CsvParts:
    """A CSV file with a header row, or a folder of part files, along with their ``headers``.

    Column name matching is sensitive to case and whitespace. If a header has duplicate names, the
    first is kept and the rest are suffixed with their position. A byte order mark is ignored, parts
    may be compressed, and an empty file has no header and no rows. A malformed header raises an
    error naming the file, because skipping the file would silently drop its rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._location = HadoopPath(spark, path)
        is_malformed = F.col("error") != "no_header"
        header_stats = F.struct(
            F.max(F.array_size("header")).alias("width"),
            F.when(F.min("header") == F.max("header"), F.min("header")).alias(
                "only_header"
            ),
            F.min(F.when(is_malformed, F.concat_ws(": ", "file_path", "error"))).alias(
                "damaged"
            ),
        )
        raw_headers_df = (
            self._part_headers() if self._location.is_folder() else self._file_header()
        )
        deduped_df = raw_headers_df.select(
            F.col("file_path"), _deduplicate_header().alias("header"), "error"
        )
        headers_df, (width, self._only_header, header_error) = materialize_with_metric(
            deduped_df, header_stats
        )
        if header_error:
            raise UnreadableHeaderError(
                f"Cannot read a header in {path}: {header_error}"
            )
        self.headers = headers_df.select(
            F.col("file_path").alias(SOURCE_FILE), "header"
        )
        self._fields = [f"_field_{i}" for i in range(width or 1)]
        schema = ", ".join(f"{name} string" for name in self._fields)
        self._scan = spark.read.options(multiLine=True, **CSV_OPTIONS).csv(
            literal_path(path), schema
        )
        self._in_paths = self._scan.columns[len(self._fields) :]

    def names(self) -> list[str]:
        """Return all column names in order of first appearance, with parts sorted by file name."""
        if (header_names := self._only_header) is None:
            positions_df = self.headers.select(
                SOURCE_FILE, F.posexplode("header").alias("at", "name")
            )
            first_seen_df = positions_df.groupBy("name").agg(
                F.min(F.struct(SOURCE_FILE, "at")).alias("first")
            )
            rows = collect_at_most(
                first_seen_df.orderBy("first"), MAX_COLUMNS, "columns"
            )
            header_names = [row.name for row in rows]
        return list(dict.fromkeys([*header_names, *self._in_paths]))

    def layouts(self, declared_columns: Sequence[str]) -> DataFrame:
        """Return ``headers`` with each file's ``absent`` and ``undeclared`` columns."""
        expected_columns = string_array(
            name for name in declared_columns if name not in self._in_paths
        )
        return self.headers.withColumns(
            {
                "absent": F.array_except(expected_columns, "header"),
                "undeclared": F.array_except("header", string_array(declared_columns)),
            }
        )

    def read(
        self,
        schema: StructType,
        parsers: Parsers | None = None,
        null_tokens: Sequence[str] = (),
    ) -> DataFrame:
        """Read the ``schema`` columns from all parts, followed by ``SOURCE_FILE`` and ``MISFITS``.

        Missing columns, empty fields and ``null_tokens`` are read as null. A value that fails its
        cast or custom parser also becomes null, and its raw string is recorded in ``MISFITS``.
        Names that differ only in case get an underscore appended.
        """
        values, error_entries = [], []
        for i, field in enumerate(schema):
            text = F.col(f"_text_{i}")
            text = F.when(~text.isin(list(null_tokens)), text) if null_tokens else text
            parser = (parsers or {}).get(field.name)
            value = (
                parser(text).cast(field.dataType)
                if parser
                else try_parse_as(text, field.dataType)
            )
            values.append(value)
            if parser or field.dataType.typeName() != "string":
                error_entries += [F.lit(field.name), F.when(value.isNull(), text)]
        error_map = F.create_map(*error_entries).cast("map<string,string>")
        parse_errors = F.map_filter(error_map, lambda _, text: text.isNotNull())
        names = deduplicate_headers([SOURCE_FILE, MISFITS, *schema.names])
        typed_df = self._texts(schema.names).select(*values, SOURCE_FILE, parse_errors)
        return typed_df.toDF(*names[2:], *names[:2])

    def _texts(self, names: Sequence[str]) -> DataFrame:
        """Select ``SOURCE_FILE`` and the named fields as strings, aliased ``_text_0`` and so on."""
        df = self._scan.withColumn(SOURCE_FILE, self._relative_path())
        if (header := self._only_header) is not None:
            cols_by_name = dict(zip(header, map(F.col, self._fields), strict=True))
            text_cols = [cols_by_name.get(name, F.lit(None)) for name in names]
        else:
            positions = F.transform(
                string_array(names), lambda name: F.array_position("header", name)
            )
            positions_df = self.headers.select(
                SOURCE_FILE, positions.cast("array<int>").alias("_places")
            )
            file_changed_error = F.raise_error(
                F.format_string("%s changed while it was read", SOURCE_FILE)
            )
            df = df.join(positions_df, SOURCE_FILE, "left").withColumns(
                {
                    "_places": F.coalesce("_places", file_changed_error),
                    "_fields": F.array(*self._fields),
                }
            )
            text_cols = [
                F.expr(f"get(_fields, _places[{i}] - 1)") for i in range(len(names))
            ]
        resolved_cols = (
            F.col(quote_identifier(n)) if n in self._in_paths else text
            for n, text in zip(names, text_cols)
        )
        aliased_cols = (
            text.cast("string").alias(f"_text_{i}")
            for i, text in enumerate(resolved_cols)
        )
        return df.select(SOURCE_FILE, *aliased_cols)

    def _relative_path(self) -> Column:
        """Convert Spark's encoded source file URI to the relative path used in folder listings."""
        depth = urlsplit(self._location.uri).path.rstrip("/").count("/")
        depth -= not self._location.is_folder()
        root_pattern = rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/"
        encoded_path = F.regexp_replace(
            self._scan.metadataColumn("_metadata")["file_path"], root_pattern, ""
        )
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

    def _part_headers(self) -> DataFrame:
        folder = Folder(self._spark, self._path)
        parts_df = folder.listing().filter(F.col("file_path").rlike(_PART_PATH_PATTERN))
        first_lines_df = folder.read(
            parts_df, up_to=leading_lines_pattern(1), unpack=True
        )
        return parse_files(first_lines_df, max_records=0)

    def _file_header(self) -> DataFrame:
        """Read a single file's header with Spark, so any file system Spark supports will work."""
        reader = self._spark.read.options(**CSV_OPTIONS | {"header": False})
        first_row = reader.csv(literal_path(self._path)).first()
        header_record = (
            self._path.rpartition("/")[2],
            first_row and [name or "" for name in first_row],
            None,
        )
        schema = "file_path string, header array<string>, error string"
        return create_literal_df(self._spark, [header_record], schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file or a folder of ``CsvParts``, matching columns by header name.

    Without a ``schema``, all columns from all parts are read as strings. Empty fields are null;
    ``NA`` and ``None`` remain strings unless they are listed in ``null_tokens``.
    """
    parts = CsvParts(spark, path)
    if schema is None:
        schema = StructType()
        for name in parts.names():
            schema.add(name, "string")
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return parts.read(schema, null_tokens=null_tokens).drop(SOURCE_FILE, MISFITS)


def _deduplicate_header() -> Column:
    def suffix_duplicate(name: Column, index: Column) -> Column:
        is_duplicate = F.array_position("header", name) <= index
        return F.when(is_duplicate, F.concat_ws("_", name, index + 1)).otherwise(name)

    has_duplicates = F.array_size(F.array_distinct("header")) < F.array_size("header")
    return F.when(has_duplicates, F.transform("header", suffix_duplicate)).otherwise(
        F.col("header")
    )
