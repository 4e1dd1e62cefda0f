"""File inventory and size statistics for a delivered directory tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.csv_text import leading_lines_pattern
from rolesieve.operators.csv_files import parse_files
from rolesieve.operators.frames import union_by_name
from rolesieve.sources.folders import Folder, file_name

PREVIEW_RECORDS = 5


def build_file_inventory(
    delivery: Folder, preview_records: int = PREVIEW_RECORDS
) -> DataFrame:
    """List all files in the delivery's subfolders, with each CSV's header and preview dimensions.

    Only the start of each CSV is read, regardless of file size. Unreadable files are flagged
    without failing the job.
    """
    files_df = delivery.listing().filter(F.col("file_path").contains("/"))
    listing_df = files_df.select(
        "file_path",
        F.substring_index("file_path", "/", 1).alias("folder"),
        file_name().alias("file_name"),
        F.col("file_path").rlike(r"(?i)\.csv\z").alias("is_csv"),
    )
    leading_lines_df = delivery.read(
        listing_df.filter("is_csv"), up_to=leading_lines_pattern(preview_records + 1)
    )
    previews_df = parse_files(leading_lines_df, preview_records).select(
        *listing_df.columns,
        F.isnull("error").alias("readable"),
        F.array_join("header", ",").alias("header"),
        F.array_size("header").alias("n_columns"),
        F.array_size("records").alias("preview_rows"),
    )
    return union_by_name([previews_df, listing_df.filter(~F.col("is_csv"))])


def summarize_file_sizes(delivery: Folder) -> DataFrame:
    """Aggregate file counts and sizes by folder (at any depth) and lowercase ``extension``.

    The root folder and a missing extension are empty strings. Ties for ``largest_file`` are broken
    by path. Use this to detect small-file problems or files that are too large to read.
    """
    files_df = delivery.described(delivery.listing())
    folder = F.regexp_replace("file_path", r"/?[^/]*\z", "").alias("folder")
    extension = F.lower(F.regexp_extract(file_name(), r"(?s).\.([^.]*)\z", 1)).alias(
        "extension"
    )
    return files_df.groupBy(folder, extension).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("n_bytes") == 0).alias("n_empty"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min_by(file_name(), F.struct(-F.col("n_bytes"), "file_path")).alias(
            "largest_file"
        ),
        F.max("n_bytes").alias("largest_bytes"),
    )


def filter_csv_files(files_df: DataFrame, subfolder: str = "") -> DataFrame:
    """Filter to ``*.csv`` files directly under ``subfolder``, which defaults to the root."""
    prefix = f"{subfolder}/" if subfolder else ""
    is_direct_child = F.col("file_path") == F.concat(F.lit(prefix), file_name())
    return files_df.filter(is_direct_child & F.col("file_path").endswith(".csv"))
