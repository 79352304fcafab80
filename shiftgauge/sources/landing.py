"""Read and write the landing zone: one CSV file with a header per channel folder and day.

Readers support two layouts: `<folder>/<yyyy-MM-dd>.csv`, as delivered by upstream systems, and
part files under `folder=<folder>/file_date=<yyyy-MM-dd>/`, as written by Spark.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.functions.dates import to_utc_ntz
from shiftgauge.kpis import FOLDERS, KPI_NAMES
from shiftgauge.operators.execution import broadcast_if_small, repartition_by_key
from shiftgauge.sources import files
from shiftgauge.sources.csv_records import (
    TEXT_OPTIONS,
    parse_csv_records,
    add_line_metadata,
)
from shiftgauge.tables import FACT_IDS, LINE_ORDER

FILE_COLUMNS = (*FACT_IDS, *KPI_NAMES)
ROWS_PER_PART_FILE = 250_000

# RFC 4180, preserving leading and trailing whitespace in cells.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_landing_files(
    spark: SparkSession,
    root: str,
    days: Collection[date] | None = None,
    folders: Collection[str] = FOLDERS,
) -> DataFrame:
    """Read the files for `days` (all days by default) and parse them with `parse_landing_rows`.

    Missing files are skipped, but `root` must exist.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"The landing folder {root} does not exist.")
    folder_glob = files.build_glob_alternation(folders)
    day_glob = "*" if days is None else files.build_glob_alternation(days)
    patterns = (
        f"{root}/{folder_glob}/{day_glob}.csv",
        f"{root}/folder={folder_glob}/file_date={day_glob}",
    )
    matched_patterns = [pattern for pattern in patterns if files.exists(spark, pattern)]
    return parse_landing_rows(
        add_line_metadata(spark.read.text(matched_patterns, **TEXT_OPTIONS))
    )


def stream_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from CSV files under `root`, to pass to `parse_landing_rows` per micro-batch."""
    reader = spark.readStream.options(**files.UNLIMITED_FILE_AGE_OPTIONS)
    return add_line_metadata(reader.text(root, pathGlobFilter="*.csv", **TEXT_OPTIONS))


def parse_landing_rows(lines: DataFrame) -> DataFrame:
    """Return one row per record from `parse_csv_records`, with typed IDs and KPIs as strings.

    Columns are resolved by name from each file's header, and missing columns are null. IDs may end
    in `.0`. `row_id` and `landed_at` are optional; without them, versions are ordered by file
    modification time and line order. Each row also includes its `line_no`, the raw record in
    `sent_text` and any parse error in `defect`.
    """
    records = parse_csv_records(
        lines, ("row_id", "landed_at", *FILE_COLUMNS), required=FACT_IDS
    )

    def parse_bigint(name: str) -> Column:
        text = f"trim(cells.{name})"
        digits = (
            f"if(contains({text}, '.'), regexp_replace({text}, '[.]0*$', ''), {text})"
        )
        return F.expr(f"try_cast({digits} AS BIGINT) AS {name}")

    landed_at = F.col("cells.landed_at").try_cast("timestamp_ntz")
    return records.select(
        parse_bigint("row_id"),
        _extract_landing_path(F.col("file")).alias("file_path"),
        F.coalesce(landed_at, to_utc_ntz(F.col("modified_at"))).alias("landed_at"),
        *map(parse_bigint, FACT_IDS),
        *[F.expr(f"nullif(cells.{name}, '') AS {name}") for name in KPI_NAMES],
        (F.col("serial_no") - 2**62).alias(LINE_ORDER),
        "line_no",
        F.col("text").alias("sent_text"),
        "defect",
    )


def write_landing_files(
    df: DataFrame, root: str, piece_rows: int = ROWS_PER_PART_FILE
) -> None:
    """Write CSV partitioned by `folder` and `file_date`, overwriting only the affected partitions.

    Rows are counted per partition first, and large partitions are salted into part files of about
    `piece_rows` rows so that they can be written and read in parallel.
    """
    partition_cols = ["folder", "file_date"]
    file_counts = df.groupBy(*partition_cols).agg(
        F.ceil(F.count("*") / piece_rows).alias("pieces")
    )
    salted = df.join(
        broadcast_if_small(file_counts), partition_cols, "left"
    ).withColumn("piece", F.pmod(F.xxhash64(*df.columns), F.col("pieces")))
    (
        repartition_by_key(salted, *partition_cols, "piece")
        .select(*df.columns)
        .write.partitionBy(*partition_cols)
        .options(
            **_CSV_WRITE_OPTIONS,
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=2 * piece_rows,
        )
        .mode("overwrite")
        .csv(root)
    )


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read exported facts as strings, plus `folder` and `file_date`, using a fixed schema."""
    schema = (
        "".join(f"{name} string, " for name in FILE_COLUMNS)
        + "folder string, file_date date"
    )
    return (
        spark.read.options(**_CSV_OPTIONS, enforceSchema=False).schema(schema).csv(root)
    )


def _extract_landing_path(path: Column) -> Column:
    """Normalize a single-file or part-file path to `<folder>/<date>.csv`."""
    partition_dir = F.substring_index(F.substring_index(path, "/folder=", -1), "/", 2)
    normalized_path = F.concat(
        F.replace(partition_dir, F.lit("file_date=")), F.lit(".csv")
    )
    single_file_path = F.substring_index(path, "/", -2)
    return F.when(partition_dir.contains("/file_date="), normalized_path).otherwise(
        single_file_path
    )
