"""Parse CSV records from text lines, with the same results at any file or split size.

Spark's CSV reader either splits a file and breaks records at quoted newlines, or reads it in one
task, where an unclosed quote consumes the rest of the file. This module reads files as lines in
parallel and applies these rules:

- The first non-blank line of a file is its header. Blank lines between records are skipped.
- A line with an odd quote count is merged with the following lines through the next such line, if
  they form a strict RFC 4180 record of at most `MAX_RECORD_LINES` lines with as many cells as the
  header, and the first line does not already close another multiline record.
- Every other line is a single record. It is malformed if a quoted cell is not closed properly,
  or if it has more cells than the header.
"""

import csv
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.operators.execution import (
    FEW_ROWS,
    broadcast_if_within_limit,
    checkpoint,
    literal_frame,
    ensure_min_parallelism,
    repartition_by_key,
)

MAX_RECORD_LINES = 200
BLOCK_LINES = 20_000
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_QUOTED_CELL = '"(?:[^"]++|"")*+"'
_STRICT_CELL = rf'(?:{_QUOTED_CELL}|[^,"\r\n]*+)'
# In a single-line record, a quote inside an unquoted cell is treated as a literal character.
_LENIENT_CELL = rf'(?:{_QUOTED_CELL}|(?!")[^,]*+)'
# In a chain of overlapping multiline candidates, every other one is accepted. Beyond this lookback
# limit, which must be odd, their lines are treated as single-line records.
_MAX_RIVALS = 7
_MAX_HEADER_LENGTH = 65_536
_SPLIT_METADATA_SCHEMA = (
    "file string, split bigint, to_line_no bigint, lines_before_file bigint, header_no bigint, "
    "width int, positions array<int>, has_odd_lines boolean"
)


def add_line_metadata(text: DataFrame) -> DataFrame:
    """Return each line with its line ending and file metadata. Read `text` with `TEXT_OPTIONS`."""
    terminated = F.concat("value", F.lit("\n"))
    split_lines = F.regexp_extract_all(terminated, F.lit(r"([^\r\n]*+(?:\r\n?|\n))"))
    lines = F.when(F.col("value").contains("\r"), split_lines).otherwise(
        F.array(terminated)
    )
    return text.select(
        F.explode(lines).alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def parse_csv_records(
    lines: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Parse CSV records from `add_line_metadata` output covering whole files in scan order.

    Each record has `file`, `modified_at`, a 1-based `line_no`, a `serial_no` that increases across
    all files, the raw `text`, and `cells`: a struct of `columns` resolved by the file's header.
    `defect` is null, `malformed`, or `bad_header` for all lines of a file whose header is missing
    a `required` column.
    """
    indexed = checkpoint(lines.withColumn("mark", F.monotonically_increasing_id()))
    splits = _collect_split_metadata(indexed, columns)
    splits_df = broadcast_if_within_limit(
        literal_frame(lines.sparkSession, splits, _SPLIT_METADATA_SCHEMA), len(splits)
    )

    def add_line_numbers(df: DataFrame) -> DataFrame:
        line_no = F.col("mark") + F.col("to_line_no")
        numbered = df.join(splits_df, ["file", "split"]).withColumn("line_no", line_no)
        return numbered.drop("split", "mark", "to_line_no")

    is_small = sum(split["lines"] for split in splits) <= FEW_ROWS
    records = add_line_numbers(
        indexed if is_small else ensure_min_parallelism(indexed)
    ).filter("NOT has_odd_lines")
    if any(split["has_odd_lines"] for split in splits):
        records = records.unionByName(
            _merge_multiline_records(add_line_numbers(indexed).filter("has_odd_lines"))
        )

    line = F.col("line")
    position_exprs = {name: f"positions[{i}]" for i, name in enumerate(columns)}
    has_bad_header = F.expr(
        " OR ".join(f"{position_exprs[name]} < 0" for name in required)
    )
    is_malformed = (F.size("cells") > F.col("width")) | (
        line.contains('"') & ~_all_cells_match(line, _LENIENT_CELL)
    )
    named_cells = ", ".join(
        f"get(cells, {position_exprs[name]}) AS {name}" for name in columns
    )
    return (
        records.filter(
            _is_non_blank(line)
            & (has_bad_header | (F.col("line_no") > F.col("header_no")))
        )
        .withColumn("line", _strip_line_ending(line))
        .withColumn("cells", _split_cells(line))
        .select(
            "file",
            "modified_at",
            "line_no",
            (F.col("lines_before_file") + F.col("line_no")).alias("serial_no"),
            line.alias("text"),
            F.expr(f"struct({named_cells})").alias("cells"),
            F.when(has_bad_header, "bad_header")
            .when(is_malformed, "malformed")
            .alias("defect"),
        )
    )


def _collect_split_metadata(indexed: DataFrame, columns: Sequence[str]) -> list[dict]:
    """Collect each split's line number offset and its file's header metadata to the driver."""
    line = F.col("line")
    header_candidate = F.struct(
        "mark", F.left(line, F.lit(_MAX_HEADER_LENGTH)).alias("line")
    )
    summaries = indexed.groupBy("file", "split").agg(
        F.min("mark").alias("first_mark"),
        F.count("*").alias("lines"),
        F.collect_set(_has_odd_quote_count(line)).alias("parities"),
        F.min(F.when(_is_non_blank(line), header_candidate)).alias("opening"),
    )
    splits, total_lines = [], 0
    for file, split_rows in groupby(
        sorted(summaries.collect()), key=lambda summary: summary.file
    ):
        file_metadata = {
            "file": file,
            "lines_before_file": total_lines,
            "has_odd_lines": False,
        }
        file_splits = []
        for row in split_rows:
            offset = (
                total_lines - file_metadata["lines_before_file"] + 1 - row.first_mark
            )
            file_splits.append(
                {"split": row.split, "to_line_no": offset, "lines": row.lines}
            )
            total_lines += row.lines
            file_metadata["has_odd_lines"] |= any(row.parities)
            if row.opening and "header_no" not in file_metadata:
                header = [
                    name.strip("\ufeff ")
                    for name in next(csv.reader([row.opening.line]))
                ]
                file_metadata |= {
                    "header_no": row.opening.mark + offset,
                    "width": len(header),
                    "positions": [
                        header.index(name) if name in header else -1 for name in columns
                    ],
                }
        splits += [file_metadata | split for split in file_splits]
    return splits


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record, processing files in overlapping blocks.

    Each line with an odd quote count starts a new segment (`stretch`) within its block, so a
    multiline record consists of one full segment plus the first line of the next.
    """
    metadata_cols = [name for name in lines.columns if name not in ("line", "line_no")]
    line_no = F.col("line_no")
    overlap = (-MAX_RECORD_LINES, (_MAX_RIVALS + 1) * MAX_RECORD_LINES)
    blocks = F.sequence(
        *(F.floor((line_no + offset) / BLOCK_LINES) for offset in overlap)
    )
    block_window = Window.partitionBy("file", "block")
    segment_id = F.count_if(_has_odd_quote_count(F.col("line"))).over(
        block_window.orderBy("line_no")
    )
    segments = (
        repartition_by_key(
            lines.withColumn("block", F.explode(blocks)), "file", "block"
        )
        .withColumn("stretch", segment_id)
        .groupBy(*metadata_cols, "block", "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    )

    segment_window = block_window.orderBy("stretch")
    first_line = F.col("lines")[0]
    joined = F.col("joined")
    is_candidate = (F.size("lines") < MAX_RECORD_LINES) & (
        first_line["line_no"] > F.col("header_no")
    )
    closing_line = F.when(
        is_candidate & (F.col("stretch") > 0),
        F.lead(first_line["line"]).over(segment_window),
    )
    is_record = _all_cells_match(joined, _STRICT_CELL) & (
        F.size(_split_cells(joined)) == F.col("width")
    )
    is_accepted = F.lit(False)
    for lag_offset in range(_MAX_RIVALS, -1, -1):
        is_accepted = (
            F.lag("is_record", lag_offset, False).over(segment_window) & ~is_accepted
        )
    unmerged_lines = F.slice(
        "lines", F.col("lost_first").cast("int") + 1, F.size("lines")
    )
    records = F.when(
        F.col("is_taken"), F.array(first_line.withField("line", joined))
    ).otherwise(unmerged_lines)
    return (
        segments.withColumn("joined", _strip_line_ending(closing_line))
        .withColumn("joined", F.concat(F.array_join("lines.line", ""), joined))
        .withColumn("is_record", F.coalesce(is_record, F.lit(False)))
        .withColumn("is_taken", is_accepted)
        .withColumn("lost_first", F.lag("is_taken", 1, False).over(segment_window))
        .select(*metadata_cols, "block", F.inline(records))
        .filter(F.floor(line_no / BLOCK_LINES) == F.col("block"))
        .drop("block")
    )


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n\ufeff")) != ""


def _strip_line_ending(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r\n"))


def _has_odd_quote_count(line: Column) -> Column:
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count % 2 == 1


def _all_cells_match(record: Column, cell: str) -> Column:
    return record.rlike(rf"\A{cell}(?:,{cell})*+\z")


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unescaped).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED_CELL}|[^,]*+),")
    )
    unquoted_cells = F.when(record.contains('"'), F.transform(raw_cells, unquote))
    return unquoted_cells.otherwise(F.split(record, ","))
