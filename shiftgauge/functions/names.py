"""Column expressions for landing paths, channel folders and other name lookups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftgauge.functions.dates import ISO_DATE
from shiftgauge.kpis import CHANNEL_FOLDERS, FOLDERS

_LANDING_PATH_PATTERN = rf"^({'|'.join(FOLDERS)})/({ISO_DATE})\.csv\z"


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up the key in a constant mapping; return null if it is not found."""
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.try_element_at(map_col, key)


def channel_folder(channel_name: Column) -> Column:
    """Return the landing folder for one of the four channel families, or null if unknown."""
    return lookup(channel_name, CHANNEL_FOLDERS)


def landing_path(folder: Column, day: Column) -> Column:
    """Build the canonical landing path for a folder and date: `<folder>/<yyyy-MM-dd>.csv`."""
    return F.concat(folder, F.lit("/"), day.cast("string"), F.lit(".csv"))


def path_date(path: Column) -> Column:
    """Extract the date from a canonical landing path; null if the path or date is invalid."""
    return F.nullif(
        F.regexp_extract(path, _LANDING_PATH_PATTERN, 2), F.lit("")
    ).try_cast("date")


def path_folder(path: Column) -> Column:
    """Extract the top-level folder from a path."""
    return F.substring_index(path, "/", 1)


def team_name(line_name: Column, channel_name: Column, direction: Column) -> Column:
    """Format a team's display name, such as `Billing - Chat Inbound`."""
    return F.format_string("%s - %s %s", line_name, channel_name, direction)


def column_value_by_name(name: Column, columns: Iterable[str]) -> Column:
    """Return the value of the column in `columns` whose name matches `name`."""
    return F.coalesce(*[F.when(name == column, F.col(column)) for column in columns])
