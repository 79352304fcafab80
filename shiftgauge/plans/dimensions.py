"""Build and extend the dimension tables."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.functions.dates import calendar_columns, parse_iso_date
from shiftgauge.functions.logic import first_matching_label
from shiftgauge.functions.names import channel_folder, team_name
from shiftgauge.kpis import CHANNEL_FOLDERS, DIRECTIONS
from shiftgauge.operators.constraints import look_up_parents, find_violations
from shiftgauge.operators.merge import get_latest_records
from shiftgauge.tables import AGENTS

# Channel IDs are assigned in this order, starting at 1.
STANDARD_CHANNELS = tuple(product(CHANNEL_FOLDERS, DIRECTIONS))


def build_calendar(spark: SparkSession, start_date: date, num_days: int) -> DataFrame:
    """Build the date dimension for `num_days` days starting at `start_date`."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(*calendar_columns(day))


def build_missing_calendar_days(
    dates: DataFrame, agents: DataFrame, days_ahead: int = 7
) -> DataFrame:
    """Build the missing date dimension rows to cover all hire dates and the forecast horizon."""
    known_dates = dates.select("full_date").union(agents.select("hire_date"))
    date_range = known_dates.agg(
        F.sequence(
            F.min("full_date"), F.date_add(F.max("full_date"), days_ahead)
        ).alias("days")
    )
    all_dates = date_range.select(F.explode("days").alias("full_date"))
    missing_dates = all_dates.join(dates, "full_date", "left_anti")
    return missing_dates.select(*calendar_columns(F.col("full_date")))


def build_channels(spark: SparkSession) -> DataFrame:
    """Build the channel dimension with an inbound and an outbound row per channel name."""
    return spark.range(1, numPartitions=1).select(_explode_channels())


def build_teams(service_lines: DataFrame) -> DataFrame:
    """Build one team per service line and channel. Service line IDs must start at 1."""
    service_line_id = F.col("service_line_id")
    channel_id = F.col("channel_id")
    name = team_name(
        F.col("service_line_name"), F.col("channel_name"), F.col("direction")
    )
    return service_lines.select("*", _explode_channels()).select(
        ((service_line_id - 1) * len(STANDARD_CHANNELS) + channel_id).alias("team_id"),
        service_line_id,
        channel_id,
        name.alias("team_name"),
    )


def _explode_channels() -> Column:
    channels = [
        F.struct(
            F.lit(channel_id).cast("bigint").alias("channel_id"),
            F.lit(channel_name).alias("channel_name"),
            F.lit(direction).alias("direction"),
        )
        for channel_id, (channel_name, direction) in enumerate(
            STANDARD_CHANNELS, start=1
        )
    ]
    return F.inline(F.array(*channels))


def build_roster(agents: DataFrame, teams: DataFrame, channels: DataFrame) -> DataFrame:
    """Enrich agents with their current team's name, channel and landing folder."""
    roster = agents.join(teams.drop("service_line_id"), "team_id").join(
        channels, "channel_id"
    )
    return roster.withColumn("folder", channel_folder(F.col("channel_name")))


def find_intake_errors(intake: DataFrame) -> DataFrame:
    """Return one row per intake row and `problem` that excludes it from the agent dimension."""
    return find_violations(intake, _build_intake_rules(), "problem").select(
        "intake_id", "problem", "staff_no"
    )


def validate_intake(intake: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Add the first rejection `reason` to each intake row, or null if the row is valid.

    If `teams` is given, `team_id` must reference one of its rows.
    """
    df, rules = intake, _build_intake_rules()
    if teams is not None:
        df, fk_violations = look_up_parents(intake, {"team_id": teams})
        rules |= {
            "missing_team": F.col("team_id").isNull(),
            "unknown_team": fk_violations["team_id"],
        }
    return df.select(*intake.columns, first_matching_label(rules).alias("reason"))


def get_latest_hires(validated_intake: DataFrame) -> DataFrame:
    """Return the latest valid submission per `staff_no`, with a trimmed name and parsed date."""
    latest = get_latest_records(
        validated_intake.filter(F.col("reason").isNull()), ["staff_no"], ["intake_id"]
    )
    return latest.select(
        "staff_no",
        "team_id",
        F.trim("agent_name").alias("agent_name"),
        parse_iso_date(F.trim("hire_date")).alias("hire_date"),
    )


def _build_intake_rules() -> dict[str, Column]:
    name, hire_date = (
        F.trim(F.coalesce(column, F.lit(""))) for column in ("agent_name", "hire_date")
    )
    return {
        "missing_staff_no": F.col("staff_no").isNull(),
        "missing_name": name == "",
        "long_name": F.length(name) > AGENTS.max_lengths["agent_name"],
        "missing_hire_date": hire_date == "",
        "bad_hire_date": (hire_date != "") & parse_iso_date(hire_date).isNull(),
    }
