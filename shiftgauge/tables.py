"""Warehouse table definitions: schemas, constraints and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shiftgauge.kpis import (
    CSAT,
    ITEMS,
    KPI_NAMES,
    KPIS,
    REQUIRED_KPIS,
    RESOLUTION,
    TEAM_KPIS,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()

FACT_IDS = ("agent_id", "team_id", "channel_id", "date_id")
AGENT_DAY_KEY = ("agent_id", "date_id")
TEAM_DAY_KEY = ("team_id", "date_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Parquet does not enforce the constraints; `shiftgauge.plans.integrity` validates them.

    Attributes:
        keys: unique keys, each a tuple of column names.
        required: non-nullable columns.
        parents: dimensions referenced by foreign keys, each named after the dimension's key.
        max_lengths: maximum length of each string column, in characters.
        partition_by: the partition column.
        lineage: optional metadata columns that loaders store with the declared ones to track a
            row's source. Excluded from reads by default.
        revised_by: the merge key for upserting or deleting individual rows without rewriting
            their partition. Includes `partition_by`.
    """

    name: str
    columns: Mapping[str, DataType]
    keys: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple["Table", ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    lineage: Mapping[str, DataType] = field(default_factory=dict)
    revised_by: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    def schema(self, lineage: bool = False) -> StructType:
        columns = {**self.columns, **self.lineage} if lineage else self.columns
        return StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        )


def _define_dimension(name: str, columns: Mapping[str, DataType], **kwargs) -> Table:
    """Define a table with its first column as the primary key and no nullable columns."""
    return Table(
        name, columns, keys=(tuple(columns)[:1],), required=tuple(columns), **kwargs
    )


_FACT_COLUMNS = {
    **dict.fromkeys(FACT_IDS, BIGINT),
    **{kpi.name: kpi.data_type for kpi in KPIS},
}

# Dimensions

SERVICE_LINES = _define_dimension(
    "dim_service_lines",
    {"service_line_id": BIGINT, "service_line_name": TEXT},
    max_lengths={"service_line_name": 50},
)
CHANNELS = _define_dimension(
    "dim_channels",
    {"channel_id": BIGINT, "channel_name": TEXT, "direction": TEXT},
    max_lengths={"channel_name": 50, "direction": 10},
)
TEAMS = _define_dimension(
    "dim_teams",
    {
        "team_id": BIGINT,
        "service_line_id": BIGINT,
        "channel_id": BIGINT,
        "team_name": TEXT,
    },
    parents=(SERVICE_LINES, CHANNELS),
    max_lengths={"team_name": 100},
)
AGENTS = _define_dimension(
    "dim_agents",
    {"agent_id": BIGINT, "team_id": BIGINT, "agent_name": TEXT, "hire_date": DATE},
    parents=(TEAMS,),
    max_lengths={"agent_name": 100},
    lineage={"staff_no": BIGINT},
)
DATES = _define_dimension(
    "dim_date",
    {
        "date_id": BIGINT,
        "full_date": DATE,
        "day_of_week": INT,
        "week_num": INT,
        "month_num": INT,
        "quarter": INT,
    },
)
TARGETS = _define_dimension(
    "kpi_targets",
    {
        "target_id": BIGINT,
        "channel_id": BIGINT,
        "kpi_name": TEXT,
        "target_value": DecimalType(8, 2),
        "amber_limit": DecimalType(8, 2),
        "higher_is_better": FLAG,
    },
    parents=(CHANNELS,),
)

# Facts and their rollup

FACTS = Table(
    "fact_daily_metrics",
    {"metric_id": BIGINT, **_FACT_COLUMNS},
    keys=(("metric_id",), AGENT_DAY_KEY),
    required=("metric_id", *FACT_IDS, *(kpi.name for kpi in REQUIRED_KPIS)),
    parents=(AGENTS, TEAMS, CHANNELS, DATES),
    partition_by="date_id",
    lineage={"version_ts": TIME, "event_id": BIGINT, "row_id": BIGINT},
    revised_by=AGENT_DAY_KEY,
)
TEAM_DAYS = Table(
    "agg_team_daily",
    {
        "team_id": BIGINT,
        "date_id": BIGINT,
        **{kpi.team_name: kpi.team_type for kpi in TEAM_KPIS},
    },
    keys=(TEAM_DAY_KEY,),
    required=(*TEAM_DAY_KEY, ITEMS.team_name),
    parents=(TEAMS, DATES),
    partition_by="date_id",
    lineage={"agent_count": BIGINT, "last_row_id": BIGINT, "merge_action": TEXT},
    revised_by=TEAM_DAY_KEY,
)

# Model outputs

ANOMALIES = Table(
    "fact_kpi_anomalies",
    {
        "team_id": BIGINT,
        "date_id": BIGINT,
        "kpi_name": TEXT,
        "anomaly_score": DecimalType(8, 4),
        "is_anomaly": FLAG,
        "detected_at": TIME,
    },
    keys=((*TEAM_DAY_KEY, "kpi_name"),),
    required=(*TEAM_DAY_KEY, "kpi_name", "anomaly_score", "is_anomaly", "detected_at"),
    parents=(TEAMS, DATES),
)
AGENT_RISK = Table(
    "fact_agent_risk",
    {
        "agent_id": BIGINT,
        "scored_date": DATE,
        "scored_days": BIGINT,
        "risk_score": DecimalType(5, 4),
        "risk_flag": FLAG,
        "top_risk_factor": TEXT,
        "scored_at": TIME,
    },
    keys=(("agent_id",),),
    required=("agent_id", "scored_date", "risk_score", "risk_flag", "scored_at"),
    parents=(AGENTS,),
)
PREDICTIONS = Table(
    "agg_team_predictions",
    {
        "team_id": BIGINT,
        "predicted_kpi": TEXT,
        "prediction_date": DATE,
        "predicted_value": DecimalType(18, 4),
        "lower_bound": DecimalType(18, 4),
        "upper_bound": DecimalType(18, 4),
        "generated_at": TIME,
    },
    keys=(("team_id", "predicted_kpi", "prediction_date"),),
    required=(
        "team_id",
        "predicted_kpi",
        "prediction_date",
        "predicted_value",
        "generated_at",
    ),
    parents=(TEAMS,),
)

RUN_LOG = Table(
    "run_log",
    {
        "log_id": BIGINT,
        "run_date": DATE,
        "job_name": TEXT,
        "status": TEXT,
        "rows_loaded": INT,
        "error_message": TEXT,
        "duration_secs": INT,
        "logged_at": TIME,
    },
    keys=(("log_id",),),
    required=("log_id", "run_date", "job_name", "status", "logged_at"),
    max_lengths={"job_name": 100, "status": 20, "error_message": 1_000},
)

DIMENSIONS = (SERVICE_LINES, CHANNELS, TEAMS, AGENTS, DATES)

# The star schema in dependency order: parent tables first.
STAR_SCHEMA = (
    *DIMENSIONS,
    FACTS,
    TEAM_DAYS,
    ANOMALIES,
    AGENT_RISK,
    PREDICTIONS,
    RUN_LOG,
)

# Raw feeds. Foreign keys may be invalid, and KPIs are still unparsed strings.

LANDING_ROWS = Table(
    "landing_rows",
    {
        "row_id": BIGINT,
        "file_path": TEXT,
        "landed_at": TIME,
        **dict.fromkeys(FACT_IDS, BIGINT),
        **dict.fromkeys(KPI_NAMES, TEXT),
    },
)
# Extra columns on rows read from files. `line_order` is unique, increasing within a file, and
# negative, so it can replace a missing `row_id` without colliding with a real one.
LINE_ORDER = "line_order"
RAW_RECORD_COLUMNS = {"line_no": BIGINT, "sent_text": TEXT}

EVENTS = Table(
    "metric_events",
    {
        "event_id": BIGINT,
        "event_ts": TIME,
        "received_at": TIME,
        **dict.fromkeys(FACT_IDS, BIGINT),
        "payload": TEXT,
    },
)
INTAKE = Table(
    "agent_intake",
    {
        "intake_id": BIGINT,
        "staff_no": BIGINT,
        "agent_name": TEXT,
        "hire_date": TEXT,
        "team_id": BIGINT,
    },
)

# Metadata, staging and quarantine tables

LAST_METRIC_ID = Table("last_metric_id", {"metric_id": BIGINT, "free_until": BIGINT})
DASHBOARD_PAGES = Table(
    "dashboard_pages",
    {"edition": TEXT, "page": TEXT, "row_count": BIGINT, "published_at": TIME},
)
STAGED_FACTS = Table(
    "staged_facts", {"row_id": BIGINT, "file_path": TEXT, **_FACT_COLUMNS}
)
REJECTED_ROWS = Table(
    "rejected_landing_rows",
    {**LANDING_ROWS.columns, **RAW_RECORD_COLUMNS, "reason": TEXT, "load_id": TEXT},
    partition_by="file_month",
    lineage={"record_key": TEXT, "file_month": BIGINT},
    revised_by=("record_key", "file_month"),
)
REJECTED_EVENTS = Table(
    "rejected_events",
    {**EVENTS.columns, "reason": TEXT, "received_date_id": BIGINT},
    partition_by="received_date_id",
)
REJECTED_INTAKE = Table("rejected_intake", {**INTAKE.columns, "reason": TEXT})

# Tables that a load upserts into.
LOADED_TABLES = (FACTS, TEAM_DAYS, REJECTED_ROWS)

# Tables maintained by streaming queries

EVENT_HISTORY = Table(
    "event_history",
    {"event_id": BIGINT, "event_ts": TIME, **_FACT_COLUMNS},
    partition_by="date_id",
)
OPEN_ALERTS = Table(
    "open_risk_alerts",
    {
        **dict.fromkeys(FACT_IDS, BIGINT),
        "event_id": BIGINT,
        **{kpi.name: kpi.data_type for kpi in (RESOLUTION, CSAT)},
    },
    partition_by="date_id",
    revised_by=AGENT_DAY_KEY,
)
LIVE_RISK_SCORES = Table(
    "live_risk_scores",
    {
        "agent_id": BIGINT,
        "date_id": BIGINT,
        "event_id": BIGINT,
        "rule_label": INT,
        "risk_probability": DOUBLE,
        "risk_flag": FLAG,
    },
    partition_by="date_id",
    lineage={"event_ts": TIME},
    revised_by=AGENT_DAY_KEY,
)
FORECAST_BREACHES = Table(
    "live_forecast_breaches",
    {
        "team_id": BIGINT,
        "full_date": DATE,
        "kpi_name": TEXT,
        "live_value": DecimalType(12, 2),
        "lower_bound": DecimalType(18, 4),
        "upper_bound": DecimalType(18, 4),
        "side": TEXT,
    },
    partition_by="full_date",
    revised_by=("team_id", "full_date", "kpi_name"),
)
AGENT_BOARD = Table(
    "live_agent_board",
    {
        "agent_id": BIGINT,
        "date_id": BIGINT,
        "team_id": BIGINT,
        "event_ts": TIME,
        **{kpi.name: kpi.data_type for kpi in REQUIRED_KPIS},
        "reported_days": BIGINT,
        "total_items": BIGINT,
    },
    partition_by="agent_bucket",
    lineage={"applied_batch_id": BIGINT, "agent_bucket": BIGINT},
    revised_by=("agent_id", "agent_bucket"),
)
SEEN_EVENTS = Table(
    "seen_events",
    {"event_id": BIGINT, "received_date_id": BIGINT},
    partition_by="received_date_id",
)
FEED_HEALTH = Table(
    "hourly_feed_health",
    {
        "hour_start": TIME,
        "delivery_count": BIGINT,
        "event_count": BIGINT,
        "late_count": BIGINT,
        "early_count": BIGINT,
        "max_delay_secs": DOUBLE,
    },
    partition_by="day_bucket",
    lineage={"applied_batch_id": BIGINT, "day_bucket": BIGINT},
    revised_by=("hour_start", "day_bucket"),
)
