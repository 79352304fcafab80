"""Validate rows against their table's declared constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.operators.constraints import look_up_parents, find_duplicate_keys
from shiftgauge.operators.reshape import union_all
from shiftgauge.tables import Table


class IntegrityError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def build_constraint_report(
    table: Table, df: DataFrame, parents: Mapping[str, DataFrame], lengths: bool = True
) -> DataFrame:
    """Return one row per table constraint with the number of rows that violate it."""
    joined, fk_violations = look_up_parents(df, parents)
    max_lengths = table.max_lengths if lengths else {}
    rules = {
        **{f"required({name})": F.col(name).isNull() for name in table.required},
        **{
            f"length({name})": F.length(name) > max_length
            for name, max_length in max_lengths.items()
        },
        **{f"known({name})": is_unknown for name, is_unknown in fk_violations.items()},
    }
    counts = [
        joined.agg(
            *[
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in rules.items()
            ]
        )
    ]
    for key in table.keys:
        duplicate_count = F.zeroifnull(F.sum("row_count")).alias(
            f"unique({', '.join(key)})"
        )
        counts.append(find_duplicate_keys(df, key).agg(duplicate_count))
    report = union_all(
        count.unpivot([], None, "rule", "broken_rows") for count in counts
    )
    return report.select(F.lit(table.name).alias("table_name"), "*")


def enforce_constraints(report: DataFrame) -> None:
    """Raise `IntegrityError` if a report from `build_constraint_report` has any violations."""
    violations = report.filter(F.col("broken_rows") > 0).collect()
    if violations:
        messages = (
            f"{table}: {count} rows break {rule}"
            for table, rule, count in sorted(violations)
        )
        raise IntegrityError("; ".join(messages))
