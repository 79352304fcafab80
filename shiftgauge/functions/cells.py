"""Parse numbers from the raw text of a CSV cell or JSON field.

Spark's built-in casts are unsuitable: they accept `4.4d` and `Infinity` as numbers, reject `180.0`
as an integer, and even `try_cast` fails the job on an extreme exponent.

Each function takes the name of a string column or struct field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

# Possessive quantifiers avoid backtracking on long cells.
_DIGITS = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?+[0-9]++"
_PLAIN = rf"^{_DIGITS}\z"
_NUMBER = rf"^{_DIGITS}(?:{_EXPONENT})?+\z"
_MISSING = r"(?i)^(?:na|n/a|nan|null)?\z"

# In every KPI type, magnitudes below _NEGLIGIBLE become zero and those above _OVERSIZED overflow.
_NEGLIGIBLE, _OVERSIZED = "1e-3", "1e11"


def is_missing(cell: str) -> Column:
    """Return true if the cell is null, blank, or NA, N/A, NaN or "null" (case-insensitive)."""
    return F.expr(_is_missing_sql(cell))


def is_number(cell: str) -> Column:
    """Return true if the trimmed cell is ASCII digits with an optional sign, point and exponent."""
    return F.expr(_matches_sql(cell, _NUMBER))


def is_malformed(cell: str, parsed_col: str) -> Column:
    """Return true if a non-missing cell has a null `parse_numeric_cell` result in `parsed_col`."""
    return F.expr(f"{parsed_col} IS NULL AND NOT {_is_missing_sql(cell)}")


def parse_numeric_cell(cell: str, data_type: DataType) -> Column:
    """Parse the cell as a 32-bit integer or a decimal; return null if invalid or out of range.

    Integers are truncated toward zero and decimals are rounded half away from zero. Both use the
    original digits, never a floating-point approximation.
    """
    text = f"trim({cell})"
    if isinstance(data_type, IntegerType):
        integer_part = _cast_input_sql(
            cell, f"substring_index({text}, '.', 1)", _integer_part_sql(text)
        )
        return F.expr(
            f"try_cast(try_cast({integer_part} || '.0' AS decimal(10,0)) AS int)"
        )
    return F.expr(
        f"try_cast({_cast_input_sql(cell, text, text)} AS {data_type.simpleString()})"
    )


def _matches_sql(cell: str, pattern: str) -> str:
    return f"trim({cell}) RLIKE r'{pattern}'"


def _is_missing_sql(cell: str) -> str:
    return f"({cell} IS NULL OR {_matches_sql(cell, _MISSING)})"


def _cast_input_sql(cell: str, plain_sql: str, scientific_sql: str) -> str:
    """Build SQL selecting the text to cast, guarding the decimal parser against extreme exponents.

    The rarely used exponent branch is deliberately a lambda. Inlining it for ten cells makes Spark
    generate a method too large for the JVM to compile, and parsing becomes several times slower.
    """
    guarded_sql = f"""transform(
        array(abs(try_cast({cell} AS double))),
        size -> if(size < {_NEGLIGIBLE}, '0', if(size < {_OVERSIZED}, {scientific_sql}, NULL))
    )[0]"""
    return f"""CASE
        WHEN {_matches_sql(cell, _PLAIN)} THEN {plain_sql}
        WHEN {_matches_sql(cell, _NUMBER)} THEN {guarded_sql}
    END"""


def _integer_part_sql(text: str) -> str:
    """Build SQL for the integer part of a number in scientific notation: `1.807e2` gives `180`."""
    digits = rf"regexp_replace({text}, r'\.|[eE].*', '')"
    exponent = f"try_cast(regexp_extract({text}, '[eE](.*)') AS int)"
    return f"rpad({digits}, greatest(regexp_instr({text}, '[.eE]') - 1 + {exponent}, 0), '0')"
