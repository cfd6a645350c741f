"""Column helpers for exported text. Unparseable values become null instead of raising."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE

# Accepted input formats, validated before casting because Spark's casts are more permissive.
DAY_FIRST_TIME_PATTERN = r"\A(\d{1,2})-(\d{1,2})-(?!0000)(\d{4}) +(\d{1,2}:\d{1,2})\z"
PLAIN_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"
SCIENTIFIC_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++ *+\z"

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_time(text: Column) -> Column:
    """Parse ``DD-MM-YYYY HH:MM`` (zero padding optional) as a timestamp without time zone."""
    # Invalid input matches the second alternative, whose empty groups make the cast return null.
    year_first = F.regexp_replace(
        text, rf"{DAY_FIRST_TIME_PATTERN}|(?s)\A.*", "$3-$2-$1 $4"
    )
    return year_first.try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Parse a decimal number below 10^14, rounded half away from zero to four places.

    Scientific notation is range-checked as a double first, because expanding a value such as
    ``1e-999999999`` to a decimal would stall the task.
    """
    amount = text.try_cast(AMOUNT_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    bounded = F.when(magnitude < 1e-5, F.lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e15, amount
    )
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), amount).when(
        text.rlike(SCIENTIFIC_NUMBER_PATTERN), bounded
    )


def id_to_string(value: Column, type_name: str) -> Column:
    """Cast an id to a string, dropping any all-zero fraction so 7.0 and 7.00 become ``7``."""
    if type_name in ("float", "double"):
        integral = F.when(value == F.rint(value), value.try_cast("decimal(38,0)"))
        return F.coalesce(
            integral.cast("string"), F.nanvl(value, F.lit(None)).cast("string")
        )
    text = value.cast("string")
    return (
        F.regexp_replace(text, r"\.0+\z", "")
        if type_name.startswith("decimal")
        else text
    )


def normalize_label(text: str) -> Column:
    """Trim and lowercase a label column, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, quoted since headers may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of ``columns``, used to identify a row in persisted state."""
    row = F.struct(*map(column_named, sorted(columns)))
    return F.unhex(F.sha2(F.to_json(row, _TIMESTAMP_FORMAT_OPTIONS), 256))
