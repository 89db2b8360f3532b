"""Column expressions. All are built-in Spark expressions, so they run inside
whole-stage code generation and never leave the JVM."""

from songstar.functions.casts import lenient_cast, round_to_decimal, user_number
from songstar.functions.time import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_hour,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    weekday_from_one,
    weekday_from_zero,
    weekday_name,
)

__all__ = [
    "calendar_parts", "epoch_ms_to_date", "epoch_ms_to_hour",
    "epoch_ms_to_second", "epoch_ms_to_timestamp",
    "lenient_cast", "round_to_decimal", "user_number",
    "weekday_from_one", "weekday_from_zero", "weekday_name",
]
