"""Column expressions used by the operators and jobs."""

from lakeshift.functions.times import (
    day_partition_columns,
    epoch_seconds,
    floor_div,
    format_epoch_millis,
    local_date,
    minutes_between,
    to_milli_precision,
    to_second_precision,
    value_if,
)
