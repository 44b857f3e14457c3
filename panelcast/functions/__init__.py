"""Column expressions shared by the operators. All run inside the JVM except
the two display formatters, which need Python's exact float formatting."""

from panelcast.functions.text import single_line, series_id, canonical_category
from panelcast.functions.timefns import (
    month_start, week_end_sunday, parse_iso_timestamp, lookback_start, add_months_date,
)
