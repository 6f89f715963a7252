"""Defaults for the predefined queries, which cover a fixed period. Each can be overridden with an argument."""

from datetime import UTC, datetime

# End timestamps of the stored warehouse history and of the lake backlog that follows it.
WAREHOUSE_NOW = datetime(2026, 3, 29, tzinfo=UTC)
LAKE_NOW = datetime(2026, 3, 31, 19, tzinfo=UTC)

BOARD_AS_OF = datetime(2026, 3, 28, 12, tzinfo=UTC)

# The hourly partition that single-hour jobs process.
LOAD_DATE = "2026-03-28"
LOAD_HOUR = 22

# Train/test cutoffs: models are trained on data before these timestamps and score the rest.
QUESTION_CUTOFF = datetime(2026, 3, 23, tzinfo=UTC)
FACT_CUTOFF = datetime(2026, 3, 27, tzinfo=UTC)
