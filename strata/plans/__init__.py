"""Warehouse builds composed from the operators: silver and gold tables, quality
checks, reports, analyses and the layer loads."""

from datetime import date, datetime

# Default business date for rules that compare with "today", and default load time.
# Both are parameters of every build, so a rerun gives the same rows.
DEFAULT_AS_OF = date(2025, 1, 1)
DEFAULT_LOAD_TS = datetime(2025, 1, 1, 0, 0, 0)
