"""Run-date defaults of the folder-level jobs.

Every job takes its business date ``as_of`` and run time ``run_ts`` as
arguments, never the wall clock, so a rerun for a given day gives the same
answer. When a caller names no date, the jobs use the dates below.
"""

from __future__ import annotations

import datetime as dt

# Business date (a Tuesday, so the long print look-back applies) and run time.
AS_OF = dt.date(2024, 3, 26)
RUN_TS = dt.datetime(2024, 3, 26, 15, 35, 30)
# Retention cutoff for purges: documents sent before it are removed.
PURGE_CUTOFF = dt.datetime(2024, 2, 15)
