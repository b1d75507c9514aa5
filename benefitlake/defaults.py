"""Default run parameters.

Results depend on the clock (ages, look-backs, run stamps), so every job takes
``as_of`` (a date) and ``run_ts`` (an instant) as arguments.  These defaults
pin a reproducible run; production schedules pass today's values.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 1, 15)
RUN_TS = dt.datetime(2025, 1, 31, 0, 0, tzinfo=dt.timezone.utc)

# Incremental loads: run one reads rows before the cutoff, run two everything.
MEMBERS_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
CONTRIBUTIONS_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
APPLICATIONS_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

# Contributions are due this many days after the first of the following month.
GRACE_DAYS = 10

# Standard full-time monthly contribution and the normal band of totals, DKK.
EXPECTED_AMOUNT = "270.00"
ANOMALY_LOW = 100
ANOMALY_HIGH = 500
