"""Fixed dates and other job arguments used by the predefined queries."""

from datetime import UTC, date, datetime

# Reporting time range, and the user id for the single-user report.
REPORT_START = datetime(2026, 1, 5, 12, tzinfo=UTC)
REPORT_END = datetime(2026, 3, 20, 12, tzinfo=UTC)
REPORT_USER = 1

# Start of the reporting quarter, run date of its nightly jobs, and a sample day for drill-downs.
QUARTER_START = date(2026, 1, 1)
AS_OF = date(2026, 3, 31)
SAMPLE_DAY = date(2026, 3, 16)

# The month of pending requests is posted in two runs, and the log is rotated at month end.
FIRST_POSTING_RUN = date(2026, 4, 15)
AS_OF_AFTER_POSTING = date(2026, 4, 30)

# High-water marks of a previous run, for jobs that resume from one.
SUMMARISED_THROUGH = date(2026, 3, 10)
FIRST_MERGE_BEFORE = datetime(2026, 3, 20, 14, tzinfo=UTC)
FIRST_COPY_BEFORE = datetime(2026, 3, 30, 12, tzinfo=UTC)
ROTATED_AT = datetime(2026, 3, 31, 2, tzinfo=UTC)

# Timestamp for point-in-time balances, and the first day excluded from model training.
BALANCE_TIMESTAMP = datetime(2026, 2, 28, 23, 59, 59, tzinfo=UTC)
MODEL_CUTOFF = date(2026, 3, 18)
