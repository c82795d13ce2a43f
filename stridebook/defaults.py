"""Default job settings. Each can be overridden through a job argument."""

from datetime import date

# Reporting period: the run date and the log's start date.
AS_OF = date(2025, 3, 31)
LOG_SINCE = date(2025, 1, 1)

# Number of most recent activities per athlete, of any type, considered for each output.
RUN_LOG_ACTIVITIES = 14
RECENT_LOG_ACTIVITIES = 30
LOG_ACTIVITIES = 100

# Row limit per athlete for short reports.
REPORT_ROWS = 14

# File and tab names in an athlete's shared storage.
EXPORT_NAME = "Health Connect.zip"
SHEET_NAME = "Automated training log"
TAB_NAME = "Sheet1"
