"""Default timestamps for time-dependent queries, fixed so that results are reproducible.

The CLI passes the current time instead.
"""

from datetime import UTC, datetime

# Shortly after the last poll loaded before the March 2025 outage, and the time processing resumed.
LAST_CHECK = datetime(2025, 3, 1, 0, 1, tzinfo=UTC)
RESUMED_AT = datetime(2025, 3, 3, 6, 0, tzinfo=UTC)

# During that outage, while the message backlog was growing.
SUBSCRIBED_AT = datetime(2025, 3, 2, tzinfo=UTC)
