"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a T separator and seconds, an optional fraction of up
# to six digits, and an optional zone (Z or +HH:MM / -HH:MM).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def event_time(text: Column) -> Column:
    """The UTC instant of an ISO-8601 text; null when it cannot be read.

    Text without a zone is read as UTC whatever the session time zone.
    """
    zoned = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp")).cast("timestamp")
