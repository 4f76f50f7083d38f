"""Event-time text to timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or a space, time with seconds, an optional
# fraction of 1 to 6 digits and an optional trailing 'Z'. The time is UTC.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 UTC text; any other text, or an impossible date, gives NULL.

    The explicit ``+00:00`` offset makes the result independent of the session zone.
    """
    with_zone = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("+00:00"))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), with_zone.try_cast("timestamp"))
