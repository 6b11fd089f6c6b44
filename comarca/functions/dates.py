"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
