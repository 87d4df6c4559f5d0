"""Expressions for timezone-naive timestamps (TIMESTAMP_NTZ).

``date_format`` and ``date_trunc`` convert these values through the session time zone, which shifts
times that fall in a daylight-saving gap. These expressions avoid time zone conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelworks.functions.columns import ColumnOrName, as_column


def clock_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def start_of_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    timestamp = as_column(timestamp)
    return timestamp - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), timestamp))


def epoch_minute(timestamp: ColumnOrName) -> Column:
    """Return the number of minutes since the Unix epoch, rounded down."""
    timestamp = as_column(timestamp)
    return (
        F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)
    ) * 60 + F.minute(timestamp)
