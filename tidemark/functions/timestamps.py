"""Strict ISO-8601 parsing and writing of event times.

Spark's JSON reader accepts loose timestamps (a bare date, no offset); the
pipeline only accepts a full date-time with up to six fraction digits and an
explicit offset or ``Z``. Anything else is NULL, so it can be quarantined
instead of silently landing in a wrong window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date 'T' time, optional 1-6 fraction digits, then Z or +HH:MM.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)
ISO_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Written form: always six fraction digits and a +HH:MM offset.
ISO_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def parse_iso_instant(text: Column | str) -> Column:
    """The instant named by a strict ISO-8601 string, else NULL.

    Out-of-range fields (hour 25, February 30) are NULL too, never an error.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(
        t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(t, F.lit(ISO_PARSE_FORMAT))
    )
