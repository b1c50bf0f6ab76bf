"""Extract news outlets from article URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_outlet(url: Column) -> Column:
    """Return the URL's lowercase host without a leading 'www.', or 'unknown' if there is no host."""
    host = F.regexp_extract(F.lower(url), r"^https?://(?:www\.)?([^/:?#]*)", 1)
    return F.coalesce(F.nullif(host, F.lit("")), F.lit("unknown"))
