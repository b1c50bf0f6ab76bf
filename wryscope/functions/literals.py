"""Array literal expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any element type and length, including empty, as a single query plan node."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
