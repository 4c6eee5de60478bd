"""Embed small lists in the query plan as literals for lookups without a join."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Sequence, data_type: DataType) -> Column:
    """Build an array literal. Pass struct elements as dicts.

    The values are serialized to a single JSON string that Catalyst constant-folds, keeping the
    plan small regardless of the array's length.
    """
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), ArrayType(data_type)
    )
