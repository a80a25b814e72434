"""Large ids in tasks that run pandas code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def map_with_ids(rows: DataFrame, mapped: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
                 *ids: str) -> DataFrame:
    """``rows.mapInPandas(mapped, schema)`` with the long columns ``ids`` passed through unchanged.

    pandas turns a column of whole numbers that has a null into floats, which can't hold ids beyond 2^53. The ids
    therefore travel as text, and ``mapped`` may only hand them on.
    """
    fields = [StructField(f.name, StringType()) if f.name in ids else f for f in StructType.fromDDL(schema)]
    sent = rows.withColumns({name: F.col(name).cast("string") for name in ids})
    return sent.mapInPandas(mapped, StructType(fields)).withColumns({name: F.col(name).cast("long") for name in ids})
