"""Records from source code that users write, for systems without a connector.

User code gets the rows of a table part by part, in parallel, and yields the records of each part. A part that fails is
reported and gives no records, while the others load.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut
from .records import parse_records

# Python workers may not have this package installed: ship this module's UDF code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# User code: the rows of one part, as a list of dictionaries, to its records.
Source = Callable[[list[dict]], Iterable[dict]]


def delivered(table: DataFrame, source: Source, integration: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """The parsed records that ``source`` makes of ``table``, and its failures as ``kind, rows, error``.

    A part is one Arrow batch of one partition. The user code runs once; its records are kept in the shared folder, so what
    reads them later never runs it again. Records are JSON objects; missing numbers count as null.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.astype(object).where(batch.notna(), None).to_dict("records")
            try:
                out = pd.DataFrame({"payload": [json.dumps(r, default=str) for r in source(rows)]}, dtype=object)
                yield out.assign(rows=len(rows), error=None)
            except Exception as failure:  # whatever user code raises concerns its part alone
                yield pd.DataFrame({"payload": [None], "rows": [len(rows)], "error": [f"{type(failure).__name__}: {failure}"]})

    told = cut(table.mapInPandas(parts, "payload string, rows long, error string"))
    records = told.filter(F.col("error").isNull()).select(
        F.monotonically_increasing_id().alias("record_seq"), F.lit(integration).alias("integration"), F.lit(kind).alias("kind"), "payload"
    )
    return parse_records(records), told.filter(F.col("error").isNotNull()).select(F.lit(kind).alias("kind"), "rows", "error")
