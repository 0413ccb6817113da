"""Filter predicates shared across jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null.

    Unlike the predicate used by ``dropna``, this one is pushed down to Parquet scans and lets the
    optimizer convert an upstream outer join to an inner join.
    """
    return reduce(and_, (col(name).isNotNull() for name in columns))
