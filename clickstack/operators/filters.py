"""Row filters over behaviour events and store rows.

Each filter is a plain ``where`` on raw columns, so Spark pushes it into the
Parquet scan.  All columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.functions import predicates as P
from clickstack.functions import timeframes as TF


def filter_equals(events: DataFrame, app: str) -> DataFrame:
    """One app's article views (exact text on both fields)."""
    return events.where(P.text_equals("appName", app) & P.is_view())


def filter_not_null(events: DataFrame, columns: Iterable[str] = ("newsId", "readFrom")) -> DataFrame:
    """Rows where every named field is present; empty text is present."""
    return events.where(P.all_present(*columns))


def filter_in_list(events: DataFrame, column: str = "readFrom", codes: Iterable[str] = P.CHANNEL_CODES) -> DataFrame:
    """Rows whose column equals one of the codes exactly (by default the reading channels)."""
    return events.where(P.in_codes(column, codes))


def filter_known_user(events: DataFrame, column: str = "userId") -> DataFrame:
    """Rows of known users: present and not the anonymous ``'-1'``."""
    return events.where(P.known_user(column))


def filter_today_so_far(events: DataFrame, as_of: datetime, tz: str, column: str = "createTime") -> DataFrame:
    """Rows from local midnight of the run day to the run instant, both included."""
    return events.where(TF.today_so_far(column, as_of, tz))


def filter_threshold(df: DataFrame, column: str, threshold) -> DataFrame:
    """Strictly above a threshold."""
    return df.where(F.col(column) > F.lit(threshold))


def find_matching(rows: DataFrame, example: Mapping[str, object]) -> DataFrame:
    """Rows equal to the example on every named field, each with the number of matching rows.

    The count is a distributed count returned to the driver as one number and
    attached as a literal, so the matching rows are never gathered in one task.
    """
    matching = rows.where(P.matches_example(example))
    total = matching.count()
    return matching.withColumn("match_count", F.lit(total).cast("bigint"))
