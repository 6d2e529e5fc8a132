"""Reports written in Spark SQL over named views.

The caller's DataFrame is registered as a temporary view and the report is a
parameterised SQL text (named parameter markers), so values never get spliced
into the SQL.  Catalyst plans it exactly like the DataFrame version: the
window filter still reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickstack.functions import timeframes as TF

CHANNEL_REPORT_SQL = """
SELECT :day AS analysisDate, readFrom AS channel, count(*) AS readCount,
       'readChannel' AS analysisType, :app AS appName
FROM behaviour_events
WHERE createTime >= timestamp_micros(:start_micros) AND createTime < timestamp_micros(:end_micros)
  AND appName = :app AND eventType = '1' AND newsId IS NOT NULL
  AND readFrom IN ('0', '1', '2', '3', '4', '5')
GROUP BY readFrom
ORDER BY channel
"""


def channel_report_sql(spark: SparkSession, events: DataFrame, app: str, as_of: datetime, tz: str) -> DataFrame:
    """Yesterday's views of one app per channel, as SQL over the view ``behaviour_events``."""
    day = TF.yesterday(as_of, tz)
    start, end = TF.day_window(day, tz)
    events.createOrReplaceTempView("behaviour_events")
    return spark.sql(
        CHANNEL_REPORT_SQL,
        args={"day": day, "app": app, "start_micros": TF.to_micros(start), "end_micros": TF.to_micros(end)},
    )
