"""Declared schemas of the inputs and of the report store."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven declared fields of a behaviour event, in their declared order.
EVENT_FIELDS = [
    "appName",
    "eventType",
    "createTime",
    "userId",
    "userName",
    "newsId",
    "newsTitle",
    "url",
    "client",
    "version",
    "readFrom",
]

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.TimestampType() if name == "createTime" else T.StringType(), True) for name in EVENT_FIELDS]
)

# A stored behaviour event: the document id followed by the declared fields.
BEHAVIOR_SCHEMA = T.StructType([T.StructField("_id", T.StringType(), True), *EVENT_SCHEMA.fields])
BEHAVIOR_COLUMNS = [f.name for f in BEHAVIOR_SCHEMA.fields]

# The report store holds four report shapes in one collection; a row fills the
# fields of its own report and leaves the others null.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), True),
        T.StructField("analysisDate", T.DateType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("readCount", T.LongType(), True),
        T.StructField("analysisType", T.StringType(), True),
        T.StructField("appName", T.StringType(), True),
        T.StructField("statisDate", T.DateType(), True),
        T.StructField("uv", T.LongType(), True),
        T.StructField("pv", T.LongType(), True),
        T.StructField("shopId", T.StringType(), True),
        T.StructField("statisType", T.StringType(), True),
        T.StructField("newsId", T.StringType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("visitTime", T.TimestampType(), True),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("ordernumber", T.StringType(), True),
        T.StructField("rownum", T.IntegerType(), True),
        T.StructField("itemid", T.StringType(), True),
        T.StructField("qty", T.LongType(), True),
        T.StructField("price", T.DecimalType(18, 2), True),
        T.StructField("amount", T.DecimalType(18, 2), True),
    ]
)

ORDER_HEADER_SCHEMA = T.StructType(
    [
        T.StructField("ordernumber", T.StringType(), True),
        T.StructField("locationid", T.StringType(), True),
        T.StructField("dateid", T.DateType(), True),
    ]
)

# The envelope of a record landed from a message broker, as a Kafka source yields it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ACCESS_HIT_SCHEMA = T.StructType(
    [
        T.StructField("hit_id", T.LongType(), True),
        T.StructField("accessTime", T.TimestampType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("clientIP", T.StringType(), True),
    ]
)

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)
