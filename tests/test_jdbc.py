"""JDBC reads: the options handed to Spark's reader, the range tag and the preview, with the reader replaced.

No database is reachable here, so the test replaces the JDBC reader with one that records its arguments and
returns person rows split the way Spark splits a JDBC read (two ranges of person_id, bounds 0 and 100).
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from clickstack.schemas import PERSON_SCHEMA
from clickstack.sources import jdbc

# Made-up person rows for the test.
PEOPLE = [(None, "n", None, None, None, None), (-5, "a", None, 1, None, None), (0, "b", None, 2, None, None),
          (49, "c", None, 3, None, None), (50, "d", None, 4, None, None), (99, "e", None, 5, None, None),
          (100, "f", None, 6, None, None), (250, "g", None, 7, None, None)]


@pytest.fixture()
def fake_reader(spark, monkeypatch):
    calls = {}

    def read(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
             predicates=None, properties=None):
        calls.update(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                     partitions=numPartitions, properties=properties)
        low = [r for r in PEOPLE if r[0] is None or r[0] < 50]
        high = [r for r in PEOPLE if r[0] is not None and r[0] >= 50]
        ranges = spark.sparkContext.parallelize(low, 1).union(spark.sparkContext.parallelize(high, 1))
        return spark.createDataFrame(ranges, PERSON_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "jdbc", read)
    return calls


def test_partitioned_scan_tags_each_range(spark, fake_reader):
    df = jdbc.jdbc_partitioned_scan(spark, "jdbc:example://db", "person", "person_id", 0, 100, 2, {"user": "u"})
    assert fake_reader == {"url": "jdbc:example://db", "table": "person", "column": "person_id", "lower": 0,
                           "upper": 100, "partitions": 2, "properties": {"user": "u"}}
    got = {r.person_id: r.read_partition for r in df.collect()}
    assert got == {None: 0, -5: 0, 0: 0, 49: 0, 50: 1, 99: 1, 100: 1, 250: 1}


def test_person_preview(spark, fake_reader, capsys):
    first = jdbc.person_jdbc_preview(spark, "jdbc:example://db", rows=5)
    assert "person_id: long" in capsys.readouterr().out
    assert first.columns == [f.name for f in PERSON_SCHEMA.fields]
    assert first.count() == 5
    assert spark.table("person").count() == len(PEOPLE)
