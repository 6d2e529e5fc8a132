"""Run parameters of the reporting jobs.

A run is pinned to one ``as_of`` instant and one time zone, so that every
report of the run, and the slices it replaces, agree on "today" and
"yesterday" even when the run straddles midnight.  ``now`` reads the clock
once, when the parameters are built, for scheduled production runs.

The table-folder entry points (:mod:`clickstack.runs`) take their parameters
from session settings, then from environment variables of the same name
(``spark.clickstack.asOf`` is ``CLICKSTACK_AS_OF``), then from the defaults below:

==================================  ==========================  ========================
setting                             meaning                     default
==================================  ==========================  ========================
``spark.clickstack.asOf``           run instant, ISO-8601/now   ``now``
``spark.clickstack.windowStart``    start of a read window      start of yesterday
``spark.clickstack.windowEnd``      end of it, not included     end of yesterday
``spark.clickstack.timeZone``       zone of calendar days       ``UTC``
``spark.clickstack.app``            app of the channel report   ``reader-app``
``spark.clickstack.shop``           shop label of shop reports  ``1001``
``spark.clickstack.days``           days of a backfill          ``7``
``spark.clickstack.partitions``     partitions of a topic       ``3``
``spark.clickstack.stores``         report store path(s)        none (publishing jobs)
``spark.clickstack.snapshots``      snapshot base folder        below the work folder
``spark.clickstack.kafka.servers``  Kafka brokers for messages  none (landed files)
``spark.clickstack.landing``        landed events table         below the work folder
``spark.clickstack.state``          lasting stream positions    none (each run starts anew)
==================================  ==========================  ========================
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_AS_OF = "now"
DEFAULT_TZ = "UTC"
DEFAULT_APP = "reader-app"
DEFAULT_SHOP = "1001"
DEFAULT_BACKFILL_DAYS = 7
DEFAULT_TOPIC_PARTITIONS = 3


def parse_instant(text: str) -> datetime:
    """An ISO-8601 instant (a text without an offset is taken as UTC), or ``now``: the current instant."""
    if text.strip().lower() == "now":
        return datetime.now(timezone.utc)
    value = datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def setting(spark: SparkSession, name: str, default: str) -> str:
    """``spark.clickstack.<name>`` of the session, else the environment variable, else the default."""
    variable = "CLICKSTACK_" + re.sub(r"([A-Z])", r"_\1", name).upper()
    return spark.conf.get(f"spark.clickstack.{name}", os.environ.get(variable, default))


@dataclass(frozen=True)
class RunParams:
    as_of: datetime
    tz: str = DEFAULT_TZ
    app: str = DEFAULT_APP
    shop: str = DEFAULT_SHOP
    days: int = DEFAULT_BACKFILL_DAYS
    partitions: int = DEFAULT_TOPIC_PARTITIONS

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunParams":
        return cls(
            as_of=parse_instant(setting(spark, "asOf", DEFAULT_AS_OF)),
            tz=setting(spark, "timeZone", DEFAULT_TZ),
            app=setting(spark, "app", DEFAULT_APP),
            shop=setting(spark, "shop", DEFAULT_SHOP),
            days=int(setting(spark, "days", str(DEFAULT_BACKFILL_DAYS))),
            partitions=int(setting(spark, "partitions", str(DEFAULT_TOPIC_PARTITIONS))),
        )
