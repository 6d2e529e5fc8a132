"""Entry points that run each job over a folder of input tables.

Every function takes a session and a folder holding one Parquet dataset per
input table (``user_behaviors.parquet``, ``order_lines.parquet`` ...) and
returns the job's result as a DataFrame.  Run parameters (run instant, time
zone, app, shop, topic partitions) come from session settings, see
:mod:`clickstack.params`.  Outputs that a job writes (snapshots, text files,
stream checkpoints, published messages) go below the session's shared work
folder (:func:`clickstack.session.work_root`).
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickstack.functions import timeframes as TF
from clickstack.functions.documents import report_document
from clickstack.operators import aggregates, filters, joins, segmentation
from clickstack.params import RunParams, parse_instant, setting
from clickstack.plans import behavior as B
from clickstack.functions.routing import route_partition
from clickstack.plans import audits, baskets, jobs, quality, quarantine, recommendations, sales, sql_views, text, visits
from clickstack.schemas import BEHAVIOR_COLUMNS, BEHAVIOR_SCHEMA, MESSAGE_SCHEMA, STORE_COLUMNS, TEXT_SCHEMA
from clickstack.session import scratch_path, work_root
from clickstack.sinks import files, snapshots
from clickstack.sources import catalog, documents, jdbc, tables
from clickstack.streaming import messages as M
from clickstack.streaming import reports as SR
from clickstack.streaming.changelog import summed_values

ORDER_LINES_TABLE = "tbStockDetail"


def _params(spark: SparkSession) -> RunParams:
    return RunParams.from_session(spark)


def _window(spark: SparkSession) -> tuple[datetime, datetime]:
    """The half-open window of a windowed read: as set, else yesterday."""
    p = _params(spark)
    start, end = TF.day_window(TF.yesterday(p.as_of, p.tz), p.tz)
    return (parse_instant(setting(spark, "windowStart", start.isoformat())),
            parse_instant(setting(spark, "windowEnd", end.isoformat())))


def _events(spark: SparkSession, folder: str, days: tuple[date, date] | None = None) -> DataFrame:
    return tables.user_behaviors(spark, folder, days)


def _yesterday(p: RunParams) -> tuple[date, date]:
    day = TF.yesterday(p.as_of, p.tz)
    return day, day


def _today(p: RunParams) -> tuple[date, date]:
    day = TF.local_day(p.as_of, p.tz)
    return day, day


def _utc_days(start: datetime, end: datetime) -> tuple[date, date]:
    return TF.local_day(start, "UTC"), TF.local_day(max(start, end - timedelta(microseconds=1)), "UTC")


# --- behaviour reports -------------------------------------------------------------------------


def read_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yesterday's article views of one app per reading channel."""
    p = _params(spark)
    return B.read_channel_report(_events(spark, folder, _yesterday(p)), p.app, p.as_of, p.tz)


def read_hour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yesterday's article views of one app per local hour of day."""
    p = _params(spark)
    return B.read_hour_report(_events(spark, folder, _yesterday(p)), p.app, p.as_of, p.tz)


def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late behaviour events are stored, per local event day."""
    return quality.late_event_profile(_events(spark, folder), _params(spark).tz)


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report written as parameterised SQL over a named view of the events."""
    p = _params(spark)
    return sql_views.channel_report_sql(spark, _events(spark, folder, _yesterday(p)), p.app, p.as_of, p.tz)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 person rows by id; the schema as read is ``df.schema``."""
    _, rows = jdbc.preview(tables.person(spark, folder).orderBy("person_id"), 20)
    return rows


def shop_traffic_today(spark: SparkSession, folder: str) -> DataFrame:
    """Unique visitors and page views per app, today up to the run instant."""
    p = _params(spark)
    return B.shop_traffic_today(_events(spark, folder, _today(p)), p.as_of, p.tz, p.shop)


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Unique visitors and page views per app and item over all history."""
    return B.product_popularity(_events(spark, folder), _params(spark).shop)


def recent_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 identified visitors with the latest article views."""
    return B.recent_visitors(_events(spark, folder), _params(spark).shop)


def approx_product_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Product popularity with sketched unique visitors."""
    return B.approx_product_uv(_events(spark, folder), _params(spark).shop)


def approx_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched daily unique visitors and exact page views per app and day."""
    p = _params(spark)
    return B.approx_daily_traffic(_events(spark, folder), p.tz, p.shop)


def identified_views(spark: SparkSession, folder: str) -> DataFrame:
    """Article views by known users of known items."""
    return B.identified_views(_events(spark, folder))


def visitor_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each identified visitor's article views cut into visits at pauses of more than 30 minutes."""
    return visits.visitor_visits(_events(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Which share of each week's new visitors came back in the weeks after, per app."""
    return visits.visitor_retention(_events(spark, folder), _params(spark).tz)


def article_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unread articles for every identified visitor, learned from what all visitors read."""
    return recommendations.article_recommendations(_events(spark, folder))


def remove_client_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour events with client retries removed, written as an events table, with the number of copies each had."""
    return quality.remove_client_retries(_events(spark, folder), scratch_path(spark, "events-once"))


def report_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored channel reports of all apps and days compared with the events as they are now."""
    return audits.report_store_audit(_events(spark, folder), tables.behavior_statistics(spark, folder), _params(spark).tz)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without a usable time and access hits without a route, set aside from the clean rest."""
    return quarantine.quarantine_bad_records(tables.behavior_docs(spark, folder), tables.access_hits(spark, folder),
                                             scratch_path(spark, "quarantine"))


def order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales orders whose headers or lines distort the totals per location, and by how much."""
    return audits.order_audit(tables.order_headers(spark, folder), tables.order_lines(spark, folder))


# --- filters and per-row expressions -----------------------------------------------------------


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """One app's article views."""
    return filters.filter_equals(_events(spark, folder), _params(spark).app)


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Events naming both an item and a reading channel."""
    return filters.filter_not_null(_events(spark, folder))


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Events read through a known channel."""
    return filters.filter_in_list(_events(spark, folder))


def filter_known_user(spark: SparkSession, folder: str) -> DataFrame:
    """Events of known users."""
    return filters.filter_known_user(_events(spark, folder))


def filter_today_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Events from local midnight of the run day up to the run instant."""
    p = _params(spark)
    return filters.filter_today_so_far(_events(spark, folder, _today(p)), p.as_of, p.tz)


def time_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Events with an event time in the half-open window (pushed into the Parquet scan)."""
    start, end = _window(spark)
    return _events(spark, folder, _utc_days(start, end)).where(TF.in_range("createTime", start, end))


def event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's local calendar day."""
    tz = _params(spark).tz
    return _events(spark, folder).select("_id", TF.local_date("createTime", tz).alias("eventDate"))


def epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Event times as epoch milliseconds, arrival times from document ids, and the lateness between."""
    events = _events(spark, folder)
    insert_time = TF.object_id_time("_id")
    return events.select(
        "_id",
        TF.epoch_millis("createTime").alias("createMillis"),
        insert_time.alias("insertTime"),
        TF.seconds_between("createTime", insert_time).alias("lateness_seconds"),
    )


def format_time(spark: SparkSession, folder: str) -> DataFrame:
    """Access times as day, date-time and weekday-first text in the run's zone."""
    tz = _params(spark).tz
    return tables.access_hits(spark, folder).select(
        "hit_id",
        TF.day_text("accessTime", tz).alias("day_text"),
        TF.datetime_text("accessTime", tz).alias("time_text"),
        TF.long_text("accessTime", tz).alias("long_text"),
    )


def row_to_document(spark: SparkSession, folder: str) -> DataFrame:
    """Channel-report rows as JSON documents with named fields."""
    report = read_channel_report(spark, folder)
    return report.select("channel", report_document(B.READ_CHANNEL_COLUMNS).alias("doc"))


# --- aggregates and joins ----------------------------------------------------------------------


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Events per local day and reading channel."""
    return aggregates.group_count(_events(spark, folder), _params(spark).tz)


def group_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and events per app and event type."""
    return aggregates.group_count_distinct(_events(spark, folder))


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and amount per sales order."""
    return aggregates.group_sum(tables.order_lines(spark, folder))


def group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event time per user."""
    return aggregates.group_max(_events(spark, folder))


def reduce_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Access hits per client address."""
    return aggregates.reduce_by_key(tables.access_hits(spark, folder), "clientIP")


def inner_equi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines paired with their order headers."""
    return joins.inner_equi_join(tables.order_headers(spark, folder), tables.order_lines(spark, folder))


# --- sales --------------------------------------------------------------------------------------


def location_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and amount per store location."""
    return sales.location_sales(tables.order_headers(spark, folder), tables.order_lines(spark, folder))


def large_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines above the amount threshold."""
    return sales.large_order_lines(tables.order_lines(spark, folder))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Items that are often sold together in one order."""
    return baskets.basket_pairs(tables.order_lines(spark, folder))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    # Checkpointed so that fitting and labelling see exactly the same rows.
    work_root(spark)
    return segmentation.assemble_features(location_sales(spark, folder)).checkpoint(eager=True)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's totals as an unscaled feature vector."""
    return segmentation.assemble_features(location_sales(spark, folder))


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means centres of the locations' totals, with their sizes."""
    features = _features(spark, folder)
    fitted = segmentation.fit(features)
    return segmentation.centres_frame(spark, fitted, segmentation.assign(features, fitted))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's nearest k-means centre."""
    features = _features(spark, folder)
    fitted = segmentation.fit(features)
    return segmentation.assign(features, fitted).select("locationid", "prediction")


def location_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Locations labelled with their k-means segment, also written as text lines."""
    features = _features(spark, folder)
    fitted = segmentation.fit(features)
    labelled = segmentation.assign(features, fitted).select(*sales.LOCATION_SALES_COLUMNS, "prediction")
    out = scratch_path(spark, "location-segments")
    files.parquet_sink(labelled, f"{out}/rows")
    stored = files.read_parquet(spark, f"{out}/rows")
    files.text_sink(sales.location_lines(stored, "prediction"), f"{out}/lines")
    return stored


# --- text ---------------------------------------------------------------------------------------


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies, also written as ``(word,count)`` text lines."""
    out = scratch_path(spark, "word-count")
    files.parquet_sink(text.word_count(tables.text_lines(spark, folder)), f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    files.text_sink(text.word_count_lines(counts), f"{out}/lines")
    return counts


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every text line."""
    return text.tokenize(tables.text_lines(spark, folder))


# --- sources and sinks --------------------------------------------------------------------------


def doc_scan_coerced(spark: SparkSession, folder: str) -> DataFrame:
    """Raw behaviour documents decoded into the event schema; a non-date event time fails the read."""
    return documents.doc_scan_coerced(tables.behavior_docs(spark, folder))


def land_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw behaviour documents decoded once into a day-partitioned events table, read back."""
    path = spark.conf.get("spark.clickstack.landing", "") or scratch_path(spark, "landed-events")
    documents.land_documents(tables.behavior_docs(spark, folder), path)
    return spark.read.parquet(path).select(*BEHAVIOR_COLUMNS)


def doc_scan_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour collection under its declared schema."""
    return documents.doc_scan_schema(_events(spark, folder))


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines written as a new Parquet dataset and read back."""
    out = scratch_path(spark, "order-lines")
    files.parquet_sink(tables.order_lines(spark, folder), out)
    return files.read_parquet(spark, out)


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Location totals written as space-separated text lines and read back."""
    out = scratch_path(spark, "location-lines")
    files.text_sink(sales.location_lines(location_sales(spark, folder)), out)
    return files.text_scan(spark, out)


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines registered as a persistent catalog table and read by name."""
    catalog.register_table(spark, ORDER_LINES_TABLE, tables.table_path(folder, "order_lines"))
    return catalog.catalog_scan(spark, ORDER_LINES_TABLE)


def _snapshot_base(spark: SparkSession, folder: str, table: str = "user_behaviors") -> str:
    """Default snapshot folder of a source table: keyed by the table's path, below the work folder."""
    source = tables.table_path(folder, table)
    return f"{work_root(spark)}/snapshots/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def _document_snapshots(spark: SparkSession, folder: str) -> str:
    """Snapshot folder of a source's raw documents: below the configured base, or the work folder, by source."""
    configured = spark.conf.get("spark.clickstack.snapshots", "")
    if not configured:
        return _snapshot_base(spark, folder, "behavior_docs")
    source = tables.table_path(folder, "behavior_docs")
    return f"{configured.rstrip('/')}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def _window_snapshot(spark: SparkSession, folder: str, refresh: bool) -> DataFrame:
    start, end = _window(spark)
    events = _events(spark, folder, _utc_days(start, end))
    snap = snapshots.read_through(
        spark, lambda s, e: events.where(TF.in_range("createTime", s, e)), start, end,
        _snapshot_base(spark, folder), refresh=refresh,
    )
    return snap.select(*BEHAVIOR_COLUMNS)


def snapshot_read_through(spark: SparkSession, folder: str) -> DataFrame:
    """A window of events read from its snapshot, created from the source on first use."""
    return _window_snapshot(spark, folder, refresh=False)


def snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A window's snapshot rebuilt from the current source, then read back."""
    return _window_snapshot(spark, folder, refresh=True)


def find_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Report-store rows of yesterday's channel report of one app, with their count."""
    p = _params(spark)
    example = {"appName": p.app, "analysisType": B.READ_CHANNEL, "analysisDate": TF.yesterday(p.as_of, p.tz)}
    return filters.find_matching(tables.behavior_statistics(spark, folder), example).select(
        *STORE_COLUMNS, "match_count"
    )


# --- publishing to report stores -----------------------------------------------------------------


def _stores(spark: SparkSession) -> list[str]:
    value = spark.conf.get("spark.clickstack.stores", "")
    stores = [p.strip() for p in value.split(",") if p.strip()]
    if not stores:
        raise ValueError("set spark.clickstack.stores to the report store path(s), comma-separated")
    return stores


def publish_daily_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily job: snapshot yesterday's raw documents and replace the day's channel slice in the first store."""
    return jobs.daily_channel_job(spark, tables.behavior_docs(spark, folder), _stores(spark)[0],
                                  _document_snapshots(spark, folder), _params(spark))


def publish_document_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily channel job for the last N days from raw documents, one snapshot per day, into the first store."""
    return jobs.document_channel_backfill(spark, tables.behavior_docs(spark, folder), _stores(spark)[0],
                                          _document_snapshots(spark, folder), _params(spark))


def publish_shop_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard job: shop traffic, product popularity and recent visitors replaced in every store."""
    return jobs.shop_dashboard_job(spark, _events(spark, folder), _stores(spark), _params(spark))


def publish_channel_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the channel report for the last N days and replace those days in the first store."""
    p = _params(spark)
    days = TF.previous_days(p.as_of, p.tz, p.days)
    return jobs.channel_report_backfill(spark, _events(spark, folder, (days[0], days[-1])), _stores(spark)[0], p)


def delete_yesterday_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and delete yesterday's channel-report rows of one app in the first store."""
    return jobs.delete_channel_results(spark, _stores(spark)[0], _params(spark))


# --- messages -----------------------------------------------------------------------------------


def _lasting(spark: SparkSession, job: str) -> str:
    """Where a consumer or running report keeps its position and output.

    Below ``spark.clickstack.state`` if that is set, so that the next run goes on from
    there; otherwise in a folder of its own, which starts at the beginning.
    """
    base = spark.conf.get("spark.clickstack.state", "")
    return f"{base.rstrip('/')}/{job}" if base else scratch_path(spark, job)


KAFKA_SERVERS = "spark.clickstack.kafka.servers"


def _kafka_servers(spark: SparkSession) -> str | None:
    return spark.conf.get(KAFKA_SERVERS, None) or None


def _landed_messages(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    """Broker records: from Kafka when ``spark.clickstack.kafka.servers`` is set, else the landed table."""
    servers = _kafka_servers(spark)
    if servers:
        options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics or ["access-log", "pings"]),
                   "startingOffsets": "earliest"}
        return M.message_stream(spark, "kafka", options)
    return tables.stream_table(spark, folder, "messages", MESSAGE_SCHEMA)


def _send(spark: SparkSession, messages: DataFrame, name: str) -> DataFrame:
    """Publishes to Kafka when configured; otherwise lands the messages as files and returns them."""
    servers = _kafka_servers(spark)
    if servers:
        M.publish(messages, "kafka", {"kafka.bootstrap.servers": servers})
        return messages
    out = scratch_path(spark, name)
    M.publish(messages, "parquet", {"path": out})
    return spark.read.parquet(out).select(*messages.columns)


def render_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record rendered as one text line."""
    return M.render_records(tables.messages(spark, folder))


def subscribe_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the access-log and pings topics, consumed as a stream and decoded."""
    state = _lasting(spark, "subscribe")
    M.subscribe_decode(_landed_messages(spark, folder), ["access-log", "pings"], f"{state}/records", f"{state}/position")
    return M.read_records(spark, f"{state}/records", M.DECODED_SCHEMA)


def consume_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The access-log topic consumed as a stream, one rendered line per record."""
    topic = spark.conf.get("spark.clickstack.topic", "access-log")
    state = _lasting(spark, f"consume-{topic}")
    M.consume_topic(_landed_messages(spark, folder, [topic]), topic, f"{state}/records", f"{state}/lines", f"{state}/position")
    return M.read_records(spark, f"{state}/records", M.LINE_SCHEMA).select("partition", "offset", "key", "value", "line")


def access_log_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The access-log topic consumed into typed, validity-flagged access records."""
    state = _lasting(spark, "access-records")
    M.access_log_decode(_landed_messages(spark, folder, ["access-log"]), _params(spark).tz, f"{state}/records", f"{state}/position")
    return M.read_records(spark, f"{state}/records", M.ACCESS_SCHEMA).select(
        "partition", "offset", "key", "accessTime", "site", "clientIP", "valid")


def streaming_access_log_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per client address and local hour, kept from the access-log topic as it arrives."""
    state = _lasting(spark, "hourly-hits")
    M.access_hits_by_hour(_landed_messages(spark, folder, ["access-log"]), _params(spark).tz,
                          f"{state}/records", f"{state}/hits", f"{state}/position")
    return summed_values(spark, f"{state}/hits", M.HOURLY_HITS_SCHEMA, M.HOURLY_HITS_KEYS)


def route_by_key_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Each access hit's partition by the number after its address's last dot."""
    n = _params(spark).partitions
    hits = tables.access_hits(spark, folder)
    M.check_routes(hits, n)
    return hits.select("hit_id", "clientIP", route_partition("clientIP", n).alias("partition"))


def publish_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Access hits published as keyed, routed messages; returns the messages as sent."""
    p = _params(spark)
    hits = tables.access_hits(spark, folder)
    M.check_routes(hits, p.partitions)
    return _send(spark, M.access_log_messages(hits, "access-log", p.partitions, p.tz), "topic-access-log")


def publish_pings(spark: SparkSession, folder: str) -> DataFrame:
    """One unkeyed ping message per access hit; returns the messages as sent."""
    return _send(spark, M.ping_messages(tables.access_hits(spark, folder), "pings", _params(spark).tz),
                 "topic-pings")


# --- continuously updated reports ---------------------------------------------------------------


def _event_stream(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stream_table(spark, folder, "user_behaviors", BEHAVIOR_SCHEMA)


def streaming_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Product popularity kept by a streaming aggregation, after all events have arrived."""
    state = _lasting(spark, "stream-product")
    SR.update_product_views(_event_stream(spark, folder), f"{state}/changes", f"{state}/position")
    return SR.product_popularity_view(spark, f"{state}/changes", _params(spark).shop)


def compact_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """The product popularity kept below spark.clickstack.state, brought up to date and then stored without old versions."""
    if not spark.conf.get("spark.clickstack.state", ""):
        raise ValueError("set spark.clickstack.state to the folder in which the running reports are kept")
    streaming_product_popularity(spark, folder)
    return SR.compact_product_views(spark, f"{_lasting(spark, 'stream-product')}/changes", _params(spark).shop)


def streaming_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily traffic kept by a streaming aggregation, after all events have arrived."""
    p = _params(spark)
    state = _lasting(spark, "stream-daily")
    SR.update_daily_views(_event_stream(spark, folder), p.tz, f"{state}/changes", f"{state}/position")
    return SR.daily_traffic_view(spark, f"{state}/changes", p.shop)


def streaming_recent_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Recent visitors kept by a streaming aggregation, after all events have arrived."""
    state = _lasting(spark, "stream-visitors")
    SR.update_latest_visits(_event_stream(spark, folder), f"{state}/changes", f"{state}/position")
    return SR.recent_visitors_view(spark, f"{state}/changes", _params(spark).shop)


def streaming_channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One app's views per day and channel kept by a streaming aggregation."""
    p = _params(spark)
    state = _lasting(spark, "stream-channels")
    SR.update_channel_counts(_event_stream(spark, folder), p.app, p.tz, f"{state}/changes",
                             f"{state}/position")
    return SR.channel_counts_view(spark, f"{state}/changes", p.app)


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over text lines, after all lines have arrived."""
    state = _lasting(spark, "stream-words")
    lines = tables.stream_table(spark, folder, "text_lines", TEXT_SCHEMA)
    SR.update_word_counts(lines, f"{state}/changes", f"{state}/position")
    return SR.word_counts_view(spark, f"{state}/changes")

