"""Feed health: delivery counts, lag, rates, lateness, duplicates and sustained alerts.

These re-aim the consumer's counters and the alert rules as aggregates over the
records themselves, so they can be recomputed for any period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import RECORD_NAME, is_finite
from eventide.functions.sequence import running_max_before, with_chunk
from eventide.operators.rules import LAG_LIMITS_MS, lag_ms
from eventide.schemas import TOPIC_FORMATS
from eventide.sources.feeds import valid_price

FEEDS = ["stock_ticks", "user_events", "sensor_readings", "weather_readings"]

LATE_DELAY_MS = 600_000
RATE_WINDOW = "5 minutes"
RATE_STEP = "30 seconds"
RATE_WINDOW_SECONDS = 300.0


def failure_condition(feed: str) -> Column:
    """Validation failure of a record of ``feed``; user events never fail."""
    if feed == "stock_ticks":
        return ~valid_price()
    if feed == "sensor_readings":
        return ~is_finite("value")
    if feed == "weather_readings":
        return ~(is_finite("temperature") & is_finite("humidity") & is_finite("pressure")
                 & is_finite("wind_speed"))
    return F.lit(False)


def message_format(topic: str | Column = "topic") -> Column:
    """Wire format of a feed topic, from the topic name."""
    pairs = []
    for name, fmt in TOPIC_FORMATS.items():
        pairs += [F.lit(name), F.lit(fmt)]
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.create_map(*pairs)[t]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_record(feed_df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per record name with the number of copies delivered and ``columns``.

    Copies are identical, so any copy's values will do; the count keeps the
    redeliveries visible. One shuffle on the record name.
    """
    return feed_df.groupBy(*RECORD_NAME).agg(
        F.count("*").alias("copies"), *[F.first(c).alias(n) for n, c in columns.items()])


def message_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in FEEDS:
        records = per_record(feeds[name], {"failed": failure_condition(name)})
        parts.append(records.groupBy("topic").agg(
            F.sum("copies").alias("received"),
            F.count("*").alias("distinct_records"),
            F.count_if("failed").alias("failed")))
    return _union(parts).select(
        "topic", message_format().alias("message_format"),
        F.col("received").cast("bigint"), F.col("distinct_records").cast("bigint"),
        (F.col("distinct_records") - F.col("failed")).cast("bigint").alias("accepted"),
        F.col("failed").cast("bigint"))


def _distinct_lags(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union([feeds[n].dropDuplicates(RECORD_NAME).select("topic", lag_ms().alias("lag_ms"))
                   for n in FEEDS])


def lag_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    return _distinct_lags(feeds).groupBy("topic").agg(
        F.count("*").alias("record_count"), F.sum("lag_ms").alias("total_lag_ms"),
        F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
    ).select("topic", F.col("record_count").cast("bigint"), F.col("total_lag_ms").cast("bigint"),
             (F.col("total_lag_ms") / F.col("record_count")).alias("mean_lag_ms"),
             "min_lag_ms", "max_lag_ms")


def lag_quantiles(feeds: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 lag per topic (rank error at most 1 / ``accuracy``)."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return _distinct_lags(feeds).groupBy("topic").agg(
        F.count("*").alias("record_count"), q.alias("q")).select(
        "topic", F.col("record_count").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("p50_lag_ms"),
        F.col("q")[1].cast("bigint").alias("p95_lag_ms"),
        F.col("q")[2].cast("bigint").alias("p99_lag_ms"))


def message_rates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows consumed per second per topic, 5-minute windows every 30 seconds (by ingest time)."""
    rows = _union([feeds[n].select("topic", "ingest_time") for n in FEEDS])
    return rows.groupBy("topic", F.window("ingest_time", RATE_WINDOW, RATE_STEP).alias("w")).agg(
        F.count("*").alias("message_count")).select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "message_count", (F.col("message_count") / RATE_WINDOW_SECONDS).alias("messages_per_second"))


def producer_send_counts(attempts: DataFrame) -> DataFrame:
    """Attempts, successes and failures per producer and topic: an 'ALL' row, plus one
    per error class found among failures. One aggregation over exploded keys."""
    keyed = attempts.select(
        "producer_instance", "topic", "message_format", "outcome",
        F.explode(F.array(F.lit("ALL"), F.col("error_class"))).alias("error_class"))
    return keyed.filter(F.col("error_class").isNotNull()).groupBy(
        "producer_instance", "topic", "error_class").agg(
        F.min("message_format").alias("message_format"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == "SENT").alias("sent"),
        F.count_if(F.col("outcome") == "FAILED").alias("failed"),
    ).filter((F.col("error_class") == "ALL") | (F.col("failed") > 0)).select(
        "producer_instance", "topic", "error_class", "message_format",
        F.col("attempts").cast("bigint"), F.col("sent").cast("bigint"),
        F.col("failed").cast("bigint"),
        (F.col("failed") / F.col("attempts")).alias("failure_ratio"))


def producer_rates(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(
        "producer_instance", F.window("attempted_at", RATE_WINDOW, RATE_STEP).alias("w")).agg(
        F.count_if(F.col("outcome") == "SENT").alias("sent"),
        F.count_if(F.col("outcome") == "FAILED").alias("failed")).select(
        "producer_instance", F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), F.col("sent").cast("bigint"),
        F.col("failed").cast("bigint"),
        (F.col("sent") / RATE_WINDOW_SECONDS).alias("sent_per_second"),
        (F.col("failed") / RATE_WINDOW_SECONDS).alias("failed_per_second"))


def mark_late(records: DataFrame, delay_ms: int = LATE_DELAY_MS, chunk_ms: int = 60_000) -> DataFrame:
    """Add ``watermark_ms`` and ``is_late`` to distinct records of one or more feeds.

    The watermark of a record is the greatest event time among records of the
    same topic that arrived strictly before it, minus ``delay_ms``, as a stream
    would hold it. Arrival order is (ingest time, partition, offset); the
    running maximum is computed per (topic, arrival chunk) and carried across
    chunks, so no single task sees a whole topic.
    """
    rows = records.withColumn("_arrival_us", F.unix_micros("ingest_time"))
    rows = with_chunk(rows, "_arrival_us", chunk_ms * 1000)
    rows = running_max_before(rows, ["topic"], ["_arrival_us", "topic_partition", "record_offset"],
                              "timestamp", out="_max_before")
    return rows.withColumn("watermark_ms", F.col("_max_before") - F.lit(delay_ms)).withColumn(
        "is_late", F.coalesce(F.col("timestamp") < F.col("watermark_ms"), F.lit(False))
    ).drop("_arrival_us", "chunk", "_max_before")


def late_arrivals(feeds: dict[str, DataFrame], delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    records = _union([feeds[n].dropDuplicates(RECORD_NAME).select(
        "topic", "topic_partition", "record_offset", "record_key", "timestamp", "ingest_time")
        for n in FEEDS])
    return mark_late(records, delay_ms).filter("is_late").select(
        "topic", "topic_partition", "record_offset", "record_key",
        F.timestamp_millis("timestamp").alias("event_time"), "ingest_time",
        F.timestamp_millis("watermark_ms").alias("watermark"),
        (F.col("watermark_ms") - F.col("timestamp")).alias("lateness_ms"))


def payload_columns(df: DataFrame) -> list[Column]:
    """Payload of a feed row as groupable columns: maps become sorted entry arrays."""
    envelope = set(RECORD_NAME) | {"record_key", "ingest_time"}
    cols = []
    for field in df.schema.fields:
        if field.name in envelope:
            continue
        if field.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(F.col(field.name))).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return cols


def redelivery_duplicates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows delivered twice, and records that repeat a payload under a new offset."""
    parts = []
    for name in FEEDS:
        df = feeds[name]
        records = per_record(df, {})
        counts = records.groupBy("topic").agg(
            F.sum("copies").alias("rows"), F.count("*").alias("distinct_records"))
        payloads = (df.dropDuplicates(RECORD_NAME).select("topic", *payload_columns(df))
                    .distinct().groupBy("topic").agg(F.count("*").alias("distinct_payloads")))
        parts.append(counts.join(payloads, "topic", "left"))
    return _union(parts).select(
        "topic", F.col("rows").cast("bigint"), F.col("distinct_records").cast("bigint"),
        (F.col("rows") - F.col("distinct_records")).cast("bigint").alias("redelivered_rows"),
        F.col("distinct_payloads").cast("bigint"),
        (F.col("distinct_records") - F.col("distinct_payloads")).cast("bigint").alias("retried_records"))


def feed_health_report(feeds: dict[str, DataFrame], delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Hourly (by arrival) deliveries, distinct records, redeliveries, lag alerts,
    late records and worst lag per topic."""
    parts = []
    for name in FEEDS:
        limit = LAG_LIMITS_MS.get(name)
        records = per_record(feeds[name], {
            "record_key": F.col("record_key"), "timestamp": F.col("timestamp"),
            "ingest_time": F.col("ingest_time")})
        parts.append(records.withColumn("limit_ms", F.lit(limit).cast("bigint")))
    records = mark_late(_union(parts), delay_ms).withColumn("lag_ms", lag_ms())
    return records.groupBy("topic", F.window("ingest_time", "1 hour").start.alias("hour_start")).agg(
        F.sum("copies").alias("received"),
        F.count("*").alias("distinct_records"),
        F.count_if(F.col("lag_ms") > F.col("limit_ms")).alias("lag_alerts"),
        F.count_if("is_late").alias("late_records"),
        F.max("lag_ms").alias("max_lag_ms"),
    ).select("topic", "hour_start", F.col("received").cast("bigint"),
             F.col("distinct_records").cast("bigint"),
             (F.col("received") - F.col("distinct_records")).cast("bigint").alias("redelivered"),
             F.col("lag_alerts").cast("bigint"), F.col("late_records").cast("bigint"),
             "max_lag_ms")


def delivery_reconciliation(attempts: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Sends reported per topic and hour against records landed. A union and one
    aggregation, so hours present on only one side get zeros without a join."""
    zero = F.lit(0).cast("bigint")
    sends = attempts.select(
        "topic", F.window("attempted_at", "1 hour").start.alias("hour_start"),
        F.when(F.col("outcome") == "SENT", 1).otherwise(0).cast("bigint").alias("sent"),
        F.when(F.col("outcome") == "FAILED", 1).otherwise(0).cast("bigint").alias("failed"),
        zero.alias("landed"))
    landed = _union([feeds[n].dropDuplicates(RECORD_NAME).select(
        "topic", F.window("ingest_time", "1 hour").start.alias("hour_start"),
        zero.alias("sent"), zero.alias("failed"), F.lit(1).cast("bigint").alias("landed"))
        for n in FEEDS])
    return sends.unionByName(landed).groupBy("topic", "hour_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["sent", "failed", "landed"]]).withColumn(
        "difference", F.col("sent") - F.col("landed"))


# Sustained alert rules: name, series kind, qualifying rows, comparison, limit, duration.
SUSTAINED_RULES = [
    ("PRODUCER_FAILURE_RATE", "producer", "failed", ">", 0.02, 300),
    ("PRODUCER_THROUGHPUT_DROP", "producer", "sent", "<", 100.0, 600),
    ("CONSUMER_ERROR_RATE", "topic", "errors", ">", 0.05, 300),
]


def sustained_alerts(attempts: DataFrame, consumed: DataFrame, step_s: int = 30,
                     window_s: int = 300) -> DataFrame:
    """Runs of evaluation instants where a rate rule holds without a break.

    ``attempts`` are producer sends (series = producer instance); ``consumed``
    holds ``topic``, ``record_time`` and ``is_error`` per consumed record
    (series = topic). Instants are multiples of ``step_s`` from a series' first
    row to ``window_s`` after its last; the rate at t counts rows in
    (t - window, t]. A run lasting at least the rule's duration fires; it
    resolves one step after its last instant, unless it lasts to the end.
    """
    step_us = step_s * 1_000_000
    window_us = window_s * 1_000_000
    events = attempts.select(
        F.lit("producer").alias("kind"), F.col("producer_instance").alias("series"),
        F.unix_micros("attempted_at").alias("t_us"),
        (F.col("outcome") == "FAILED").alias("failed"), (F.col("outcome") == "SENT").alias("sent"),
        F.lit(False).alias("errors"),
    ).unionByName(consumed.select(
        F.lit("topic").alias("kind"), F.col("topic").alias("series"),
        F.unix_micros("record_time").alias("t_us"), F.lit(False).alias("failed"),
        F.lit(False).alias("sent"), F.coalesce(F.col("is_error"), F.lit(False)).alias("errors")))

    def ceil_to_step(c: Column) -> Column:
        return (F.ceil(c / F.lit(step_us)) * F.lit(step_us)).cast("bigint")

    # A row at x counts at the instants t with x <= t < x + window: the first of
    # them is its slot, ceil(x / step) * step. Count rows per slot (map-side
    # combined); the rows themselves are read once.
    counts = events.groupBy("kind", "series", ceil_to_step(F.col("t_us")).alias("t_us")).agg(
        F.count_if("failed").alias("failed"), F.count_if("sent").alias("sent"),
        F.count_if("errors").alias("errors"))
    # Evaluation instants of each series, from its first slot to its last slot plus
    # the window (bounded by its time span, not its rows).
    spans = counts.groupBy("kind", "series").agg(F.min("t_us").alias("first_us"),
                                                 F.max("t_us").alias("last_slot_us"))
    grid = spans.select(
        "kind", "series",
        F.explode(F.sequence(F.col("first_us"), F.col("last_slot_us") + F.lit(window_us),
                             F.lit(step_us).cast("bigint"))).alias("t_us"),
        (F.col("last_slot_us") + F.lit(window_us)).alias("final_us"))
    slots = grid.join(counts, ["kind", "series", "t_us"], "left").na.fill(
        0, ["failed", "sent", "errors"])
    # The rate at t sums the last window / step slots.
    recent = (Window.partitionBy("kind", "series").orderBy("t_us")
              .rowsBetween(-(window_s // step_s - 1), Window.currentRow))
    rates = slots.select("kind", "series", "t_us", "final_us",
                         *[F.sum(c).over(recent).alias(c) for c in ["failed", "sent", "errors"]])
    # Every rule of the series' kind, evaluated in one pass.
    checks = []
    for rule, kind, what, op, limit, _ in SUSTAINED_RULES:
        rate = F.col(what) / F.lit(float(window_s))
        holds = rate > limit if op == ">" else rate < limit
        checks.append(F.when((F.col("kind") == kind) & holds, F.lit(rule)))
    held = rates.select("series", "t_us", "final_us",
                        F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("rule"))
    order = Window.partitionBy("rule", "series").orderBy("t_us")
    island = F.col("t_us") / F.lit(step_us) - F.row_number().over(order)
    held = held.withColumn("island", island.cast("bigint"))
    durations = F.create_map(*[x for r in SUSTAINED_RULES for x in (F.lit(r[0]), F.lit(r[5]))])
    spans_of_runs = held.groupBy("rule", "series", "island").agg(
        F.min("t_us").alias("first_us"), F.max("t_us").alias("last_us"),
        F.max("final_us").alias("final_us"))
    dur_us = durations[F.col("rule")].cast("bigint") * F.lit(1_000_000)
    return spans_of_runs.filter(F.col("last_us") - F.col("first_us") >= dur_us).select(
        "rule", "series",
        F.timestamp_micros("first_us").alias("pending_since"),
        F.timestamp_micros(F.col("first_us") + dur_us).alias("fired_at"),
        F.when(F.col("last_us") == F.col("final_us"), F.lit(None).cast("timestamp"))
        .otherwise(F.timestamp_micros(F.col("last_us") + F.lit(step_us))).alias("resolved_at"))


def alert_digest(alerts: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Hourly count of alerts and distinct subjects per alert type.

    ``alerts`` holds (alert type, alert rows, subject column, time column).
    """
    rows = _union([df.select(F.lit(kind).alias("alert_type"), F.col(subject).alias("subject"),
                             F.col(time_col).alias("t"))
                   for kind, df, subject, time_col in alerts])
    return rows.groupBy(F.window("t", "1 hour").start.alias("hour_start"), "alert_type").agg(
        F.count("*").alias("alerts"), F.count_distinct("subject").alias("subjects")).select(
        "hour_start", "alert_type", F.col("alerts").cast("bigint"), F.col("subjects").cast("bigint"))


def alert_incidents(alerts: list[tuple[str, DataFrame, str, str]], quiet_ms: int = 300_000,
                    chunk_ms: int = 60_000) -> DataFrame:
    """Alerts of one type and subject folded into incidents, which end when nothing comes for ``quiet_ms``.

    Alerts are first counted by time and cut into runs per (subject, time chunk); the runs are then
    stitched, so a subject that alerts all the time is spread over its chunks.
    """
    subject = ["alert_type", "subject"]
    times = with_chunk(_union([rows.select(
        F.lit(kind).alias("alert_type"), F.col(name).alias("subject"), F.unix_micros(time).alias("us"))
        for kind, rows, name, time in alerts]).groupBy(*subject, "us").agg(F.count("*").alias("alerts")), "us", chunk_ms * 1000)

    def numbered(rows: DataFrame, part: list[str], order: str, end: str, name: str) -> DataFrame:
        along = Window.partitionBy(*part).orderBy(order)
        starts = F.coalesce(F.col(order) - F.lag(end).over(along) > quiet_ms * 1000, F.lit(True))
        return rows.withColumn("starts", starts.cast("int")).withColumn(name, F.sum("starts").over(along))

    merged = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("alerts").alias("alerts")]
    runs = numbered(times, [*subject, "chunk"], "us", "us", "run").withColumns(
        {"first": F.col("us"), "last": F.col("us")}).groupBy(*subject, "chunk", "run").agg(*merged)
    return numbered(runs, subject, "first", "last", "incident").groupBy(*subject, "incident").agg(*merged).select(
        *subject, F.timestamp_micros("first").alias("incident_start"), F.timestamp_micros("last").alias("incident_end"), "alerts")


def delivery_audit(receipts: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Positions at which acknowledged sends and landed records do not pair one to one.

    Copies of a record are one record. Receipts without a position are left out, so what
    they confirmed counts as unconfirmed.
    """
    sent = receipts.filter("topic_partition IS NOT NULL AND record_offset IS NOT NULL").select(
        *RECORD_NAME, F.lit(1).alias("receipt"), "acked_at")
    landed = _union([feeds[name].select(*RECORD_NAME, F.lit(0).alias("receipt"), "ingest_time") for name in FEEDS])
    # One shuffle of both sides: a position's receipts and landed copies are summed up together.
    positions = sent.unionByName(landed, allowMissingColumns=True).groupBy(*RECORD_NAME).agg(
        F.sum("receipt").alias("receipts"), F.min("acked_at").alias("first_acked_at"),
        F.min("ingest_time").alias("ingest_time"), F.min("receipt").alias("never_landed"))
    status = (F.when(F.col("never_landed") == 1, "NOT_LANDED").when(F.col("receipts") == 0, "NO_RECEIPT")
              .when(F.col("receipts") > 1, "SEVERAL_RECEIPTS"))
    return positions.withColumn("status", status).filter("status IS NOT NULL").select(
        *RECORD_NAME, "status", "receipts", "first_acked_at", "ingest_time")
