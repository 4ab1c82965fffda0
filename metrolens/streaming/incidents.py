"""Streaming incident detection and the downstream jobs that consume its alerts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.functions.times import MINUTE
from metrolens.operators import notifications, zones
from metrolens.operators.incidents import (
    DETAIL_FIELDS,
    add_detection_latency,
    build_incident_json,
    decode_incidents,
)
from metrolens.operators.readings import air_readings
from metrolens.operators.relational import deduplicate_keep_last
from metrolens.sources.filesystem import escape_glob
from metrolens.sources.folders import append_idempotent, empty_dataframe, read_folder
from metrolens.sources.scratch import stage
from metrolens.sources.topics import (
    RECORD_SCHEMA,
    as_records,
    create_topic,
    generate_seq,
    publish,
    read_topic,
    stream_topic,
)
from metrolens.streaming.detectors import (
    BunchingDetector,
    Detector,
    EmergencyDetector,
    GridlockDetector,
)
from metrolens.streaming.runner import (
    KeyedStateStore,
    StateStore,
    MicroBatch,
    start_job,
    start_queries,
)

_ALERT_SCHEMA = "seq BIGINT, junction_id STRING, zone STRING, event_time TIMESTAMP"
_POST_ALERT_AQI_SCHEMA = (
    f"{_ALERT_SCHEMA}, air_readings BIGINT, mean_aqi DOUBLE, peak_aqi DOUBLE"
)
_AQI_AGGREGATE_SCHEMA = "zone STRING, event_time TIMESTAMP, seq BIGINT, readings BIGINT, aqi_sum DOUBLE, aqi_peak DOUBLE"


def start_incident_detection(
    spark: SparkSession,
    air: str,
    traffic: str,
    buses: str,
    topic: str,
    progress: str,
    every: str | None = None,
    disorder_seconds: int | None = None,
    end_of_input: bool = False,
) -> list[StreamingQuery]:
    """Detect incidents in the air, traffic and bus feeds and publish them to one topic.

    Each feed has its own query, so an idle or slow feed never blocks the others. A ping more than ``disorder_seconds``
    behind its route's pings from earlier batches is written to ``bus_bunching/late`` under ``progress``. The default
    is 30 seconds for a live job and 20 minutes for a job that stops after processing its backlog.
    """
    if disorder_seconds is None:
        disorder_seconds = 30 if every else 20 * MINUTE

    def start_detectors() -> Iterator[StreamingQuery]:
        bunching_detector = BunchingDetector(disorder_ms=1000 * disorder_seconds)
        yield _start_bunching_detector(
            spark,
            bunching_detector,
            buses,
            topic,
            f"{progress}/bus_bunching",
            every,
            end_of_input,
        )
        for detector, source in (
            (EmergencyDetector(), air),
            (GridlockDetector(), traffic),
        ):
            yield start_detector(
                spark,
                detector,
                source,
                topic,
                f"{progress}/{detector.incident_type.lower()}",
                every,
            )

    return start_queries(start_detectors())


def start_strict_bunching(
    spark: SparkSession,
    source: str,
    topic: str,
    progress: str,
    every: str | None = None,
    end_of_input: bool = False,
) -> StreamingQuery:
    """Detect only bunching, dropping pings over 30 seconds behind their route's latest ping, even in a backlog."""
    return _start_bunching_detector(
        spark,
        BunchingDetector(strict=True),
        source,
        topic,
        progress,
        every,
        end_of_input,
    )


def _start_bunching_detector(
    spark: SparkSession,
    detector: BunchingDetector,
    source: str,
    topic: str,
    progress: str,
    every: str | None,
    end_of_input: bool,
) -> StreamingQuery:
    """Start the bunching detector with an idle timeout that depends on the run mode.

    An idle route's pings may still arrive, so its checks are flushed at the end of the input, not when a job stops.
    A live job cannot wait for that, and checks an idle route once the others are ``patience_ms`` ahead.
    """
    if end_of_input:
        empty_dataframe(spark, RECORD_SCHEMA).write.parquet(
            _get_trigger_dir(progress), mode="append"
        )
    idle_timeout_ms = 0 if end_of_input else detector.patience_ms if every else None
    return start_detector(
        spark,
        replace(detector, patience_ms=idle_timeout_ms),
        source,
        topic,
        progress,
        every,
    )


def _get_trigger_dir(progress: str) -> str:
    """Return the directory where an empty file triggers a micro-batch, even if the feed has no new records."""
    return f"{progress}/wake-ups"


def start_detector(
    spark: SparkSession,
    detector: Detector,
    source: str,
    topic: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run one detector over its feed and publish its incidents with a null record key."""
    create_topic(spark, topic)
    create_topic(spark, _get_trigger_dir(progress))
    state_store = KeyedStateStore(spark, progress, detector.key, **detector.memory)

    def detect_incidents(batch: MicroBatch) -> None:
        incidents, updated_state = detector.step(batch.rows, state_store.recall(batch))
        if "late" in updated_state:
            append_idempotent(updated_state.pop("late"), f"{progress}/late", batch.name)
        seq = generate_seq(
            spark,
            topic,
            batch.writer,
            lane=list(DETAIL_FIELDS).index(detector.incident_type),
        )
        with_latency = add_detection_latency(incidents, at=F.current_timestamp())
        publish(
            as_records(
                with_latency,
                seq,
                F.lit(None),
                build_incident_json(detector.incident_type),
            ),
            topic,
            batch.name,
        )
        state_store.keep(batch, **updated_state)

    trigger_stream = spark.readStream.schema(RECORD_SCHEMA).parquet(
        escape_glob(_get_trigger_dir(progress))
    )
    records = stream_topic(spark, source).unionByName(trigger_stream)
    return start_job(
        records,
        detect_incidents,
        detector.incident_type.lower(),
        progress,
        every,
        [source],
    )


def read_incidents(spark: SparkSession, topic: str) -> DataFrame:
    return decode_incidents(read_topic(spark, topic))


def start_notifications(
    spark: SparkSession,
    topic: str,
    folder: str,
    progress: str,
    every: str | None = None,
    quiet_seconds: int = notifications.COOLDOWN_SECONDS,
) -> StreamingQuery:
    """Emit a notification for an entity's incident immediately, and append updates as it covers further incidents.

    An out-of-order incident that predates the entity's latest notification counts towards that notification.
    """
    entity_keys = notifications.ENTITY_KEYS
    state_store = StateStore(spark, progress, latest=notifications.NOTIFICATION_SCHEMA)

    def write_notifications(batch: MicroBatch) -> None:
        latest = state_store.recall(batch)["latest"]
        new_candidates = stage(
            notifications.build_candidate_notifications(decode_incidents(batch.rows))
        ).rows
        clamped_candidates = (
            new_candidates.join(
                latest.selectExpr(*entity_keys, "notified_at AS latest_at"),
                entity_keys,
                "left",
            )
            .withColumn("notified_at", F.greatest("notified_at", "latest_at"))
            .drop("latest_at")
        )
        candidates = clamped_candidates.unionByName(
            latest.join(new_candidates, entity_keys, "left_semi")
        )
        updates = stage(
            notifications.throttle_notifications(candidates, quiet_seconds)
        ).rows
        append_idempotent(updates, folder, batch.name)
        state_store.keep(
            batch,
            latest=deduplicate_keep_last(
                updates.unionByName(latest),
                entity_keys,
                F.struct("notified_at", "incidents"),
            ),
        )

    return start_job(
        stream_topic(spark, topic),
        write_notifications,
        "notifications",
        progress,
        every,
        [topic],
    )


def read_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each notification, covering all its incidents so far."""
    updates = read_folder(spark, folder, notifications.NOTIFICATION_SCHEMA)
    return deduplicate_keep_last(
        updates, [*notifications.ENTITY_KEYS, "notified_at"], by="incidents"
    )


def start_gridlock_aftermath(
    spark: SparkSession,
    traffic: str,
    air: str,
    folder: str,
    progress: str,
    every: str | None = None,
    lateness_seconds: int = 20 * MINUTE,
) -> StreamingQuery:
    """Emit each gridlock alert immediately, and update it with its zone's air quality over the next 30 minutes.

    An alert is evicted from state once the air feed is ``lateness_seconds`` past the end of that window. A reading is
    evicted once it can match neither an alert in state nor one that arrives up to ``lateness_seconds`` late.
    """
    detector = GridlockDetector()
    junction_store = KeyedStateStore(
        spark, f"{progress}/junctions", detector.key, **detector.memory
    )
    join_store = StateStore(
        spark, progress, alerts=_ALERT_SCHEMA, air=_AQI_AGGREGATE_SCHEMA
    )
    event_seconds = F.unix_seconds("event_time")

    def join_alerts_with_aqi(batch: MicroBatch) -> None:
        join_state = join_store.recall(batch)
        incidents, junction_state = detector.step(
            batch.rows.where("NOT is_air"), junction_store.recall(batch)
        )
        alerts = incidents.withColumnRenamed("entity_id", "junction_id").select(
            *join_state["alerts"].columns
        )
        alerts = alerts.unionByName(join_state["alerts"])
        new_aqi = zones.aggregate_aqi_by_event_time(
            air_readings(batch.rows.where("is_air"))
        )
        aqi_aggregates = stage(
            new_aqi.unionByName(join_state["air"]), clock=F.max(event_seconds)
        )
        append_idempotent(
            zones.aggregate_aqi_after_alerts(alerts, aqi_aggregates.rows),
            folder,
            batch.name,
        )

        is_expired = (
            event_seconds + zones.POST_ALERT_WINDOW_SECONDS + lateness_seconds
            < F.lit(aqi_aggregates.measures["clock"])
        )
        open_alerts = stage(
            alerts.where(~F.coalesce(is_expired, F.lit(False))),
            oldest=F.min(event_seconds),
        )
        max_traffic_seconds = (
            junction_state["waits"].agg(F.max(event_seconds)).first()[0]
        )
        retained_aqi = aqi_aggregates.rows
        if max_traffic_seconds is not None:
            retention_cutoff = F.least(
                F.lit(max_traffic_seconds - lateness_seconds),
                F.lit(open_alerts.measures["oldest"]),
            )
            retained_aqi = retained_aqi.where(event_seconds >= retention_cutoff)
        junction_store.keep(batch, **junction_state)
        join_store.keep(batch, alerts=open_alerts.rows, air=retained_aqi)

    signals = stream_topic(spark, traffic).withColumn("is_air", F.lit(False))
    readings = stream_topic(spark, air).withColumn("is_air", F.lit(True))
    return start_job(
        signals.unionByName(readings),
        join_alerts_with_aqi,
        "gridlock_aftermath",
        progress,
        every,
        [traffic, air],
    )


def read_post_alert_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert with AQI statistics over all the air readings matched so far."""
    return deduplicate_keep_last(
        read_folder(spark, folder, _POST_ALERT_AQI_SCHEMA), ["seq"], by="air_readings"
    )
