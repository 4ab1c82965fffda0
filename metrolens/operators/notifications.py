"""Throttle incidents to at most one notification per entity and cooldown period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.times import MINUTE, add_seconds
from metrolens.operators.graphs import find_reachable_nodes
from metrolens.operators.timeline import Timeline, greatest, least
from metrolens.sources.scratch import stage

COOLDOWN_SECONDS = 30 * MINUTE
ENTITY_KEYS = ["incident_type", "entity_id"]
NOTIFICATION_SCHEMA = "incident_type STRING, entity_id STRING, notified_at TIMESTAMP, incidents BIGINT, last_event_time TIMESTAMP"


def build_candidate_notifications(incidents: DataFrame) -> DataFrame:
    """Build one candidate notification per incident, before throttling."""
    return incidents.selectExpr(
        *ENTITY_KEYS,
        "event_time AS notified_at",
        "1L AS incidents",
        "event_time AS last_event_time",
    )


def throttle_notifications(
    candidates: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Merge each candidate into the entity's last notification, unless that notification's cooldown has expired.

    A candidate with no others in the preceding cooldown period always notifies and starts a chain. Each candidate links
    to the first one after its own cooldown; the remaining notifications are those reachable from a chain start.
    """
    is_candidate = F.col("is_proposal")
    notified_at = F.col("notified_at")
    events = (
        _merge_notifications(candidates)
        .withColumn("is_proposal", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn(
            "moment",
            F.when(is_candidate, notified_at).otherwise(
                add_seconds(notified_at, cooldown_seconds)
            ),
        )
    )
    is_chain_start = F.coalesce(
        notified_at >= add_seconds("previous", cooldown_seconds), F.lit(True)
    )
    timeline = (
        Timeline.of(events, ENTITY_KEYS, ["moment", "is_proposal"])
        .before(previous=greatest(F.when(is_candidate, notified_at)))
        .with_columns(certain=is_chain_start)
        .after(upcoming=least(F.when(is_candidate, F.struct("notified_at", "certain"))))
    )
    next_eligible_at = F.when(
        ~is_candidate & ~F.col("upcoming.certain"), F.col("upcoming.notified_at")
    )
    nodes = stage(
        timeline.rows.groupBy(
            *ENTITY_KEYS, notified_at.alias("node"), "incidents", "last_event_time"
        ).agg(
            F.bool_or(is_candidate & F.col("certain")).alias("is_start"),
            F.max(next_eligible_at).alias("next_node"),
        )
    ).rows
    reachable_nodes = find_reachable_nodes(
        nodes.where("next_node IS NOT NULL"), ENTITY_KEYS
    ).withColumn("reached", F.lit(True))
    flagged_nodes = nodes.join(
        reachable_nodes, [*ENTITY_KEYS, "node"], "left"
    ).withColumn("own", F.when(F.col("is_start") | F.col("reached"), F.col("node")))
    with_last_notification = (
        Timeline.of(flagged_nodes, ENTITY_KEYS, ["node"])
        .before(covering=greatest(F.col("own")))
        .rows
    )
    return _merge_notifications(
        with_last_notification.withColumn("notified_at", F.coalesce("own", "covering"))
    )


def _merge_notifications(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*ENTITY_KEYS, "notified_at").agg(
        F.sum("incidents").alias("incidents"),
        F.max("last_event_time").alias("last_event_time"),
    )
