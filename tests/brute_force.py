"""Brute-force reference implementations that process one event at a time."""

from __future__ import annotations

import itertools
import math
from collections.abc import Hashable, Iterable
from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def metres(a: dict, b: dict) -> float:
    """Return the great-circle distance, computed from chord length to stay independent of the library's formula."""

    def to_unit_vector(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def millis(event: dict) -> int:
    return (datetime.fromisoformat(event["timestamp"]) - _EPOCH) // timedelta(
        milliseconds=1
    )


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def drop_late_pings(pings: list[dict]) -> list[dict]:
    max_time_by_route, on_time_pings = {}, []
    for ping in pings:
        max_time_by_route[ping["route_id"]] = max(
            max_time_by_route.get(ping["route_id"], -math.inf), millis(ping)
        )
        if millis(ping) >= max_time_by_route[ping["route_id"]] - 30_000:
            on_time_pings.append(ping)
    return on_time_pings


def bunching(pings: list[dict]) -> list[tuple]:
    """Return the route, both bus IDs, deadline and distance for each bunching alert."""
    alerts, end_ms = [], max(map(millis, pings))
    route_buses = sorted({(ping["route_id"], ping["bus_id"]) for ping in pings})
    for (route, bus_a), (other_route, bus_b) in itertools.combinations(route_buses, 2):
        if route != other_route:
            continue
        pair_pings = sorted(
            (
                p
                for p in pings
                if p["route_id"] == route and p["bus_id"] in (bus_a, bus_b)
            ),
            key=millis,
        )
        latest_pings, deadline_ms, alerted = {}, None, False
        for now_ms, ping in [
            *((millis(ping), ping) for ping in pair_pings),
            (end_ms, None),
        ]:
            if deadline_ms is not None and now_ms > deadline_ms + 30_000:
                alerted = all(
                    millis(position) >= deadline_ms - 90_000
                    for position in latest_pings.values()
                )
                if alerted:
                    alert_time = _EPOCH + timedelta(milliseconds=deadline_ms)
                    alerts.append(
                        (
                            route,
                            bus_a,
                            bus_b,
                            alert_time,
                            round(metres(*latest_pings.values()), 1),
                        )
                    )
                deadline_ms = None
            if ping:
                latest_pings[ping["bus_id"]] = ping
                if len(latest_pings) < 2 or metres(*latest_pings.values()) > 200:
                    deadline_ms, alerted = None, False
                elif deadline_ms is None and not alerted:
                    deadline_ms = now_ms + 300_000
    return alerts


def nearest_gaps(pings: list[dict]) -> list[tuple]:
    latest_pings, rows = {}, []
    for seq, ping in sorted(
        enumerate(pings, start=1), key=lambda item: millis(item[1])
    ):
        route, bus = ping["route_id"], ping["bus_id"]
        active_pings = [
            p
            for (r, b), p in latest_pings.items()
            if r == route and b != bus and millis(ping) - millis(p) <= 90_000
        ]
        gap, nearest_bus = min(
            ((metres(ping, other), other["bus_id"]) for other in active_pings),
            default=(None, None),
        )
        rows.append((seq, route, bus, nearest_bus, gap))
        latest_pings[route, bus] = ping
    return rows
