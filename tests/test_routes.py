"""Tests for enriching bus records with route schedules."""

from __future__ import annotations

import json
import random
import re

import pytest

from metrolens.feeds import BUS_GPS
from metrolens.operators import routes
from metrolens.operators.validation import valid_records
from tests.builders import (
    TABLE_ARROW_SCHEMAS,
    make_ping,
    serialize_event,
    make_record,
    records,
    build_arrow_table,
)
from tests.comparison import assert_same_rows

TIMETABLE_ROWS = [
    (1, "R1", "first line", None, None),
    (2, "R1", "last line", None, None),
    (3, "R2", None, None, None),
]


def versions(session, changes):
    timetable_df = session.createDataFrame(
        build_arrow_table(
            [*TIMETABLE_ROWS, (4, "", "nameless", None, None)],
            TABLE_ARROW_SCHEMAS["route_schedule"],
        )
    )
    return routes.union_route_versions(timetable_df, records(session, changes))


def test_enrich_prefers_record_key_and_matches_all_null_schedule(spark):
    keys_and_routes = [
        ("R1", "R2"),
        ("", "R2"),
        (None, "R9"),
        ("", ""),
        (None, None),
        ("r1", "R1"),
    ]
    pings_df = valid_records(
        records(
            spark,
            [
                make_record(make_ping(0, "B", route=route_id), key)
                for key, route_id in keys_and_routes
            ],
        ),
        BUS_GPS,
    )
    enriched_df = routes.enrich(
        pings_df,
        routes.build_schedule_lookup(
            routes.current_routes(versions(spark, [make_record(None, "R1")]))
        ),
    )
    expected = [
        (1, "last line", True),
        (2, None, True),
        *((seq, None, False) for seq in range(3, 7)),
    ]
    assert_same_rows(
        enriched_df.select("seq", "route_name", "schedule_match"), expected
    )


@pytest.mark.parametrize("change_count", [40, 10_000])
def test_as_of_join_matches_brute_force(strained, change_count):
    rng = random.Random(12)
    changes = [
        (rng.choice(["R1", "R1", "R3"]), rng.randrange(5, 30))
        for _ in range(change_count)
    ]
    pings = [(rng.choice(["R1", "R3", "R9"]), rng.randrange(35)) for _ in range(120)]
    versions_df = versions(
        strained,
        [
            make_record({"route_name": f"change {n}"}, *change)
            for n, change in enumerate(changes)
        ],
    )
    pings_df = valid_records(
        records(strained, [make_record(make_ping(0, "B"), *ping) for ping in pings]),
        BUS_GPS,
    )

    def get_expected_route_name(route_id: str, arrival_time: int) -> str | None:
        name_history = [
            f"change {n}"
            for n, (key, change_time) in enumerate(changes)
            if key == route_id and change_time <= arrival_time
        ]
        return ["last line" if route_id == "R1" else None, *name_history][-1]

    enriched_df = routes.enrich_as_of_arrival(pings_df, versions_df).select(
        "seq", "route_name"
    )
    assert_same_rows(
        enriched_df,
        [
            (seq, get_expected_route_name(*ping))
            for seq, ping in enumerate(pings, start=1)
        ],
    )


def test_as_of_join_plan_is_independent_of_version_count(spark):
    def get_plan_operators(change_count: int) -> list[str]:
        versions_df = versions(
            spark,
            [
                make_record({"route_name": "changed"}, "R1", second)
                for second in range(change_count)
            ],
        )
        enriched_df = routes.enrich_as_of_arrival(
            valid_records(records(spark, [make_ping(0, "B")]), BUS_GPS), versions_df
        )
        return re.findall(
            r"- (\w+)", enriched_df._jdf.queryExecution().executedPlan().toString()
        )

    assert get_plan_operators(10_000) == get_plan_operators(2) and not {
        "Sort",
        "Exchange",
    } & set(get_plan_operators(2))


def test_enriched_json_preserves_numeric_literals(spark):
    unknown_fields = (
        '{"z": 1e400, "m": {"b": [20.0, -0, 1E+2], "a": "\\" 7"}, "9": %s, '
        % ("1234567" * 6)
    )
    input_json = unknown_fields + serialize_event(make_ping(0, "B"))[1:]
    pings_df = valid_records(records(spark, [make_record(input_json, "R2")]), BUS_GPS)
    enriched_df = routes.enrich(
        pings_df,
        routes.build_schedule_lookup(routes.current_routes(versions(spark, []))),
    )
    output = json.loads(
        enriched_df.select(routes.build_enriched_json()).first()[0],
        parse_float=list,
        parse_int=list,
    )
    schedule = {**dict.fromkeys(routes.SCHEDULE_COLUMNS), "schedule_match": True}
    assert output == {
        **json.loads(input_json, parse_float=list, parse_int=list),
        **schedule,
    }
    assert list(output) == sorted(output) and list(output["m"]) == ["a", "b"]
