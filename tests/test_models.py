"""Test the models for correct example selection, accuracy on the held-out day and absence of data leakage."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from metrolens.models import shapes
from metrolens.models.air import forecast_next_hour, impute_aqi
from metrolens.operators.readings import parse_bus_pings
from metrolens.plans.forecasts import queries
from tests.builders import METRES_PER_DEGREE, air, make_ping, records
from tests.comparison import assert_same_rows

HOUR, DAY = 3600, 86400


@pytest.fixture(params=["sf0.01", "sf0.1"])
def run(request, spark, sample_data):
    return (
        lambda query: query(spark, str(sample_data / request.param))
        .toArrow()
        .to_pandas()
    )


def mean_absolute_error(predicted: pd.Series | float, actual: pd.Series) -> float:
    return (predicted - actual).abs().mean(skipna=False)


def test_aqi_imputation_beats_median_baseline(run):
    predictions = run(queries.aqi_imputation_model)
    test_set = predictions[predictions.role == "test"]
    assert predictions.predicted_aqi.between(0, 500).all()
    assert mean_absolute_error(
        test_set.predicted_aqi, test_set.aqi
    ) <= 0.3 * mean_absolute_error(test_set.aqi.median(), test_set.aqi)


def test_aqi_forecast_beats_previous_hour_baseline(run):
    predictions = run(queries.zone_aqi_forecast)
    assert mean_absolute_error(
        predictions.predicted_aqi, predictions.actual_aqi
    ) <= 0.95 * mean_absolute_error(predictions.previous_aqi, predictions.actual_aqi)


def test_gridlock_risk_meets_auc_threshold(run):
    predictions = run(queries.gridlock_risk_model)
    num_positives = predictions.gridlock_follows.sum()
    mann_whitney_u = (
        predictions.risk.rank()[predictions.gridlock_follows].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert (
        predictions.risk.between(0, 1).all()
        and mann_whitney_u / (num_positives * (len(predictions) - num_positives))
        >= 0.75
    )


def test_bus_eta_beats_median_baseline(run):
    predictions = run(queries.bus_eta_model)
    actual = predictions.actual_seconds
    assert mean_absolute_error(
        predictions.predicted_seconds, actual
    ) <= 0.9 * mean_absolute_error(actual.median(), actual)


def test_skips_imputation_without_earlier_training_day(spark, tmp_path):
    actual_df = impute_aqi(
        records(spark, [air(0), air(1, None), air(2, None, no2=-1)]),
        str(tmp_path / "model"),
    )
    assert_same_rows(actual_df, [(1, "test", 100.0, None), (2, "imputed", None, None)])


def test_recovers_route_shape_and_stops_from_noisy_tracks(spark):
    """The route runs 2 km north and then 2 km east, and some buses turn back. About 2% of pings are outliers."""
    rng = random.Random(10)
    stops = [600, 1500, 2700, 3600]
    events = []
    for bus in range(14):
        outbound_positions = sorted(
            [0, *range(rng.randrange(40, 160), 4000, 150), *stops, 4000]
        )
        for step, metres_along in enumerate(
            outbound_positions + outbound_positions[::-1][: rng.randrange(20)]
        ):
            north = min(metres_along, 2000) + rng.gauss(0, 5)
            east = max(metres_along - 2000, 0) + rng.gauss(0, 5)
            north += 8000 * (rng.random() < 0.02)
            events.append(
                make_ping(
                    bus * HOUR + 30 * step,
                    f"B{bus}",
                    north,
                    east,
                    speed_kmh=0 if metres_along in stops else 20,
                )
            )
    shape = (
        shapes.route_shapes(parse_bus_pings(records(spark, events)))
        .orderBy("point_no")
        .toArrow()
        .to_pandas()
    )
    north = shape.lat * METRES_PER_DEGREE
    east = shape.lon * METRES_PER_DEGREE
    metres_along = north + east
    assert np.minimum(east.abs(), (north - 2000).abs()).max() < 40
    assert (
        metres_along.is_monotonic_increasing
        and metres_along.iloc[0] < 100
        and metres_along.iloc[-1] > 3900
    )
    assert list(shape.stop_no.dropna()) == [1, 2, 3, 4]
    assert list(metres_along[shape.stop_no.notna()]) == pytest.approx(stops, abs=15)
    assert shape.coverage.min() > 0.9


def test_recovers_full_shape_from_loops_u_shapes_and_partial_trips(spark):
    """Each route lists its vertices (metres north and east) and the distances where its trips start, turn and end."""
    circle = [
        (
            1000 * math.sin(step * math.pi / 32),
            1000 - 1000 * math.cos(step * math.pi / 32),
        )
        for step in range(65)
    ]
    routes = {
        "loop": (circle, [(0, 6280)]),
        "hook": ([(0, 0), (3000, 0), (3000, 800), (500, 800)], [(0, 6300)]),
        "other way back": (
            [(0, 0), (2600, 0), (2600, 600), (0, 600), (0, 100)],
            [(0, 6300)],
        ),
        "never driven whole": (
            [(0, 0), (6300, 0)],
            [(1500, 5000), (2500, 0), (4000, 6300)],
        ),
        "begun in the middle": ([(0, 0), (6300, 0)], [(3000, 6300, 0, 1000)]),
    }
    rng = random.Random(11)
    stops = [700, 2200, 4000, 5600]
    events = []
    for route, (vertices, trips) in routes.items():
        cumulative_metres = np.cumsum([0, *map(math.dist, vertices, vertices[1:])])
        for bus, waypoints in enumerate(trips * (12 // len(trips))):
            positions = [waypoints[0]]
            for start, end in zip(waypoints, waypoints[1:]):
                low, high = sorted((start, end))
                leg_positions = [
                    *range(low + rng.randrange(40, 160), high, 150),
                    *(s for s in stops if low < s < high),
                ]
                positions += [*sorted(leg_positions, reverse=start > end), end]
            for step, metres_along in enumerate(positions):
                north, east = (
                    np.interp(metres_along, cumulative_metres, axis) + rng.gauss(0, 5)
                    for axis in zip(*vertices)
                )
                speed = 0 if metres_along in stops else 20
                events.append(
                    make_ping(
                        bus * HOUR + 30 * step,
                        f"B{bus}",
                        north,
                        east,
                        route=route,
                        speed_kmh=speed,
                    )
                )
    recovered_shapes = (
        shapes.route_shapes(parse_bus_pings(records(spark, events)))
        .orderBy("point_no")
        .toArrow()
        .to_pandas()
    )
    for route, (vertices, _) in routes.items():
        shape, cumulative_metres = recovered_shapes[
            recovered_shapes.route_id == route
        ], np.cumsum([0, *map(math.dist, vertices, vertices[1:])])
        assert shape.metres_along.max() == pytest.approx(6300, abs=350), route
        assert shape.coverage.min() > 0.95 and shape.stretch_no.max() == 1, route
        stop_coords = (
            shape.groupby("stop_no")[["lat", "lon"]].mean().to_numpy()
            * METRES_PER_DEGREE
        )
        assert stop_coords.T == pytest.approx(
            np.array(
                [np.interp(stops, cumulative_metres, axis) for axis in zip(*vertices)]
            ),
            abs=15,
        )
