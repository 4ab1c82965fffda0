"""Check each query against its reference SQL, where available, on sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from metrolens.plans.catalog import discover_queries
from metrolens.plans.statements import has_statement
from tests.cities import write_edge_case_dataset, write_empty_dataset
from tests.comparison import assert_matches_reference_sql
from tests.sessions import create_stress_session

QUERIES = discover_queries()
# Reference SQL for model queries covers every column except the last, which holds the prediction.
MODEL_EXAMPLES = {
    "aqi_imputation_model": "index_examples",
    "zone_aqi_forecast": "zone_hour_examples",
    "gridlock_risk_model": "gridlock_examples",
    "bus_eta_model": "kilometre_examples",
}


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sample_data, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since single-threaded planning dominates the runtime of small queries."""
    dataset_paths = {
        "sample": str(sample_data / "sf0.01"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }

    def check_query(city: str, name: str) -> None:
        session = (
            create_stress_session(spark) if city == "awkward" else spark.newSession()
        )
        result = QUERIES[name](session, dataset_paths[city]).toArrow()
        if has_statement(name):
            assert_matches_reference_sql(result, name, dataset_paths[city])
        elif name in MODEL_EXAMPLES:
            assert_matches_reference_sql(
                result.drop_columns(result.schema.names[-1]),
                MODEL_EXAMPLES[name],
                dataset_paths[city],
            )
            assert result.columns[-1].null_count == 0
        assert city == "empty" or len(result) > 0

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["city"], case["name"]): pool.submit(check_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("city", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, city, name):
    outcomes[city, name].result()
