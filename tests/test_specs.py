"""Check that every query with a SQL spec returns the same results as that spec."""

from pathlib import Path

import pytest

import starloom
from starloom.audits import queries as audits
from starloom.jobs import layer_queries, load_queries
from starloom.matching import queries as matching
from starloom.models import queries as models
from starloom.parallel import try_run_parallel
from starloom.plans import queries as plans
from starloom.reports import queries as reports
from starloom.specs import load_spec_sql
from tests.support.sessions import LARGE_DATA_CONF, NON_UTC_TIME_ZONE_CONF, settings
from tests.support.statements import assert_result_schema, assert_matches_sql

QUERY_MODULES = (plans, reports, audits, matching, models, load_queries, layer_queries)
SPEC_STATEMENTS = {
    path.stem: load_spec_sql(path.parents[1].name, path.stem)
    for path in sorted(Path(starloom.__file__).parent.glob("*/sql/*.sql"))
    if path.stem != "shared_definitions"
}
SPEC_STATEMENTS["fact_incremental_merge"] = SPEC_STATEMENTS["fact_orders"]
CONF_BY_DATASET = {
    "sample_dir": {},
    "messy_dir": LARGE_DATA_CONF | NON_UTC_TIME_ZONE_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(spark, request):
    """Compare each selected query with its SQL spec on one dataset, in parallel to save time."""
    folder = request.getfixturevalue(request.param)

    def assert_matches_spec(name):
        (query,) = (
            getattr(module, name) for module in QUERY_MODULES if hasattr(module, name)
        )
        result_df = query(spark, folder)
        assert_result_schema(result_df, name)
        assert_matches_sql(result_df, folder, SPEC_STATEMENTS[name])

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with settings(spark, CONF_BY_DATASET[request.param]):
        return try_run_parallel(spark, assert_matches_spec, query_names, at_a_time=6)


@pytest.mark.parametrize("name", SPEC_STATEMENTS)
def test_query_matches_sql_spec(comparisons, name):
    comparisons[name].result()
