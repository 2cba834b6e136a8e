"""Cross-check every query that has a SQL equivalent against its DuckDB reference."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from carbonpanel import crosscheck
from carbonpanel.operators.slicing import HOT_GROUP_ROWS
from carbonpanel.queries import QUERIES
from tests import builders
from tests.comparing import assert_same_rows, run_reference_query
from tests.odd_tables import generate_edge_case_tables

CROSSCHECKED_QUERIES = sorted(QUERIES.keys() & crosscheck.names())
SKEW_AWARE_QUERIES = (
    "access_emissions_correlation",
    "co2_version_history",
    "emissions_inequality",
    "fct_country_ranking",
    "fct_emissions_trend",
    "fetch_audit",
    "fossil_dependence",
    "indicator_restatements",
    "page_records",
    "ranking_revision_impact",
    "stream_profile_changes",
    "top_emitters_since_1990",
)
CASES = [
    *(
        (tables, name)
        for tables in ("sample", "odd", "empty")
        for name in CROSSCHECKED_QUERIES
    ),
    *(("odd_and_hot", name) for name in SKEW_AWARE_QUERIES),
]


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = builders.write_landed_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )
    empty_dir = builders.write_landed_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": sample_dir("0.01"),
        "odd": edge_case_dir,
        "odd_and_hot": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since single-threaded query planning dominates each."""
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_GROUP_ROWS, 5)

    def run_query(tables: str, name: str):
        session = skew_session if tables == "odd_and_hot" else spark
        return QUERIES[name](session, folders[tables]).toArrow()

    callspecs = [
        item.callspec for item in request.session.items if item.parent is request.node
    ]
    cases = [
        (callspec.params["tables"], callspec.params["name"]) for callspec in callspecs
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    assert_same_rows(
        results[tables, name].result(), run_reference_query(name, folders[tables])
    )
