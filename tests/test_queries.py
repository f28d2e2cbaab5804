"""Test named queries on typical, edge-case and empty tables, against DuckDB where possible."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from shoptrail import catalog
from tests.comparing import assert_matches_sql, get_query_plan

QUERIES = catalog.queries()
STATEMENTS = catalog.get_duckdb_statements()
SHOP_FIXTURES = ("small_shop", "awkward_shop", "empty_shop")
QUERIES_REQUIRING_SOURCE = ("load_tagged_timings", "compare_timings")
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


class QueryResult(NamedTuple):
    rows: pa.Table
    columns: str
    plan: str


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> QueryResult:
        session = spark.newSession()
        result = QUERIES[name](session, data_dir)
        columns = ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)
        return QueryResult(result.toArrow(), columns, get_query_plan(result))

    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (i.callspec.params["name"], i.callspec.params["shop"]) for i in selected
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, outcomes, name, shop):
    future = outcomes[name, shop]
    if shop == "empty_shop" and name in QUERIES_REQUIRING_SOURCE:
        assert "None of the sources has been delivered" in str(future.exception())
    else:
        assert_matches_sql(
            future.result().rows, request.getfixturevalue(shop), STATEMENTS[name]
        )


@pytest.mark.parametrize("shop", ["awkward_shop"])
@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_join_or_row_wise_python_udf(outcomes, name, shop):
    plan = outcomes[name, shop].result().plan
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("shop", ["awkward_shop"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_schema_matches_docs(outcomes, name, shop):
    entry = f"| `{name}` | {QUERIES[name].__doc__} | `{outcomes[name, shop].result().columns}` |"
    assert entry in QUERY_DOCS_PATH.read_text(encoding="utf-8").splitlines()
