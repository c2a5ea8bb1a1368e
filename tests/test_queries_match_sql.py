"""Compare each query with its reference SQL, where one exists, on the sample tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_reference_sql
from wattgale.queries import (
    downloads,
    hazards,
    imports,
    loads,
    losses,
    marts,
    price_study,
    quality,
    sql,
    streams,
    warehouse,
)

QUERIES = {
    name: function
    for module in (
        streams,
        warehouse,
        imports,
        loads,
        downloads,
        quality,
        marts,
        hazards,
        losses,
        price_study,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_reference_sql(name, data_dir))
