"""Test jobs on sample, edge-case and empty data, comparing with reference SQL where possible."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, query
from tillstar import sql_specs
from tillstar.jobs import JOBS

EXACT_JOBS = [job for job in JOBS if job in sql_specs.names()]

# Unique key columns for the sampling, estimation and model jobs. Their accuracy is tested
# separately.
APPROXIMATE_JOB_KEYS = {
    "sample_order_lines": [],
    "approx_distinct_customers": ["period_type", "period_start"],
    "approx_order_value_quantiles": ["shipper_id"],
    "approx_best_sellers": ["product_id"],
    "forecast_daily_revenue": ["actual_date"],
    "segment_customers": ["customer_id"],
    "predict_returning_customers": ["customer_id"],
    "suggest_missing_categories": ["product_id"],
    "recommend_products": ["customer_id", "product_id"],
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected job, keyed by job name.

    Jobs run concurrently because a single job leaves most cores idle on data this small.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = [test.callspec.params["job"] for test in tests if hasattr(test, "callspec")]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(lambda job=job: JOBS[job](spark, data_dir).toArrow())
        for job in dict.fromkeys(jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", APPROXIMATE_JOB_KEYS)
def test_approximate_job_output_has_unique_keys(job, results):
    key_counts = to_multiset(results[job].result().select(APPROXIMATE_JOB_KEYS[job]))
    assert set(key_counts.values()) <= {1}
