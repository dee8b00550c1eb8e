"""Check each query against its reference SQL, where available, on sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql.types import StructType

from tests.messy_shop import generate_messy_shop
from tests.result_schemas import DESCENDING_SORT_COLUMNS, RESULT_SCHEMAS
from tests.support import assert_same_rows, run_sql, write_shop
from tillworks.operators.quality import DataQualityError
from tillworks.queries import (
    customers_sql,
    engagement_sql,
    fraud_sql,
    jobs_sql,
    quality_sql,
    shop_sql,
    storage_sql,
    streams_sql,
)
from tillworks.queries.index import discover_queries

QUERIES = discover_queries()

# By default, a query's reference SQL is the constant of the same name in <topic>_sql. These are the exceptions.
REFERENCE_SQL_OVERRIDES = {
    "prepare_tables_job": jobs_sql.PREPARED_TABLE_SIZES,
    "promote_tables": jobs_sql.PROMOTED_TABLE_SIZES,
    "top_customers_job": customers_sql.TOP_CUSTOMERS_BY_COUNTRY,
    "churn_risk_job": customers_sql.CHURN_RISK,
    "fraud_screening_job": fraud_sql.HIGH_RISK_CUSTOMERS,
    "engagement_profile_job": engagement_sql.ENGAGEMENT_PROFILE,
    "sales_trends_job": jobs_sql.SALES_CONTROL_TOTALS,
    "nightly_refresh_job": jobs_sql.NIGHTLY_TABLE_SIZES,
    "migration_comparison_job": jobs_sql.MIGRATION_DIFFERENCES,
    "customer_master_job": jobs_sql.MASTER_RECORDS,
    "customer_erasure_job": jobs_sql.ERASURE_COUNTS,
    "flatten_interactions": shop_sql.INTERACTIONS,
    "flatten_tickets": engagement_sql.FLAT_TICKETS,
    "sales_lines": shop_sql.LIVE_SALES_LINES,
    "conform_history": shop_sql.ARCHIVED_SALES_LINES,
    "sales_fact": shop_sql.ALL_SALES_LINES,
    "ticket_json_export": storage_sql.TICKET_EXPORT,
    "customer_csv_export": quality_sql.CLEAN_CUSTOMERS,
    "login_table_append": storage_sql.LOGINS_PER_DAY,
    "order_upsert": storage_sql.ORDERS_AFTER_CHANGES,
    "monthly_spend_refresh": storage_sql.MONTHLY_SPEND,
    "archive_rollover": storage_sql.ARCHIVE_AFTER_ROLLOVER,
    "stream_clean_orders": quality_sql.CLEAN_ORDERS,
    "stream_order_cadence": customers_sql.FLAGGED_CADENCE,
    "stream_login_bursts": streams_sql.LOGIN_BURSTS,
    "stream_fraud_alerts": streams_sql.FRAUD_ALERTS,
    "stream_channel_engagement": streams_sql.DAILY_ENGAGEMENT,
    "stream_usage_sessions": engagement_sql.USAGE_SESSIONS,
    "stream_abandoned_carts": engagement_sql.ABANDONED_CARTS,
}

# These have no single correct result or include wall-clock timestamps. Smoke-test them here; other tests check values.
MODULES_WITHOUT_REFERENCE_SQL = (
    "tillworks.queries.estimates",
    "tillworks.queries.predictions",
)
QUERIES_WITHOUT_REFERENCE_SQL = ("job_audit_log", "channel_removal_attribution")


def get_reference_sql(name):
    module_name = QUERIES[name].__module__
    if (
        module_name in MODULES_WITHOUT_REFERENCE_SQL
        or name in QUERIES_WITHOUT_REFERENCE_SQL
    ):
        return None
    return REFERENCE_SQL_OVERRIDES.get(name) or getattr(
        import_module(f"{module_name}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def shops(spark, sample, tmp_path_factory):
    return {
        "sample": sample("sf0.001"),
        "messy": write_shop(
            tmp_path_factory.mktemp("messy"), **generate_messy_shop(seed=1)
        ),
        "empty": write_shop(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, shops):
    """Yield a future per selected test case, run concurrently because one small query cannot saturate the cores."""

    def run_query(name, shop):
        result_df = QUERIES[name](spark, shops[shop])
        return result_df.schema, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, shops, name, shop):
    if (name, shop) == ("nightly_refresh_job", "empty"):
        assert isinstance(results[name, shop].exception(), DataQualityError)
        return
    schema, rows = results[name, shop].result()
    assert (
        rows or shop != "messy"
    ), "The messy shop must give every query something to get wrong."
    if name in RESULT_SCHEMAS:
        assert (
            schema.simpleString()
            == StructType.fromDDL(RESULT_SCHEMAS[name]).simpleString()
        )
    if name in DESCENDING_SORT_COLUMNS:
        values = [row[DESCENDING_SORT_COLUMNS[name]] for row in rows]
        assert values == sorted(
            values, key=lambda value: (value is None, -(value or 0))
        )
    if sql := get_reference_sql(name):
        expected_columns, expected_rows = run_sql(shops[shop], sql)
        assert schema.names == expected_columns
        assert_same_rows(rows, expected_rows)
