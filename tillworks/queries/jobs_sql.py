"""SQL definitions of the row counts and control totals of the published tables."""

from tillworks.plans.prepare import CLEANED_TABLES, COPIED_TABLES
from tillworks.queries import (
    customers_sql,
    engagement_sql,
    fraud_sql,
    quality_sql,
    sales_sql,
)
from tillworks.queries.jobs import CONTROL_COLUMNS
from tillworks.queries.shop_sql import INTERACTIONS
from tillworks.sources.legacy import LEGACY_REPORTS, LEGACY_TABLES
from tillworks.sources.schemas import INPUT_TABLES, PERSONAL_TABLES, SCHEMAS

_SALES_REPORTS = {
    "peak_sales_months": sales_sql.PEAK_SALES_MONTHS,
    "top_spender_purchases": sales_sql.TOP_SPENDER_PURCHASES,
    "customer_monthly_trend": sales_sql.CUSTOMER_MONTHLY_TREND,
    "yearly_retention": sales_sql.YEARLY_RETENTION,
    "product_monthly_growth": sales_sql.PRODUCT_MONTHLY_GROWTH,
    "top_spender_yoy": sales_sql.TOP_SPENDER_YOY,
    "customer_segments": customers_sql.CUSTOMER_SEGMENTS,
}

_SINGLE_RESULTS = {
    "top_customers_job": customers_sql.TOP_CUSTOMERS_BY_COUNTRY,
    "churn_risk_job": customers_sql.CHURN_RISK,
    "fraud_screening_job": fraud_sql.HIGH_RISK_CUSTOMERS,
    "engagement_profile_job": engagement_sql.ENGAGEMENT_PROFILE,
}


def _with_clean_tables(
    query: str, customers_query: str = quality_sql.CLEAN_CUSTOMERS
) -> str:
    """Wrap ``query`` in CTEs that shadow the raw tables with ``customers_query`` and the matching cleaned orders."""
    orders_query = quality_sql.CLEAN_ORDERS.replace(
        quality_sql.CLEAN_CUSTOMERS, customers_query
    )
    return f"""
    WITH kept_customers AS ({customers_query}), kept_orders AS ({orders_query})
    FROM (WITH shop_customers AS (FROM kept_customers), shop_orders AS (FROM kept_orders) {query})
    """


_ROW_AND_CUSTOMER_COUNTS = {table: f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           {"count(DISTINCT customer_id)" if "customer_id" in SCHEMAS[table] else "NULL::BIGINT"} AS customer_count
    FROM {table}
    """ for table in INPUT_TABLES}

PREPARED_TABLE_SIZES = _with_clean_tables(
    " UNION ALL ".join(_ROW_AND_CUSTOMER_COUNTS.values())
)

PROMOTED_TABLE_SIZES = " UNION ALL ".join(
    _ROW_AND_CUSTOMER_COUNTS[table] for table in COPIED_TABLES
)

SALES_CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           coalesce(sum({CONTROL_COLUMNS[name]}), 0)::DECIMAL(38,2) AS control_total
    FROM ({query})
    """ for name, query in _SALES_REPORTS.items())

_NIGHTLY_COUNTS = " UNION ALL ".join(
    f"SELECT '{job}' AS job_name, '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for job, table, query in (
        *(("prepare_tables_job", table, f"FROM {table}") for table in INPUT_TABLES),
        *((job, job, job_query) for job, job_query in _SINGLE_RESULTS.items()),
        *(
            ("sales_trends_job", name, report_query)
            for name, report_query in _SALES_REPORTS.items()
        ),
    )
)

NIGHTLY_TABLE_SIZES = _with_clean_tables(_NIGHTLY_COUNTS)

MIGRATION_DIFFERENCES = " UNION ALL ".join(
    f"""(
    WITH legacy AS ({_with_clean_tables(query, quality_sql.CLEAN_CUSTOMERS_LENIENT)}),
         usual AS ({_with_clean_tables(query)})
    SELECT '{name}' AS table_name,
           (SELECT count(*) FROM legacy) AS legacy_rows, (SELECT count(*) FROM usual) AS default_rows,
           (SELECT count(*) FROM (FROM legacy EXCEPT ALL FROM usual)) AS only_legacy,
           (SELECT count(*) FROM (FROM usual EXCEPT ALL FROM legacy)) AS only_default
    )"""
    for name, query in (
        *((LEGACY_TABLES[table], f"FROM {table}") for table in CLEANED_TABLES),
        *(
            (legacy_name, f"FROM ({_SALES_REPORTS[report]})")
            for report, legacy_name in LEGACY_REPORTS.items()
        ),
    )
)

MASTER_RECORDS = f"""
WITH people AS ({quality_sql.CUSTOMER_IDENTITY_GROUPS}), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY person_id ORDER BY created_at DESC NULLS LAST, customer_id DESC,
        first_name, last_name, email, phone, address, city, state, zip_code, country
    ) AS place
    FROM ({quality_sql.CLEAN_CUSTOMERS}) JOIN people USING (customer_id)
), contacts AS (
    SELECT person_id, account_count, min(created_at) AS earliest,
           first(first_name ORDER BY place) FILTER (first_name <> '') AS first_name,
           first(last_name ORDER BY place) FILTER (last_name <> '') AS last_name,
           first(email ORDER BY place) FILTER (email <> '') AS email,
           first(phone ORDER BY place) FILTER (phone <> '') AS phone
    FROM ranked GROUP BY person_id, account_count
), addresses AS (
    FROM ranked QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY coalesce(address, '') = '', place) = 1
), totals AS (
    SELECT person_id, count(*) AS placed, sum(total_amount) AS spent
    FROM ({quality_sql.CLEAN_ORDERS}) JOIN people USING (customer_id) GROUP BY person_id
)
SELECT contacts.* EXCLUDE (earliest), address, city, state, zip_code, country, earliest AS created_at,
       coalesce(placed, 0) AS order_count, coalesce(spent, 0) AS total_spent
FROM contacts JOIN addresses USING (person_id) LEFT JOIN totals USING (person_id)
"""

ERASURE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) FILTER (listed AND NOT is_sales) AS rows_deleted,
           count(*) FILTER (listed AND is_sales) AS rows_unlinked, count(*) - rows_deleted AS row_count,
           count(DISTINCT customer_id) FILTER (NOT listed) AS customer_count
    FROM (
        SELECT customer_id, '{table}' IN ('shop_orders', 'sales_archive', 'order_changes') AS is_sales,
               coalesce(customer_id IN (SELECT customer_id FROM ({INTERACTIONS}) WHERE action = 'Unsubscribed'), false)
                   AS listed
        FROM {table}
    )
    """ for table in PERSONAL_TABLES)
