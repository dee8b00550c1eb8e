"""Support for databases that still use the shop's legacy table and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillworks.sources.catalog import read_table, table_exists

# Maps current table names to legacy names.
LEGACY_TABLES = {
    "shop_customers": "customers",
    "shop_orders": "orders",
    "sales_archive": "historical_customer_sales",
    "login_history": "loginhistory",
    "campaign_responses": "enterprisecampaigns",
    "support_tickets": "customersupport",
}

# Maps current sales report names to legacy names.
LEGACY_REPORTS = {
    "peak_sales_months": "peak_sales_months",
    "top_spender_purchases": "top_customers",
    "customer_monthly_trend": "customer_purchase_trend",
    "yearly_retention": "retention_rate_pct",
    "product_monthly_growth": "month_over_month_growth_pct",
    "top_spender_yoy": "yoy_comparison",
}

# Maps lowercase legacy column and nested field names to current names, per table.
LEGACY_COLUMNS = {
    "campaign_responses": {
        "customerid": "customer_id",
        "campaignid": "campaign_id",
        "interactionid": "interaction_id",
        "timestamp": "occurred_at",
    },
    "support_tickets": {
        "ticketid": "ticket_id",
        "customerid": "customer_id",
        "timestamp": "opened_at",
    },
}


def resolve_table_name(spark: SparkSession, database: str, table: str) -> str:
    """Return a shop table's current name, or its legacy name if only that exists in ``database``."""
    legacy_name = LEGACY_TABLES.get(table)
    if (
        legacy_name
        and not table_exists(spark, database, table)
        and table_exists(spark, database, legacy_name)
    ):
        return legacy_name
    return table


def read_shop_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a shop table by its current or legacy name, renaming legacy columns to their current names."""
    df = read_table(spark, database, resolve_table_name(spark, database, table))
    renames = LEGACY_COLUMNS.get(table)
    if not renames or not any(column.lower() in renames for column in df.columns):
        return df
    target_schema = _rename_nested_fields(df.schema, renames)
    return df.select(
        *(
            F.col(old).cast(new.dataType).alias(new.name)
            for old, new in zip(df.columns, target_schema)
        )
    )


def _rename_nested_fields(data_type: DataType, renames: dict[str, str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_nested_fields(data_type.elementType, renames))
    if isinstance(data_type, StructType):
        fields = (
            (field.name.lower(), _rename_nested_fields(field.dataType, renames))
            for field in data_type
        )
        return StructType(
            [
                StructField(renames.get(name, name), field_type)
                for name, field_type in fields
            ]
        )
    return data_type
