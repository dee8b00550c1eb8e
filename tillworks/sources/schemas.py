"""Declared schemas of the shop's raw tables. All columns are nullable, and rows may be duplicated."""

CUSTOMERS = (
    "customer_id bigint, first_name string, last_name string, email string, phone string, address string, "
    "city string, state string, zip_code int, country string, created_at timestamp_ntz"
)
CLEAN_CUSTOMERS = CUSTOMERS.replace("zip_code int", "zip_code string")
PRODUCTS = "product_id bigint, name string, category string"
ORDERS = "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, total_amount decimal(14,4)"
ORDER_ITEMS = (
    "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)"
)
SALES_ARCHIVE = (
    "order_id bigint, customer_id bigint, order_date date, product_id bigint, quantity bigint, unit_price double, "
    "sales_amount double, order_year int, order_month int"
)
LOGINS = (
    "login_id bigint, customer_id bigint, login_date timestamp_ntz, ip_address string, device_id string, "
    "succeeded boolean"
)
CAMPAIGN_RESPONSES = (
    "customer_id bigint, campaign_id string, engagement struct<opens:int,clicks:int>, "
    "interactions array<struct<interaction_id:string,occurred_at:timestamp_ntz,channel:string,action:string>>"
)
SUPPORT_TICKETS = (
    "ticket_id string, customer_id bigint, opened_at timestamp_ntz, "
    "issue struct<status:string,category:string,priority:string,description:string>, resolved_at timestamp_ntz"
)
USAGE = "usage_id bigint, customer_id bigint, used_at timestamp_ntz, platform string, feature string, product_id bigint"
ORDER_CHANGES = (
    "change_id bigint, order_id bigint, changed_at timestamp_ntz, change_type string, customer_id bigint, "
    "order_date timestamp_ntz, status string, total_amount decimal(14,4)"
)
ORDER_CSV_LINES = "line_id bigint, file_name string, raw_line string"
FRAUD_REVIEWS = (
    "review_id bigint, customer_id bigint, reviewed_at timestamp_ntz, is_fraud boolean"
)
CAMPAIGN_SENDS = "customer_id bigint, campaign_id string, sent_at timestamp_ntz"
CAMPAIGN_HOLDOUTS = "customer_id bigint, campaign_id string, assigned_at timestamp_ntz, contacted boolean"

SCHEMAS = {
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "sales_archive": SALES_ARCHIVE,
    "login_history": LOGINS,
    "campaign_responses": CAMPAIGN_RESPONSES,
    "support_tickets": SUPPORT_TICKETS,
    "usage_history": USAGE,
    "order_changes": ORDER_CHANGES,
    "order_csv_lines": ORDER_CSV_LINES,
    "fraud_reviews": FRAUD_REVIEWS,
    "campaign_sends": CAMPAIGN_SENDS,
    "campaign_holdouts": CAMPAIGN_HOLDOUTS,
}

# Maps the nine input tables of the nightly jobs to the key column that should never be null.
INPUT_KEYS = {
    "shop_customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_id",
    "products": "product_id",
    "sales_archive": "order_id",
    "login_history": "login_id",
    "campaign_responses": "customer_id",
    "support_tickets": "ticket_id",
    "usage_history": None,
}
INPUT_TABLES = tuple(INPUT_KEYS)

PERSONAL_TABLES = tuple(
    name for name, schema in SCHEMAS.items() if "customer_id" in schema
)
