"""Column names and SQL types of the feed and of every stored table."""

Schema = dict[str, str]

MONEY = "decimal(38,9)"

# Order line fields in CSV column order, with their silver types.
ORDER_LINE: Schema = {
    "order_id": "string",
    "order_date": "date",
    "customer_id": "string",
    "customer_email": "string",
    "product_name": "string",
    "category": "string",
    "quantity": "bigint",
    "unit_price": MONEY,
    "revenue": MONEY,
    "store_name": "string",
    "shipping_city": "string",
    "shipping_state": "string",
    "shipping_zip": "string",
}
SOURCE_COLUMNS = tuple(ORDER_LINE)
PERSONAL_COLUMNS = ("customer_email", "shipping_city", "shipping_zip")

AUDIT: Schema = {
    "source_file": "string",
    "load_date": "date",
    "loaded_at": "timestamp",
    "row_ordinal": "bigint",
}

RAW: Schema = dict.fromkeys(SOURCE_COLUMNS, "string") | AUDIT

SILVER: Schema = ORDER_LINE | {"dq_flags": "array<string>"} | AUDIT

DEAD_LETTER: Schema = {
    "raw_row": "string",
    "failure_reasons": "array<string>",
    "source_file": "string",
    "load_date": "date",
    "rejected_at": "timestamp",
    "row_ordinal": "bigint",
}

LANDING_FILES: Schema = {
    "object_name": "string",
    "generation": "string",
    "time_created": "timestamp",
    "content": "string",
}

FILE_EVENTS: Schema = {
    "event_id": "string",
    "bucket_name": "string",
    "object_name": "string",
    "generation": "string",
    "time_created": "timestamp",
}

LEDGER: Schema = {
    "pipeline_id": "string",
    "event_id": "string",
    "dedupe_key": "string",
    "bucket_name": "string",
    "object_name": "string",
    "generation": "string",
    "file_name": "string",
    "pipeline_status": "string",
    "processed_at": "timestamp",
    "updated_at": "timestamp",
}

STATUS_UPDATES: Schema = {
    "pipeline_id": "string",
    "pipeline_status": "string",
    "updated_at": "timestamp",
}

PRODUCT_COSTS: Schema = {"product_name": "string", "unit_cost": MONEY}

DAILY_REVENUE: Schema = {
    "order_date": "date",
    "store_name": "string",
    "category": "string",
    "orders": "bigint",
    "units": "bigint",
    "revenue": MONEY,
    "unique_customers": "bigint",
}

DIM_PRODUCT: Schema = {
    "product_name": "string",
    "category": "string",
    "total_units_sold": "bigint",
    "total_revenue": MONEY,
    "first_sold_date": "date",
    "last_sold_date": "date",
}

DIM_STORE: Schema = {
    "store_name": "string",
    "total_orders": "bigint",
    "total_revenue": MONEY,
    "first_order_date": "date",
    "last_order_date": "date",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
