"""Explicit schemas for every dataset read from storage. Schema inference is never used."""

# Line revenue is int x decimal(10,2); summing it adds ten digits of precision.
LINE_MONEY_TYPE = "decimal(21,2)"
MONEY_TYPE = "decimal(31,2)"

# The four normalised tables, parent tables first. The first column of each is its primary key.
STORED_TABLES = {
    "customers": "customer_id bigint, country string",
    "products": "stock_code string, description string",
    "invoices": "invoice_no string, invoice_date timestamp_ntz, customer_id bigint",
    "invoice_items": (
        "id bigint, invoice_no string, stock_code string, quantity int, unit_price decimal(10,2)"
    ),
}

# Maximum length, in code points, of each string column in the stored tables.
MAX_TEXT_LENGTHS = {
    "invoice_no": 20,
    "stock_code": 20,
    "description": 255,
    "country": 100,
}

# Extract field names after header normalisation. All fields are strings.
EXTRACT_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Maps lower-cased header aliases to their canonical field names.
HEADER_ALIASES = {
    "invoice": "invoice_no",
    "stockcode": "stock_code",
    "price": "unit_price",
    "invoicedate": "invoice_date",
}

# Sort key that puts raw transactions in extract order.
LINE_ORDER = ("line_id",)

INPUT_TABLES = STORED_TABLES | {
    "raw_transactions": (
        "line_id bigint, invoice string, stockcode string, description string, quantity string, "
        "invoicedate string, price string, customer_id string, country string"
    ),
    "extract_files": "file_name string, content binary",
    "churn_requests": (
        "request_id bigint, requested_at timestamp_ntz, frequency int, monetary double, "
        "unique_products int, avg_unit_price double, lifespan_days int, avg_order_value double, "
        "purchase_rate double, revenue_per_product double"
    ),
    "outside_scores": "customer_id bigint, scorer string, probability double",
}

CLEAN_LINES = (
    "invoice_no string, stock_code string, description string, quantity decimal(20,6), "
    "invoice_date timestamp_ntz, unit_price decimal(20,6), customer_id bigint, country string"
)

CUSTOMER_TOTALS = (
    "customer_id bigint, first_purchase_at timestamp_ntz, last_purchase_at timestamp_ntz, "
    f"frequency bigint, monetary {MONEY_TYPE}"
)

CUSTOMER_FEATURES = (
    "customer_id bigint, recency int, frequency bigint, monetary double, unique_products bigint, "
    "avg_unit_price double, lifespan_days bigint, avg_order_value double, purchase_rate double, "
    "revenue_per_product double, r_score int, f_score int, m_score int, rfm_score int, "
    "segment string, churned int"
)

CLUSTERED_CUSTOMERS = (
    f"{CUSTOMER_FEATURES}, cluster int, cluster_name string, action string"
)

WEEKLY_FEATURES = (
    "week_start date, revenue double, orders bigint, customers bigint, units_sold bigint, "
    "revenue_lag_1w double, revenue_lag_2w double, revenue_lag_4w double, revenue_lag_8w double, "
    "revenue_roll4 double, revenue_roll8 double, week_num int, year int"
)

WIN_BACK_LIST = (
    "customer_id bigint, country string, recency int, monetary double, churn_probability double, "
    "priority bigint"
)
