"""Column names and schemas of the sales record and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of one sales record, in file order.
SALES_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "region",
]

# Fields a record must carry to be loaded at all.
REQUIRED_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("region", T.StringType()),
    ]
)

# Landing metadata carried by typed order lines.
LANDING_COLUMNS = ["source_file", "landed_at"]
ORDER_LINES_COLUMNS = SALES_COLUMNS + LANDING_COLUMNS

ORDER_LINES_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

REVENUE_COLUMNS = ["gross_revenue", "net_revenue"]
DATE_PART_COLUMNS = ["year", "month", "day"]

SILVER_COLUMNS = ORDER_LINES_COLUMNS + REVENUE_COLUMNS + DATE_PART_COLUMNS

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
    ]
    + SALES_SCHEMA.fields[2:]
    + ORDER_LINES_SCHEMA.fields[10:]
    + [
        T.StructField("gross_revenue", T.DoubleType()),
        T.StructField("net_revenue", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

BRONZE_COLUMNS = SALES_COLUMNS + ["ingestion_timestamp"]

# The header line a CSV export is expected to start with.
EXPECTED_CSV_HEADER = ",".join(SALES_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
