"""Column names and types for invoice lines, and validation of required columns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

# Maps uploaded file headers, in their standard order, to column names.
UPLOAD_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
LINE_COLUMNS = tuple(UPLOAD_HEADERS.values())

# Fill values used during cleaning for a missing description and a missing invoice number or stock code.
UNKNOWN_DESCRIPTION = "Unknown Description"
UNKNOWN_CODE = "nan"

# Amounts are decimals so that sums do not depend on the order in which partitions are aggregated.
AMOUNT = DecimalType(18, 4)
# Holds the exact product of two amounts. One spare digit of precision preserves the scale of 8 when two are added.
MONEY = DecimalType(37, 8)

RFM_MEASURES = ("recency", "frequency", "monetary")
RFM_FEATURES = ("recency_z", "frequency_z", "monetary_z")


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, *required_cols: str) -> None:
    """Raise one error listing all missing columns. If ``total_sales`` is missing, also check its source columns."""
    existing_cols = set(df.columns)
    if "total_sales" in required_cols and "total_sales" not in existing_cols:
        required_cols += ("quantity", "unit_price")
    missing_cols = [
        name for name in dict.fromkeys(required_cols) if name not in existing_cols
    ]
    if missing_cols:
        raise MissingColumnsError(
            f"missing required columns: {', '.join(missing_cols)}"
        )
