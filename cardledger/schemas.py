"""Fixed schemas of the store tables, so every scan binds columns by name and type.

Reading with an explicit schema skips inference, lets Parquet prune columns by name and
makes a changed export fail loudly instead of silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_CARD_COLUMNS = (
    "sku_id bigint, product_line string, set_name string, product_name string, title string, "
    "number string, rarity string, condition string, market_price decimal(12,4), "
    "direct_low decimal(12,4), low_with_shipping decimal(12,4), low_price decimal(12,4), "
    "listing_price decimal(12,4), photo_url string, total_quantity bigint"
)

DDL = {
    "set_ranks": "set_name string, set_rank int",
    "price_exports": (
        "store_id bigint, snapshot_date date, file_name string, row_seq bigint, " + _CARD_COLUMNS
    ),
    "intake_rows": (
        "batch_id bigint, store_id bigint, source string, received_at timestamp_ntz, lot int, "
        "row_seq bigint, " + _CARD_COLUMNS + ", add_quantity bigint"
    ),
    "stock_rows": (
        "store_id bigint, batch_id bigint, row_seq bigint, product_name string, set_name string, "
        "condition string, quantity bigint, lot string"
    ),
    "stock_receipts": "batch_id bigint, store_id bigint, received_at timestamp_ntz",
    "pull_sheets": (
        "file_name string, store_id bigint, run_id bigint, account string, channel string, "
        "arrived_at timestamp_ntz, row_seq bigint, set_name string, quantity string, "
        "product_name string, condition string, product_line string, number string, "
        "rarity string, released_at string"
    ),
    "unit_ledger": (
        "entry_id bigint, store_id bigint, sale_date string, set_name string, product_name string, "
        "condition string, price_each string, lot string, channel string"
    ),
    "cash_entries": (
        "store_id bigint, row_seq bigint, description string, amount string, entry_date string, "
        "lot int"
    ),
    "run_log": "run_id bigint, store_id bigint, run_ts string, orders bigint",
    "ship_exports": (
        "store_id bigint, run_id bigint, file_name string, row_seq bigint, order_no string, "
        "first_name string, last_name string, address1 string, address2 string, city string, "
        "state string, postal_code string, country string"
    ),
    "slip_pages": "doc string, page_no int, store_id bigint, run_id bigint, text string",
    "mailbox": (
        "message_id string, store_id bigint, received_at timestamp_ntz, labels array<string>, "
        "headers array<struct<name:string,value:string>>, "
        "parts array<struct<filename:string,data:string>>"
    ),
}


def schema(name: str) -> StructType:
    """The StructType of a store table."""
    return StructType.fromDDL(DDL[name])
