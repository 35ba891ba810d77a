"""Small hand-made staging frames for edge-case tests."""

from __future__ import annotations

from decimal import Decimal

from tillstar.schemas import STAGING_COLUMNS, struct_of

# defaults that make a row a valid sale; tests override what they exercise
VALID = {
    "sale_customer_id": 1, "sale_seller_id": 1, "sale_product_id": 1,
    "store_name": "S", "store_city": "C", "store_country": "K", "supplier_name": "P",
    "sale_date": "5/9/2021", "sale_quantity": 1, "sale_total_price": Decimal("10.00"),
    "product_price": Decimal("10.00"), "product_name": "N", "product_category": "G",
}


def staging_frame(spark, rows: list[dict], defaults: dict | None = None):
    """A staging DataFrame from partial rows; unset columns take ``defaults`` or NULL."""
    base = VALID if defaults is None else defaults
    full = []
    for i, r in enumerate(rows):
        row = {**base, **r}
        row.setdefault("id", i + 1)
        full.append(tuple(row.get(name) for name, _ in STAGING_COLUMNS))
    return spark.createDataFrame(full, struct_of(STAGING_COLUMNS))
