"""Small input frames built inside the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from grossnet.sources.tables import ORDER_LINES_SCHEMA


def order_lines(spark, rows: list[dict]):
    """Order lines with the full schema; unspecified columns are NULL."""
    names = [f.name for f in ORDER_LINES_SCHEMA.fields]
    data = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("row_id", i + 1)
        r.setdefault("order_id", f"O-{i + 1}")
        r.setdefault("extracted_at", dt.datetime(2015, 1, 1))
        for k in ("sales", "discount", "profit", "shipping_cost"):
            if k in r and r[k] is not None and not isinstance(r[k], Decimal):
                r[k] = Decimal(str(r[k]))
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, ORDER_LINES_SCHEMA)


def line(day: str, customer: str, product: str, sales, quantity, discount=0, **extra) -> dict:
    """One order line in a fixed place (market M, region R, country Z) unless given."""
    base = {
        "order_date": dt.date.fromisoformat(day),
        "customer_id": customer,
        "customer_name": f"Name {customer}",
        "segment": "Consumer",
        "product_id": product,
        "product_name": f"Product {product}",
        "category": "Furniture",
        "sub_category": "Chairs",
        "market": "M",
        "region": "R",
        "country": "Z",
        "sales": sales,
        "quantity": quantity,
        "discount": discount,
    }
    base.update(extra)
    return base
