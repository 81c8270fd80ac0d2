"""Business rules of the order feed: what qualifies for a clean table and why a row is rejected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status values the clean orders table accepts, compared exactly.
VALID_ORDER_STATUSES = ("COMPLETED", "PENDING", "CANCELLED")

# source_table tags of the dead-letter table.
DOCUMENT_SOURCE = "ORDERS_CUSTOMERS"
ITEM_SOURCE = "ORDER_ITEMS"

# Reject reasons, in the order the document rules are tried.
MISSING_ORDER_ID = "Missing order_id"
MISSING_CUSTOMER_ID = "Missing customer_id"
MISSING_EMAIL = "Missing email"
INVALID_STATUS = "Invalid status value"
INVALID_QUANTITY = "Invalid quantity"
NEGATIVE_PRICE = "Negative unit_price"
CAST_ERROR = "Cast error"


def _true(c: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def order_qualifies(order_id: Column, customer_id: Column, status: Column) -> Column:
    """Both ids present and the status exactly one of the valid values; no email needed."""
    return order_id.isNotNull() & customer_id.isNotNull() & _true(status.isin(*VALID_ORDER_STATUSES))


def customer_qualifies(customer_id: Column, email: Column) -> Column:
    """A customer id and an email are present; an empty email counts as present."""
    return customer_id.isNotNull() & email.isNotNull()


def item_qualifies(qty: Column, unit_price: Column) -> Column:
    """Quantity above zero and price not negative; a NULL in either fails."""
    return _true((qty > 0) & (unit_price >= 0))


def document_reject_reason(
    order_id: Column, customer_id: Column, email: Column, status: Column, strict_nulls: bool = False
) -> Column:
    """First failing document rule, or NULL.

    A NULL status is not rejected unless ``strict_nulls`` is set, so by
    default some documents are neither loaded nor rejected.
    """
    bad_status = _true(~status.isin(*VALID_ORDER_STATUSES))
    if strict_nulls:
        bad_status = bad_status | status.isNull()
    return (
        F.when(order_id.isNull(), F.lit(MISSING_ORDER_ID))
        .when(customer_id.isNull(), F.lit(MISSING_CUSTOMER_ID))
        .when(email.isNull(), F.lit(MISSING_EMAIL))
        .when(bad_status, F.lit(INVALID_STATUS))
    )


def item_reject_reason(qty: Column, unit_price: Column, strict_nulls: bool = False) -> Column:
    """``Invalid quantity`` before ``Negative unit_price``; NULLs compare false by default."""
    bad_qty = _true(qty <= 0)
    bad_price = _true(unit_price < 0)
    if strict_nulls:
        bad_qty = bad_qty | qty.isNull()
        bad_price = bad_price | unit_price.isNull()
    return F.when(bad_qty, F.lit(INVALID_QUANTITY)).when(bad_price, F.lit(NEGATIVE_PRICE))
