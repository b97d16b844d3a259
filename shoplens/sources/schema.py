"""Declared schemas of the retail point-of-sale tables.

Identifiers are ``bigint``, money and quantities ``decimal(18,4)`` and
timestamps ``timestamp_ntz`` (local shop time, no zone).
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

_DDL = {
    "pos_order": (
        "id bigint, name string, date_order timestamp_ntz, user_id bigint, "
        "amount_tax decimal(18,4), amount_total decimal(18,4), amount_paid decimal(18,4), "
        "amount_return decimal(18,4), create_date timestamp_ntz, location_id bigint"
    ),
    "pos_order_line": (
        "id bigint, name string, product_id bigint, price_unit decimal(18,4), qty decimal(18,4), "
        "price_subtotal decimal(18,4), price_subtotal_incl decimal(18,4), total_cost decimal(18,4), "
        "is_total_cost_computed boolean, discount decimal(18,4), order_id bigint, "
        "full_product_name string, refunded_orderline_id bigint, create_date timestamp_ntz, "
        "write_date timestamp_ntz, sale_order_line_id bigint, down_payment_details string, "
        "product_cost_computed boolean, product_cost decimal(18,4), product_type string, "
        "warehouse_id bigint"
    ),
    "pos_payment": (
        "id bigint, name string, pos_order_id bigint, amount decimal(18,4), "
        "payment_date timestamp_ntz, card_type string, payment_status string, "
        "create_date timestamp_ntz, location_id bigint, customer_name string"
    ),
    "product_product": "id bigint, product_tmpl_id bigint, barcode string, create_date timestamp_ntz",
    "product_template": (
        "id bigint, product_tmpl_id bigint, barcode string, create_date timestamp_ntz, name string, "
        "uom_po_id bigint, purchase_method string, available_in_pos boolean, pos_categ_id bigint, "
        "online boolean, categ_id bigint, vendor_id bigint"
    ),
    "product_category": "id bigint, name string, create_date timestamp_ntz",
    "res_partner": (
        "id bigint, display_name string, create_date timestamp_ntz, city string, "
        "supplier_rank bigint, is_vendor boolean, is_customer boolean"
    ),
    "stock_warehouse": (
        "id bigint, name string, partner_id bigint, view_location_id bigint, create_date timestamp_ntz"
    ),
    "stock_location": (
        "id bigint, name string, usage string, parent_path string, create_date timestamp_ntz"
    ),
    "stock_quant": (
        "id bigint, company_id bigint, product_id bigint, location_id bigint, "
        "quantity decimal(18,4), reserved_quantity decimal(18,4), create_date timestamp_ntz"
    ),
    "stock_valuation_layer": (
        "id bigint, company_id bigint, stock_move_id bigint, product_id bigint, "
        "remaining_qty decimal(18,4), remaining_value decimal(18,4), create_date timestamp_ntz"
    ),
    "chat_log": (
        "id bigint, session_id bigint, turn int, role string, content string, created_at timestamp_ntz"
    ),
}

#: The twelve raw retail tables, in the order they are reported.
RETAIL_TABLES = tuple(_DDL)


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a retail table."""
    try:
        ddl = _DDL[table]
    except KeyError:
        raise ValueError(f"unknown retail table {table!r}") from None
    return _parse_datatype_string(ddl)
