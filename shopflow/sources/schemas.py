"""Declared schemas of the shop's raw extracts.

Ids are 15-digit longs, timestamps are zone-less and hold UTC, money is
``decimal(18,2)``, JSON snapshots are text, and ``log_date`` is the ``yyyyMMdd``
load partition kept as text so partition filters compare strings.
"""

from __future__ import annotations

_AUDIT = "id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"

_DDL = {
    "sku_group": f"{_AUDIT}, biz_partner_id bigint, code string, code_name string, deleted_at timestamp_ntz",
    "sku": (
        f"{_AUDIT}, sku_group_id bigint, manufacturer_id bigint, name string, sku_code string, "
        "barcode string, composition_type string, price_amount decimal(18,2), currency string, "
        "status string, type string, usage_type string, country_of_origin string, deleted_at timestamp_ntz"
    ),
    "bundled_sku": f"{_AUDIT}, sku_id bigint, bundled_sku_id bigint, quantity bigint",
    "stock": (
        f"{_AUDIT}, sku_id bigint, warehouse_id bigint, available_quantity bigint, "
        "reserved_quantity bigint, version bigint, physical_quantity bigint"
    ),
    "stock_usage": (
        f"{_AUDIT}, ref_id bigint, sku_id bigint, stock_id bigint, after_quantity bigint, "
        "before_quantity bigint, delta bigint, ref_type string, type string"
    ),
    "order_header": (
        f"{_AUDIT}, user_id bigint, status string, payment_amount decimal(18,2), payment_currency string, "
        "base_currency_payment_amount decimal(18,2), base_currency string, exchange_rates string, "
        "device string, completed_at timestamp_ntz, log_date string"
    ),
    "order_bundle": (
        f"{_AUDIT}, order_id bigint, biz_partner_id bigint, shipping_warehouse_id bigint, "
        "bundle_delivery_group_id bigint, delivery_fee decimal(18,2), delivery_fee_currency string, "
        "base_currency_delivery_fee decimal(18,2), receiver_country string, receiving_type string, log_date string"
    ),
    "order_line": (
        f"{_AUDIT}, order_bundle_id bigint, order_product_id bigint, product_item_id bigint, sku_id bigint, "
        "quantity bigint, amount decimal(18,2), base_currency_amount decimal(18,2), base_currency string, "
        "option_name string, product_item_type string, status string, deleted_at timestamp_ntz, log_date string"
    ),
    "outgoing": (
        f"{_AUDIT}, status string, warehouse_id bigint, type string, fulfillment_type string, method string, "
        "ref_type string, ref_id bigint, order_id bigint, biz_partner_id bigint, order_snapshot string, log_date string"
    ),
    "outgoing_item": (
        f"{_AUDIT}, outgoing_id bigint, sku_id bigint, quantity bigint, outgoing_quantity bigint, "
        "ref_type string, ref_id bigint, product_id bigint, sale_type string"
    ),
    "delivery": (
        f"{_AUDIT}, type string, status string, started_at timestamp_ntz, completed_at timestamp_ntz, "
        "method string, region string, biz_partner_id bigint, receiver_country string, order_id bigint, "
        "ref_id bigint, ref_type string, warehouse_id bigint, outgoing_id bigint, order_snapshot string, log_date string"
    ),
    "delivery_item": (
        f"{_AUDIT}, delivery_id bigint, sku_id bigint, quantity bigint, ref_id bigint, ref_type string, "
        "item_info string, product_id bigint, log_date string"
    ),
}

# DDL text per table; readers accept it as a schema without a running session.
SCHEMAS: dict[str, str] = dict(_DDL)

# Tables whose rows may repeat: rows equal in id are copies of one record.
REPLAYED_TABLES = ("stock_usage", "delivery_item")

# Record tables hold the rows of several sources, told apart by ``kind``.
RECORD_TABLES = {kind: table for table, kinds in {
    "sales_record": ("payment", "claim", "claim_line", "claim_delivery_fee", "order_coupon_discount"),
    "shop_record": ("order_product", "artist", "mall", "contract", "contract_project"),
    "office_record": ("users", "incoming", "incoming_item", "adjustment"),
    "landed_record": ("weekly_product", "search_trend", "news", "posts", "search_response", "adjustment_export",
                      "country", "schema_catalog"),
}.items() for kind in kinds}
