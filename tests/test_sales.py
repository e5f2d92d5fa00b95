"""Sales pipelines: reference SQL, the union-of-days law, and a mart, its gaps and
its summaries worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal

import pytest

from shopflow.plans import sellers
from tests.made import at, made_tables


@pytest.fixture(scope="module")
def shop(spark, sf_dir):
    """Made-up orders of 1 February: 1 is shared by partners 5 and 6 and loses its
    second line to a claim, 2 is paid in yen, 3 was placed the day before, 4 holds a
    test mall's product, and payment 105 has no order."""
    noon, log = at("02-01 03:00"), "20260201"
    money = lambda x: Decimal(x)

    def order(i, user, krw, currency="KRW", placed=noon):
        return {"id": i, "user_id": user, "status": "COMPLETED", "payment_amount": money(krw), "payment_currency": currency,
                "base_currency_payment_amount": money(krw), "base_currency": "KRW", "log_date": log, "created_at": placed,
                "exchange_rates": "100JPY/KRW=900;KRW/KRW=1.0", "completed_at": noon}

    bundle = lambda i, o, fee, placed=noon: {"id": i, "order_id": o, "base_currency_delivery_fee": money(fee), "created_at": placed,
                                             "log_date": log, "receiver_country": "JP"}
    line = lambda i, b, product, n, krw, placed=noon: {
        "id": i, "order_bundle_id": b, "order_product_id": product, "sku_id": 1, "quantity": n, "amount": money(krw),
        "base_currency_amount": money(krw), "created_at": placed, "log_date": log, "status": "COMPLETED"}
    product = lambda i, partner, mall="Mall": {"id": i, "biz_partner_id": partner, "mall_name": mall, "artist_name": "Ann",
                                               "product_type": "general", "created_at": noon, "log_date": log}
    pay = lambda i, o, status="COMPLETED": {"id": i, "ref_id": o, "user_id": 10, "status": status, "completed_at": noon,
                                            "log_date": log}
    late = at("01-31 14:59")
    return made_tables(
        spark, sf_dir,
        order_header=[order(1, 10, 30000), order(2, 10, 9000, "JPY"), order(3, 11, 500, placed=late), order(4, 12, 700)],
        order_bundle=[bundle(11, 1, 3000), bundle(12, 1, 0), bundle(13, 2, 500), bundle(14, 3, 0, late), bundle(15, 4, 0)],
        order_line=[line(21, 11, 31, 2, 18000), line(22, 12, 32, 1, 9000), line(23, 13, 33, 1, 8500),
                    line(24, 14, 31, 1, 500, late), line(25, 15, 34, 1, 700)],
        order_product=[product(31, 5), product(32, 6), product(33, 5), product(34, 5, "My TEST mall")],
        payment=[pay(101, 1), pay(102, 2), pay(103, 3), pay(104, 4), pay(105, 99), pay(106, 4, "REQUESTED")],
        claim=[{"id": 41, "order_id": 1, "refund_amount": money(9000), "refund_currency": "KRW", "created_at": noon}],
        claim_line=[{"id": 42, "claim_id": 41, "order_bundle_id": 12, "order_line_id": 22, "quantity": 1, "type": "PURCHASED"},
                    {"id": 43, "claim_id": 41, "order_bundle_id": 12, "order_line_id": 21, "quantity": 1, "type": "REWARD"}],
        claim_delivery_fee=[{"id": 44, "claim_id": 41, "order_bundle_id": 12, "refunded_delivery_fee": money(-2000),
                             "return_delivery_fee": money(1000), "currency": "KRW"}],
        order_coupon_discount=[{"id": 21, "base_currency_applied_discount_amount": money("999.50"), "benefit_type":
                                "FIXED_RATE_DISCOUNT", "coupon_type": "GIFT", "i18n": '{"results":[{"lang":[{"type":"EN","text":"Hi"}]}]}'}],
        country=[{"id": 1, "iso_code2": "JP", "country_nm": "Japan"}], users=[{"id": 10, "country": "JP", "member_key": "m"}])


def test_sellers_by_hand(spark, sf_dir):
    # Made-up malls, artists and projects.
    mall = lambda i, partner, name, **more: {"id": i, "biz_partner_id": partner, "profile": "prod",
                                             "i18n": [f'{{"type":"EN","text":"{name}"}}'], **more}
    t = made_tables(
        spark, sf_dir, mall=[mall(2, 1, "Newer"), mall(1, 1, "Older"), mall(3, 2, "Trial", profile="cbt"),
                             mall(4, 3, "Gone", deleted_at=at("01-01 00:00"))],
        artist=[{"id": 1, "biz_partner_id": 1, "artist_name": "A"}, {"id": 2, "biz_partner_id": 1, "artist_name": "A"},
                {"id": 3, "biz_partner_id": 2, "artist_name": "B"}, {"id": 4, "artist_name": "C", "deleted_at": at("01-01 00:00")}],
        contract_project=[{"id": 7, "name": "Tour", "biz_partner_id": 1, "subprojects": [
            '{"contractId": 9}', '{"contractId": 8}', '{"contractId": 8}', '{"contractId": null}']},
            {"id": 8, "name": "Bare", "subprojects": []}], contract=[{"id": 8, "business_model_type": "LI"}])
    assert sorted(tuple(r) for r in sellers.artist_partners(t).collect()) == [("A", 1, "Older"), ("B", 2, None)]
    assert sorted(tuple(r) for r in sellers.project_contracts(t).collect()) == [(7, "Tour", 1, 8, "LI"), (7, "Tour", 1, 9, None)]
