"""Row factories for every table, with valid defaults that tests override as needed.

All names, addresses, hashes, cards and bank accounts here are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierwise.sources.schemas import EXPORT_TABLES

NOW = datetime(2026, 3, 31, 12)
TODAY = NOW.date()

VIDEO = {"duration_s": 60, "resolution": "720p", "stream_url": "https://video.test/1"}
ARTICLE = {"html": "<p>text</p>", "free_summary": "summary"}
IMAGE = {
    "width": 4,
    "height": 3,
    "media_type": "png",
    "image_url": "https://image.test/1",
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def lookup(lookup_id, kind, name, detail="detail"):
    return {
        "lookup_id": lookup_id,
        "kind": kind,
        "lookup_name": name,
        "lookup_detail": detail,
    }


def account(nickname, **overrides):
    return {
        "email": "someone@mail.test",
        "password_hash": "made-up-hash",
        "nickname": nickname,
        "registered_at": parse_timestamp("2024-01-01"),
        "birth_date": day("1990-06-15"),
        "country": "Valdoria",
        "is_active": True,
    } | overrides


def user(user_id, **overrides):
    account_fields = account(f"user{user_id}", email=f"user{user_id}@mail.test")
    return {"user_id": user_id} | account_fields | overrides


def creator(creator_id, **overrides):
    return {
        "creator_id": creator_id,
        "bio": "bio",
        "bank_name": "Bank",
        "bank_account": "0001",
        "is_nsfw": False,
        "category_id": 1,
    } | overrides


def card(payment_method_id, user_id, **overrides):
    return {
        "payment_method_id": payment_method_id,
        "user_id": user_id,
        "last4": "0000",
        "brand": "Brand",
        "holder": f"holder{payment_method_id}",
        "expires_on": day("2030-01-31"),
        "is_default": True,
    } | overrides


def tier(tier_id, creator_id, price="10.00", **overrides):
    return {
        "tier_id": tier_id,
        "creator_id": creator_id,
        "tier_name": "Basic",
        "description": "description",
        "price": Decimal(price),
        "is_active": True,
        "tier_position": 1,
    } | overrides


def subscription(subscription_id, user_id, tier_id, price="10.00", **overrides):
    return {
        "subscription_id": subscription_id,
        "user_id": user_id,
        "tier_id": tier_id,
        "start_date": day("2026-03-10"),
        "renewal_date": day("2026-04-10"),
        "end_date": day("2026-04-10"),
        "status": "Activa",
        "agreed_price": Decimal(price),
    } | overrides


def invoice(invoice_id, subscription_id, total="11.60", **overrides):
    return {
        "invoice_id": invoice_id,
        "subscription_id": subscription_id,
        "transaction_code": "code",
        "issued_at": parse_timestamp("2026-03-10 09:00"),
        "subtotal": Decimal("10.00"),
        "tax": Decimal("1.60"),
        "total": Decimal(total),
    } | overrides


def draft(**overrides):
    return {
        "title": "Title",
        "published_at": parse_timestamp("2026-03-10 09:00"),
        "is_public": True,
        "content_type": "TEXTO",
        "video": None,
        "article": ARTICLE,
        "image": None,
    } | overrides


def post(post_id, creator_id, **overrides):
    return {"post_id": post_id, "creator_id": creator_id} | draft(**overrides)


def link(post_id, tag_id):
    return {"post_id": post_id, "tag_id": tag_id}


def comment(comment_id, user_id, post_id, parent=None, **overrides):
    return {
        "comment_id": comment_id,
        "user_id": user_id,
        "post_id": post_id,
        "parent_comment_id": parent,
        "body": "body",
        "commented_at": parse_timestamp("2026-03-11 09:00"),
    } | overrides


def reaction(
    user_id, post_id, reaction_type_id=101, when=parse_timestamp("2026-03-11 09:00")
):
    return {
        "user_id": user_id,
        "post_id": post_id,
        "reaction_type_id": reaction_type_id,
        "reacted_at": when,
    }


def request(request_id, kind, **overrides):
    null_row = dict.fromkeys(EXPORT_TABLES["requests"].columns)
    return (
        null_row
        | {"request_id": request_id, "kind": kind, "requested_at": NOW}
        | overrides
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(EXPORT_TABLES[table].schema)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    assert tables.keys() <= EXPORT_TABLES.keys()
    for name in EXPORT_TABLES:
        write_rows(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)
