"""Pure-Python reference implementation of the batch jobs that applies requests sequentially."""

import calendar
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tierwise.sources.schemas import LOOKUP_COLUMNS, PLATFORM_TABLES, TAGS

ACCOUNT_LENGTHS = {"email": 320, "password_hash": 60, "nickname": 50, "country": 50}
DETAIL_LENGTHS = {
    "stream_url": 100,
    "free_summary": 500,
    "media_type": 30,
    "alt_text": 255,
    "image_url": 100,
}
DETAIL_OF = {
    "video": ("video", "videos"),
    "texto": ("article", "texts"),
    "imagen": ("image", "images"),
}
RESOLUTIONS = {"720p": "720p", "1080p": "1080p", "4k": "4K"}
LINKS = {
    "signup": ("user_request_id", "users", "user_id"),
    "add_card": ("card_request_id", "payment_methods", "payment_method_id"),
    "subscribe": ("subscription_request_id", "subscriptions", "subscription_id"),
}


def key(text: str) -> str:
    return text.rstrip(" ").lower()


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def add_months(start: date, months: int) -> date:
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def price_rejection_reason(old_price: Decimal, new_price: Decimal | None) -> str | None:
    if new_price is None:
        return "missing_price"
    if new_price < 0:
        return "negative_price"
    return (
        "price_rise"
        if old_price > 0
        and round_to_cents((new_price - old_price) * 100 / old_price) > 50
        else None
    )


class SequentialReference:
    """In-memory platform tables. Request handlers return a rejection reason, or None on success."""

    def __init__(self, export: dict[str, list[dict]], request_table: str = "requests"):
        self.tables = {
            name: [dict(row) for row in rows] for name, rows in export.items()
        }
        self.tables["tags"] = [
            dict(zip(TAGS.columns, map(row.get, LOOKUP_COLUMNS)))
            for row in export["lookups"]
            if row["kind"] == "tag"
        ]
        for struct, table in DETAIL_OF.values():
            self.tables[table] = [
                post | post[struct] for post in export["posts"] if post[struct]
            ]
        self.reasons, created_ids = {}, {}
        for request_id, row in sorted(
            {row["request_id"]: dict(row) for row in export[request_table]}.items()
        ):
            for kind, (ref_column, _, id_column) in LINKS.items():
                if row.get(ref_column) is not None:
                    row[id_column] = created_ids.get((kind, row[ref_column]))
            self.reasons[request_id] = getattr(
                self, row["kind"], lambda _: "unknown_kind"
            )(row)
            if row["kind"] in LINKS and not self.reasons[request_id]:
                _, table, id_column = LINKS[row["kind"]]
                created_ids[row["kind"], request_id] = self.tables[table][-1][id_column]

    def rows(self, table: str) -> list[tuple]:
        return [
            tuple(map(row.get, PLATFORM_TABLES[table].columns))
            for row in self.tables[table]
        ]

    def find(self, table: str, **filters) -> dict:
        return next(
            (row for row in self.tables[table] if filters.items() <= row.items()), {}
        )

    def insert(self, table: str, id_column: str, values: dict, above: int = 0) -> dict:
        max_id = max([above, *(row[id_column] for row in self.tables[table])])
        self.tables[table].append(values | {id_column: max_id + 1})
        return self.tables[table][-1]

    def signup(self, request):
        account = request["signup"] or {"birth_date": None}
        birth_date = account["birth_date"]
        if birth_date and birth_date > add_months(request["requested_at"], -13 * 12):
            return "under_age"
        if any(
            value is None for name, value in account.items() if name != "registered_at"
        ):
            return "missing_value"
        if any(
            len(account[name]) > max_length
            for name, max_length in ACCOUNT_LENGTHS.items()
        ):
            return "too_long"
        if not re.fullmatch(r".+@.{2,}\..{2,}", account["email"], re.DOTALL):
            return "bad_email"
        nicknames = (user["nickname"] for user in self.tables["users"])
        if key(account["nickname"]) in {
            key(name) for name in nicknames if name is not None
        }:
            return "nickname_taken"
        registered_at = account["registered_at"] or request["requested_at"]
        self.insert("users", "user_id", account | {"registered_at": registered_at})

    def add_card(self, request):
        card = request["card"] or {"absent": None}
        if not self.find("users", user_id=request["user_id"]):
            return "unknown_user"
        if None in card.values():
            return "missing_value"
        if len(card["last4"]) > 4 or max(len(card["brand"]), len(card["holder"])) > 30:
            return "too_long"
        self.insert(
            "payment_methods",
            "payment_method_id",
            card | {"user_id": request["user_id"]},
        )

    def reprice(self, request):
        tier = self.find("tiers", tier_id=request["tier_id"])
        reason = (
            price_rejection_reason(tier["price"], request["new_price"])
            if tier
            else "unknown_tier"
        )
        if not reason:
            tier["price"] = request["new_price"]
        return reason

    def subscribe(self, request):
        request_date = request["requested_at"].date()
        user_id = request["user_id"]
        tier = self.find("tiers", tier_id=request["tier_id"])
        if not tier:
            return "unknown_tier"
        for subscription in self.tables["subscriptions"]:
            if (
                subscription["user_id"] == user_id
                and key(subscription["status"]) == "activa"
            ):
                if self.find(
                    "tiers",
                    tier_id=subscription["tier_id"],
                    creator_id=tier["creator_id"],
                ):
                    return "already_active"
        card_id = request["payment_method_id"]
        if not self.find("payment_methods", payment_method_id=card_id, user_id=user_id):
            return "wrong_card"
        user = self.find("users", user_id=user_id)
        if self.find("creators", creator_id=tier["creator_id"], is_nsfw=True):
            if (
                user.get("birth_date")
                and add_months(user["birth_date"], 18 * 12) > request_date
            ):
                return "under_age"
        if not user:
            return "unknown_user"
        if tier["price"] < 0:
            return "negative_price"
        terms = {
            "start_date": request_date,
            "renewal_date": add_months(request_date, 1),
            "end_date": add_months(request_date, 1),
            "status": "Activa",
            "agreed_price": tier["price"],
        }
        return self.invoice(
            self.insert("subscriptions", "subscription_id", request | terms)
        )

    def invoice(self, request):
        subscription = self.find(
            "subscriptions", subscription_id=request["subscription_id"]
        )
        tier = subscription and self.find("tiers", tier_id=subscription["tier_id"])
        if not tier:
            return "unknown_subscription"
        price = subscription["agreed_price"]
        issued_at = request["requested_at"]
        if price < 0:
            return "negative_price"
        ids = (
            subscription["user_id"],
            subscription["subscription_id"],
            tier["tier_id"],
            tier["creator_id"],
        )
        tax = round_to_cents(price * Decimal("0.16"))
        transaction_code = "-".join([f"{issued_at:%Y%m%d}", *map(str, ids)])[:32]
        amounts = {"subtotal": price, "tax": tax, "total": price + tax}
        self.insert("invoices", "invoice_id", subscription | amounts).update(
            transaction_code=transaction_code, issued_at=issued_at
        )

    def publish(self, request):
        post = (request["post"] or {}) | {"creator_id": request["creator_id"]}
        if None in map(post.get, PLATFORM_TABLES["posts"].columns[1:]):
            return "missing_value"
        content_type = key(post["content_type"])
        if content_type not in DETAIL_OF:
            return "bad_type"
        if not self.find("creators", creator_id=post["creator_id"]):
            return "unknown_creator"
        struct, table = DETAIL_OF[content_type]
        detail = {
            name: value[: DETAIL_LENGTHS.get(name)] if isinstance(value, str) else value
            for name, value in (post[struct] or {"absent": None}).items()
        }
        if "resolution" in detail:
            detail["resolution"] = RESOLUTIONS.get(key(detail["resolution"] or ""))
        if any(value is None for name, value in detail.items() if name != "alt_text"):
            return "bad_detail"
        normalized_post = post | {
            "title": post["title"][:60],
            "content_type": content_type.upper(),
        }
        post_id = self.insert("posts", "post_id", normalized_post)["post_id"]
        self.tables[table].append(detail | {"post_id": post_id})
        raw_tags = (request["tag_list"] or "").split(",")
        tag_names = (raw_tag.strip(" ")[:30].rstrip(" ") for raw_tag in raw_tags)
        for tag_id in {self.tag_id(name) for name in tag_names if name}:
            self.tables["post_tags"].append({"post_id": post_id, "tag_id": tag_id})

    def tag_id(self, name: str) -> int:
        matching_ids = [
            tag["tag_id"]
            for tag in self.tables["tags"]
            if key(tag["tag_name"]) == key(name)
        ]
        if matching_ids:
            return min(matching_ids)
        max_lookup_id = max(row["lookup_id"] for row in self.tables["lookups"])
        return self.insert("tags", "tag_id", {"tag_name": name}, above=max_lookup_id)[
            "tag_id"
        ]
