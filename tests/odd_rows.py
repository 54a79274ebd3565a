"""Generate a small random export dominated by edge cases.

Values are drawn from short lists, so ties, duplicate keys and boundary timestamps are frequent, as
are nulls, duplicate rows, dangling foreign keys, extreme amounts and ids beyond 32 bits. All text
is synthetic, and much of it is intentionally malformed.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests import building as build
from tests.building import parse_timestamp, day

TIMES = [
    parse_timestamp(text)
    for text in (
        "2025-01-31 23:59:59.999999",
        "2025-04-01",
        "2025-09-30 23:45",
        "2025-11-02 01:30",
        "2025-12-31 23:30",
        "2026-01-01",
        "2026-01-30",
        "2026-01-31 10:00",
        "2026-02-28 12:00",
        "2026-03-01",
        "2026-03-01 12:00",
        "2026-03-08 02:15",
        "2026-03-15",
        "2026-03-31 23:30",
        "2026-04-01",
    )
]
TIME_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, -1, 1, 1_800_000_000, 3_600_000_000)
]
DAYS = sorted({time.date() for time in TIMES} | {day("2026-04-30"), day("2026-05-01")})
BIRTHDAYS = [
    day(text)
    for text in (
        "1980-12-31",
        "1981-01-01",
        "1996-02-29",
        "2000-12-31",
        "2001-01-01",
        "2008-02-29",
        "2008-03-31",
        "2008-04-01",
        "2013-03-31",
        "2013-04-01",
    )
]
PRICES = [
    "0.00",
    "0.03",
    "4.99",
    "10.00",
    "15.00",
    "15.01",
    "70.00",
    "500.00",
    "1000.00",
]
EDGE_CASE_PRICES = ["-0.03", "-25.00", "1500.04", "1500.05", "99999999.99"]
EDGE_CASE_EMAILS = [
    "",
    "  ",
    "plain",
    "@ab.cd",
    "a@b.cd",
    "a@bc.d",
    "a@b@c.de",
    "@@..\n.🌵🌵",
    "a@...",
]
TAG_NAMES = [
    "Java",
    "java ",
    "JAVA",
    " java",
    "café",
    "CAFÉ",
    "cafe",
    "🌙",
    "～",
    "Zen",
    "x" * 30,
]
LARGE_INT = 2**40


def generate_edge_case_tables(seed: int, size: int = 60) -> dict[str, list[dict]]:
    """Generate the tables covered by validation rules and ``requests`` for about ``size`` users."""
    return _RowGenerator(seed, size).tables()


class _RowGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size
        self.user_ids = self.ids(size)
        self.creator_ids = self.random.sample(self.user_ids, size // 4) + [
            LARGE_INT * 2
        ]
        self.tier_ids = self.ids(size // 2)
        self.subscription_ids = self.ids(size * 4)
        self.post_ids = self.ids(size)
        self.comment_ids = self.ids(size * 6)
        self.cards = [self.card(card_id) for card_id in self.ids(size)]

    def tables(self) -> dict[str, list[dict]]:
        post_tags = [
            build.link(self.refer(self.post_ids), self.refer(range(200, 211)))
            for _ in range(self.size * 4)
        ]
        return {
            "lookups": self.lookups(),
            "users": [
                {"user_id": user_id} | self.account() | {"is_active": user_id % 3 > 0}
                for user_id in self.user_ids
            ],
            "creators": [self.creator(creator_id) for creator_id in self.creator_ids],
            "payment_methods": self.cards,
            "tiers": [self.tier(tier_id) for tier_id in self.tier_ids],
            "subscriptions": [
                self.subscription(subscription_id)
                for subscription_id in self.subscription_ids
            ],
            "invoices": self.with_repeats(map(self.invoice, self.ids(self.size * 8))),
            "posts": [
                build.post(post_id, self.refer(self.creator_ids), **self.draft())
                for post_id in self.post_ids
            ],
            "post_tags": self.with_repeats(post_tags),
            "post_comments": self.with_repeats(map(self.comment, self.comment_ids)),
            "reactions": self.with_repeats(
                self.reaction() for _ in range(self.size * 10)
            ),
            "requests": self.with_repeats(map(self.request, self.ids(self.size * 10))),
        }

    def ids(self, count: int) -> list[int]:
        return [-3, 0, *self.random.sample(range(1, 3 * count), count - 3), LARGE_INT]

    def refer(self, ids):
        """Pick a foreign key skewed toward the first ids, or rarely one a request may create."""
        existing_id = ids[
            min(self.random.randrange(len(ids)), self.random.randrange(len(ids)))
        ]
        return self.mostly(existing_id, *(max(ids) + offset for offset in range(1, 6)))

    def mostly(self, typical_value, *edge_cases):
        return typical_value if self.random.random() < 0.93 else self.pick(edge_cases)

    def text(self, max_length: int, *typical_values: str) -> str | None:
        return self.mostly(
            self.pick(typical_values),
            None,
            "",
            "🌵" * max_length,
            "ñ" * max_length + " ",
        )

    def spelled(self, *values: str) -> str:
        value = self.pick(values)
        return self.mostly(
            self.pick([value, value.lower(), value.upper() + "  "]), f" {value}", ""
        )

    def time(self):
        return self.pick(TIMES) + self.pick(TIME_OFFSETS)

    def price(self) -> Decimal:
        return Decimal(self.mostly(self.pick(PRICES), *EDGE_CASE_PRICES))

    def with_repeats(self, rows) -> list[dict]:
        rows = list(rows)
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def lookups(self) -> list[dict]:
        categories = [
            "Gaming",
            "GAMING ",
            "Tecnología",
            "Tecnologia",
            "fitness",
            "c" * 51,
        ]
        return [
            *(
                build.lookup(n, "category", name)
                for n, name in enumerate(categories, 1)
            ),
            build.lookup(101, "reaction_type", "Like", "👍🏽"),
            build.lookup(102, "reaction_type", "Like", "❤️"),
            build.lookup(103, "reaction_type", "Odd", self.pick([None, "e" * 11])),
            *(
                build.lookup(n, "tag", name, None)
                for n, name in enumerate(TAG_NAMES, 200)
            ),
            build.lookup(211, "tag", "t" * 31),
            build.lookup(212, "category", "Late", None),
        ]

    def account(self) -> dict:
        suffix = self.random.randrange(self.size)
        nicknames = [
            f"Ñu{suffix}",
            f"ñU{suffix} ",
            f" ñu{suffix}",
            f'nu,"{suffix}"\r\n\\N\t',
        ]
        domain = self.pick(["mail.test", "MAIL.test ", "máil.test"])
        return build.account(
            self.text(50, *nicknames),
            email=self.mostly(self.text(320, f"a{suffix}@{domain}"), *EDGE_CASE_EMAILS),
            password_hash=self.text(60, "made-up-hash", "\\N", "\\\\n"),
            registered_at=self.pick([None, self.time()]),
            birth_date=self.mostly(self.pick(BIRTHDAYS), None, day("2030-01-01")),
            country=self.text(50, "Perú", "PERÚ ", "Peru", " Perú"),
        )

    def creator(self, creator_id: int) -> dict:
        return build.creator(
            creator_id,
            bio=self.text(320, "bio"),
            bank_name=self.text(50, "Bank"),
            bank_account=self.text(50, "007"),
            is_nsfw=self.pick([True, False]),
            category_id=self.mostly(self.random.randint(1, 6), 99, 101),
        )

    def card(self, card_id: int) -> dict:
        return build.card(
            card_id,
            self.refer(self.user_ids),
            last4=self.text(4, "0000", "1111", "2222", "3333"),
            brand=self.text(30, "Aurex", "AUREX ", "Other"),
            holder=self.text(30, "Ana", "ana", "Aná", "Bo"),
            expires_on=self.pick(DAYS[-5:]),
        )

    def tier(self, tier_id: int) -> dict:
        return build.tier(
            tier_id,
            self.refer(self.creator_ids),
            self.price(),
            tier_name=self.text(50, "Básico", "BÁSICO ", "Basico"),
            description=self.text(320, "description"),
            is_active=self.pick([True, False]),
            tier_position=self.mostly(self.pick([0, 255]), -1, 256),
        )

    def subscription(self, subscription_id: int) -> dict:
        start, end = sorted(
            self.random.choices(DAYS, k=2), reverse=self.mostly(False, True)
        )
        return build.subscription(
            subscription_id,
            self.refer(self.user_ids[::-1]),
            self.refer(self.tier_ids),
            self.price(),
            start_date=start,
            end_date=end,
            renewal_date=self.pick([None, self.pick(DAYS)]),
            status=self.spelled("Activa", "Cancelada", "Vencida"),
        )

    def invoice(self, invoice_id: int) -> dict:
        return build.invoice(
            invoice_id,
            self.refer(self.subscription_ids),
            self.pick(["11.60", self.price()]),
            transaction_code=self.text(32, "code"),
            issued_at=self.time(),
            subtotal=self.pick([Decimal("10.00"), self.price()]),
            tax=self.pick([Decimal("1.60"), self.price()]),
        )

    def draft(self) -> dict:
        video = {
            "duration_s": self.mostly(
                self.random.randrange(9000), None, -3719, 2**31 - 1
            ),
            "resolution": self.mostly(self.spelled("720p", "1080p", "4K"), None),
            "stream_url": self.text(100, "url"),
        }
        article = {
            "html": self.text(900, "<p>ñ</p>"),
            "free_summary": self.text(500, "summary"),
        }
        image = {
            "width": self.mostly(4, None),
            "height": self.mostly(3, None),
            "media_type": self.text(30, "png"),
            "alt_text": self.text(255, "alt"),
            "image_url": self.text(100, "url"),
        }
        return build.draft(
            title=self.text(60, "Java today", "café, java!", "Zen"),
            published_at=self.time(),
            is_public=self.pick([True, False]),
            content_type=self.spelled("VIDEO", "TEXTO", "IMAGEN"),
            video=self.pick([video, None]),
            article=self.pick([article, None]),
            image=self.mostly(self.pick([image, None]), dict.fromkeys(image)),
        )

    def comment(self, comment_id: int) -> dict:
        parent_id = self.mostly(self.refer(self.comment_ids), comment_id)
        return build.comment(
            comment_id,
            self.refer(self.user_ids),
            self.refer(self.post_ids[::-1]),
            self.pick([None, parent_id, parent_id]),
            body=self.text(255, "body"),
            commented_at=self.time(),
        )

    def reaction(self) -> dict:
        return build.reaction(
            self.refer(self.user_ids),
            self.refer(self.post_ids),
            self.refer([101, 102, 103]),
            self.time(),
        )

    def request(self, request_id: int) -> dict:
        card = self.pick(self.cards[: self.size // 2])
        tag_names = [
            *TAG_NAMES,
            "",
            " ",
            "New",
            "new ",
            "nuevo\t",
            "x" * 31,
            "y" * 29 + " z",
        ]
        post = self.draft() | self.mostly(
            {}, {"is_public": None}, {"content_type": None}
        )
        payloads_by_kind = {
            "signup": {"signup": self.account() | self.mostly({}, {"is_active": None})},
            "reprice": {
                "tier_id": self.refer(self.tier_ids),
                "new_price": self.price(),
            },
            "subscribe": {
                "user_id": self.mostly(card["user_id"], *self.user_ids),
                "tier_id": self.refer(self.tier_ids),
                "payment_method_id": card["payment_method_id"],
            },
            "invoice": {"subscription_id": self.refer(self.subscription_ids)},
            "publish": {
                "creator_id": self.refer(self.creator_ids),
                "post": post,
                "tag_list": ",".join(
                    self.random.choices(tag_names, k=self.random.randrange(5))
                ),
            },
        }
        kind = self.pick(list(payloads_by_kind))
        payload = {
            name: self.mostly(value, None)
            for name, value in payloads_by_kind[kind].items()
        }
        return build.request(request_id, kind, requested_at=self.time(), **payload)
