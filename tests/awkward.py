"""Small input tables with frequent edge cases: boundary values, ties, nulls and key collisions.

All people, addresses, products and malformed strings here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillbook.feed.files import COLUMNS
from tillbook.functions.cells import MISSING_TOKENS
from tillbook.schema import ORDER_STATUSES

FIRST_NAMES = ["Ana", "ANA", " ana ", "Aña", "Bo", "Cy", "Di", "", "🙂" * 50]
CITIES = ["Pune", "PUNE", "Pune ", "Puné", "Pune\u0301", "Goa", ""]
STATES = ["Maharashtra", "maharashtra", "Maharashtra ", "Kerala"]
CATEGORIES = [
    "Electronics",
    "Electronics",
    "electronics",
    "Electronics ",
    "Décor",
    "a/b=c",
    "",
]
WORDS = "red blue lamp desk mini maxi pro one two set kit new old eco max".split()
PRICES = [
    "0.01",
    "999.99",
    "1000",
    "1999.99",
    "2000",
    "2000.01",
    "3000",
    "3000.01",
    "99999999.99",
]
DISCOUNTS = [None, "0", "0.01", "10", "33.33", "50", "100"]
ORDER_DAYS = [
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-03-10",
        "2024-08-09",
        "2024-08-10",
    ),
    *(
        "2024-08-14",
        "2024-08-15",
        "2024-08-25",
        "2024-08-26",
        "2024-09-30",
        "2024-10-01",
    ),
    *(
        "2024-12-31",
        "2025-01-01",
        "2025-03-03",
        "2025-03-04",
        "2025-03-31",
        "2025-04-01",
    ),
]
BAD_STATUSES = ["delivered", "Shipped ", "Returned", "", "x" * 21]
BAD_DAYS = [
    "2025-02-29",
    "2025-4-7",
    "0999-12-31",
    "2025-04-01\n",
    " 2025-04-01",
    "２０２５-04-01",
    "",
]
PRICE_TEXTS = [
    *(
        "10",
        "10.00",
        "10.005",
        "$1,299.00",
        "Rs. 499",
        "₹ 12",
        ".5",
        "-5",
        "0",
        "0.004",
        "1 0",
    ),
    *(
        "99999999.994",
        "99999999.995",
        "5.",
        "1e3",
        "+5",
        "-$5",
        "$-5",
        "$$5",
        "12\n",
        "\t3",
        "abc",
    ),
    *("0" * 60 + "7", "1.004" + "9" * 60, "१२"),
]
DESCRIPTIONS = [
    "plain",
    " pad ",
    'a "b", c',
    "one\ntwo",
    "one\r\ntwo",
    "back\\",
    " NA",
    " ",
    '"',
]

# Daylight saving time starts in New York on this day: clocks jump from 02:00 to 03:00.
DST_TRANSITION = datetime(2025, 3, 9, 1, 50)


def tables(seed):
    """Generate rows for all input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    orders, items = rng.transactions(70)
    return {
        "shop_customers": [rng.customer(key) for key in range(1, 41)],
        "shop_products": [rng.product(key) for key in range(1, 25)],
        "shop_orders": [rng.order(key) for key in range(1, 91)],
        "shop_order_items": [rng.item(key) for key in range(1, 331)],
        "incoming_customers": rng.sent(
            [rng.new_customer() for _ in range(90)], "is_premium"
        ),
        "incoming_products": rng.sent(
            [rng.new_product() for _ in range(90)], "stock_qty"
        ),
        "incoming_orders": rng.sent(orders, "status"),
        "incoming_order_items": rng.sent(items, "discount_pct"),
        "order_status_changes": rng.with_repeats(
            [rng.change(key) for key in range(220)]
        ),
        "stock_adjustments": rng.with_repeats(
            [rng.adjustment(key) for key in range(160)]
        ),
        "product_feed": rng.feed(220),
        "feed_files": rng.files(14),
        "extra_order_items": rng.sent(
            [rng.extra_item() for _ in range(120)], "discount_pct"
        ),
    }


def _to_decimal(text):
    return None if text is None else Decimal(text)


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, rate=0.06):
        return self.choice(edge_cases) if self.random() < rate else default

    def hot(self, max_id):
        """Return a skewed id up to ``max_id``; about a third of the ids are the hot key 1."""
        return self.mostly(self.randint(1, max_id), 1, rate=1 / 3)

    def moment(self, *intervals):
        offset = self.choice(intervals) * self.randint(0, 4) + timedelta(
            microseconds=self.mostly(0, 1)
        )
        return self.mostly(DST_TRANSITION + offset, None)

    def name(self):
        n_words = self.choice([1, 4, 5, 5, 7, 8, 9, 10, 12])
        return " ".join(self.sample(WORDS[: n_words + 2], n_words))

    def contact(self, n_mailboxes):
        tag = self.choice(["", "", "+a", "+a+b"])
        email = f"user{self.randint(1, n_mailboxes)}{tag}@shop.example"
        return (
            self.mostly(self.choice(FIRST_NAMES), "x" * 51),
            self.choice(["Rao", "rao "]),
            self.mostly(
                email, email.upper(), f" {email}", "", "a+b", "e" * 101, rate=0.25
            ),
            self.choice(CITIES),
            self.choice(STATES),
        )

    def customer(self, customer_id):
        signup_date = date.fromisoformat(self.choice(ORDER_DAYS))
        return (
            customer_id,
            *self.contact(40),
            signup_date,
            self.choice([True, False, None]),
        )

    def product(self, product_id):
        return (
            product_id,
            self.mostly(self.name(), " ", "n" * 101),
            self.choice(CATEGORIES),
            self.choice(["Lumora", "Veltrix", "Oakmere"]),
            _to_decimal(self.mostly(self.choice(PRICES), "0", "-1")),
            (
                self.mostly(self.randint(0, 9), -1, -(2**31), 2**31 - 1)
                if product_id > 1
                else 25
            ),
        )

    def order(self, order_id):
        return (
            order_id,
            self.hot(44),
            date.fromisoformat(self.choice(ORDER_DAYS)),
            self.mostly(self.choice(ORDER_STATUSES), *BAD_STATUSES, rate=0.15),
            _to_decimal(
                self.mostly(self.choice(PRICES), "0", "-1", "9999999999.99", rate=0.2)
            ),
        )

    def item(self, item_id):
        return (
            item_id,
            self.hot(94),
            self.hot(self.choice([6, 26])),
            self.mostly(self.randint(1, 3), 0, -2, 2**31 - 1),
            _to_decimal(self.mostly(self.choice(PRICES), "0", "-0.01")),
            _to_decimal(self.mostly(self.choice(DISCOUNTS), "-1", "100.01", "999.99")),
        )

    def with_nulls(self, *values):
        return [self.mostly(value, None, rate=0.015) for value in values]

    def day_text(self):
        return self.mostly(
            self.choice([*ORDER_DAYS, "1000-01-01", "9999-12-31"]), *BAD_DAYS
        )

    def sent_price(self):
        return _to_decimal(
            self.mostly(self.choice(PRICES), "0", "-1", "1e8", "-1e8", rate=0.04)
        )

    def new_customer(self):
        values = self.with_nulls(
            self.randint(35, 140), *self.contact(90), self.day_text()
        )
        return (self.randint(1, 70), *values, self.choice([True, None]))

    def new_product(self):
        _, name, category, brand, _, _ = self.product(1)
        stock = self.mostly(
            self.choice([0, 25, None]), -1, 2**31 - 1, 2**31, -(2**31) - 1
        )
        values = self.with_nulls(
            self.randint(12, 70), name, category, brand, self.sent_price()
        )
        return (self.randint(1, 70), *values, stock)

    def extra_item(self):
        _, order_id, product_id, quantity, _, discount = self.item(1)
        values = self.with_nulls(
            self.randint(325, 600), order_id, product_id, quantity, self.sent_price()
        )
        return (self.randint(1, 70), *values, discount)

    def transactions(self, n_batches):
        orders, items = [], []
        for batch_id in range(n_batches):
            order_ids = [
                self.randint(88, 180) for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2]))
            ]
            for order_id in order_ids:
                status = self.mostly(
                    self.choice([*ORDER_STATUSES, None]), *BAD_STATUSES
                )
                total = _to_decimal(
                    self.mostly("9999999999.99", "0", "-0.01", "1e10", rate=0.15)
                )
                values = self.with_nulls(
                    order_id, self.hot(42), self.day_text(), status, total
                )
                orders.append((batch_id, *values))
            for _ in range(self.randint(0, 3)):
                values = self.with_nulls(
                    self.randint(325, 700),
                    self.mostly(self.choice(order_ids or [1]), 1, 150, rate=0.02),
                    self.hot(self.mostly(6, 26)),
                    self.mostly(self.randint(1, 3), 0, 2**31, 2**63 - 1, rate=0.03),
                    self.sent_price(),
                    _to_decimal(
                        self.mostly(self.choice(DISCOUNTS), "100.01", "1000", rate=0.03)
                    ),
                )
                items.append((batch_id, *values))
        return orders, items

    def sent(self, rows, defaulted_column):
        omitted_column_choices = [
            None,
            [],
            [defaulted_column],
            [None],
            [None, defaulted_column],
            ["unit_price", "state"],
        ]
        intervals = (
            timedelta(minutes=10),
            timedelta(minutes=10),
            timedelta(minutes=35),
        )
        row_ids = self.sample(range(10 * len(rows)), len(rows))
        return [
            (row_id, *row, self.choice(omitted_column_choices), self.moment(*intervals))
            for row_id, row in zip(row_ids, rows)
        ]

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def change(self, change_id):
        return (
            change_id,
            self.mostly(self.hot(94), None),
            self.mostly(
                self.choice([*ORDER_STATUSES, "Shipped"]),
                None,
                *BAD_STATUSES,
                rate=0.15,
            ),
            self.moment(
                timedelta(hours=60), timedelta(hours=120), timedelta(minutes=20)
            ),
            DST_TRANSITION + timedelta(minutes=20 * self.randint(0, 4)),
        )

    def adjustment(self, adjustment_id):
        return (
            adjustment_id,
            self.mostly(self.hot(26), None),
            self.mostly(self.randint(-9, 9), None, 2**31 - 1, -(2**31)),
            self.choice(["recount", None]),
            self.moment(timedelta(hours=11, minutes=5)),
        )

    def cell(self, *values):
        return self.mostly(self.choice(values), None, *MISSING_TOKENS, rate=0.05)

    def feed(self, n_records):
        records = [
            (
                self.mostly(self.hot(40), None, rate=0.15),
                self.cell(
                    self.name(),
                    self.name().upper().replace(" ", "  "),
                    self.name(),
                    " ",
                ),
                self.cell(*CATEGORIES[:-1]),
                self.cell("Lumora", "LUMORA ", "Lumra", "Veltrix Ltd"),
                self.cell("North", "North", "north", "South"),
                self.cell(*PRICE_TEXTS, *PRICE_TEXTS[:6] * 3),
                self.cell("4", "4.5", ".5", "-1"),
                self.cell("0", "-12", "9" * 18),
                self.cell("true", "FALSE"),
                self.cell(self.day_text()),
                self.cell(*DESCRIPTIONS),
            )
            for _ in range(n_records)
        ]
        numbered_rows = [
            (3 * i, *row) for i, row in enumerate(self.with_repeats(records))
        ]
        return self.sample(numbered_rows, len(numbered_rows))

    def files(self, n_files):
        def format_csv_field(text):
            needs_quotes = any(char in text for char in '",\r\n') or self.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        def generate_csv_record():
            field_choices = [
                ["007", "#8"],
                ["lamp"],
                ["Décor"],
                ["Lumora"],
                PRICE_TEXTS[:14],
            ]
            field_choices += [
                ["4", "4.5", ".5", "4.", "4\n"],
                DESCRIPTIONS,
                [""],
                ["extra"],
            ]
            n_fields = self.mostly(7, 0, 1, 6, 8, 9, rate=0.25)
            return ",".join(
                format_csv_field(self.cell(*choices) or "")
                for choices in field_choices[:n_fields]
            )

        header = ",".join(COLUMNS)
        contents = [
            None,
            "",
            "\ufeff",
            header,
            header + ",x\n1",
            "a;b\n1;2",
            f"\n{header}\n1",
        ]
        for _ in range(n_files):
            line_end = self.choice(["\n", "\r\n"])
            text = line_end.join(
                [header, *(generate_csv_record() for _ in range(self.randint(0, 30)))]
            )
            contents.append(
                self.choice(["", "\ufeff"]) + text + self.choice(["", line_end])
            )
        return [
            (file_id, f"{file_id}.csv", text)
            for file_id, text in enumerate(contents + contents[-1:])
        ]
