"""Generate small source tables with far more dirty data and key skew than production tables.

All data is synthetic, including the people, contact details, cards and malformed text.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import format_date, utc_timestamp

EDGE_CASE_DATES = [
    *(
        None,
        "",
        "pending",
        "2024-03-01",
        "3/1/24",
        " 3/1/2024",
        "3/1/2024 ",
        "3/1/2024\n",
        "3/1/2024 0:00",
    ),
    *(
        "2/30/2024",
        "2/29/2023",
        "2/29/1500",
        "0/1/2024",
        "13/1/2024",
        "1/1/0000",
        "003/1/2024",
        "٣/١/٢٠٢٤",
    ),
    *(
        "2/29/2024",
        "03/01/2024",
        "2/28/2023",
        "1/1/1970",
        "12/31/1969",
        "10/10/1582",
        "1/9/0001",
        "12/30/2011",
    ),
    *("12/31/9999", "1/1/2025", "12/31/2024", "7/4/2024", "7/5/2024"),
]
EDGE_CASE_CARDS = [
    None,
    "",
    "  ",
    "abcd",
    "abcde",
    " tok_1 ",
    "TOK_1",
    "x" * 20 + "  ",
    "x" * 21,
    "💳" * 20,
    "y" * 40_000,
]
EDGE_CASE_QUANTITIES = [
    None,
    0,
    -2,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    999_999_999_999,
]
EDGE_CASE_PRODUCT_IDS = [
    None,
    "",
    "007",
    " 7 ",
    "+7",
    "-3",
    "SKU-7",
    "7.0",
    "\t7",
    "7\n",
    "7e0",
    "٧",
    str(2**63),
    str(2**40),
]
EDGE_CASE_PRICES = [
    *(
        None,
        "",
        "0",
        "-1.005",
        "2.345",
        "2.3449",
        " 5 ",
        "+5",
        ".5",
        "5.",
        "1e2",
        "$5",
        "5,25",
        "NaN",
    ),
    *(
        "99999999.994",
        "99999999.995",
        "999999999999.99",
        "1" + "0" * 16,
        "0" * 45 + "1.5",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        'say "hi", \\ then',
        "O'Neil",
        "two\nlines",
        "two\r\nlines",
        "\\",
        '"',
        "#1",
    ),
    *(
        "null",
        "é",
        "é",
        "～",
        "😀",
        "z" * 100 + "   ",
        "z" * 101,
        "😀" * 255,
        "w" * 256,
    ),
]
EDGE_CASE_EMAILS = [None, "", "none", " P1@Mail.example", "É@x", "é@x"]
NAMES = [
    "Ann",
    "ann ",
    "Anne",
    "Anna",
    "Hanna",
    "Jo",
    "Jon",
    "JOHN",
    "Émile",
    "émil",
    "李娜",
    "😀na",
]


class _RecordGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def key(self, max_key: int, edge_cases: tuple = (None, 2**40, -3)):
        """Return a random key, skewed so that about a third of all keys are 1."""
        return self.mostly(
            self.mostly(self.random.randint(2, max_key), [1], 1 / 3),
            list(edge_cases),
            0.05,
        )

    def day(self) -> date:
        return date(2022, 12, 1) + timedelta(
            days=self.random.choice([0, 40, 365, 570]) + self.random.randint(0, 45)
        )

    def moment(self):
        hours = 12 * self.random.randint(0, 90)
        microseconds = self.mostly(0, [-1, 1])
        return utc_timestamp("2024-06-10") + timedelta(
            hours=hours, microseconds=microseconds
        )

    def order(self) -> dict:
        order_date = self.day()
        delivery_date = self.mostly(
            format_date(order_date + timedelta(days=self.random.randint(-1, 12))),
            [None],
            0.3,
        )
        product = {
            "product_id": self.key(45),
            "quantity": self.mostly(
                self.random.randint(1, 5), EDGE_CASE_QUANTITIES, 0.05
            ),
        }
        return {
            "id": self.key(900),
            "customer_id": self.key(70),
            "credit_card": self.mostly(f"tok_{self.key(700)}", EDGE_CASE_CARDS),
            "order_date": self.mostly(format_date(order_date), EDGE_CASE_DATES),
            "delivery_date": self.mostly(delivery_date, EDGE_CASE_DATES),
            "product": self.mostly(product, [None], 0.03),
        }

    def product(self) -> dict:
        return {
            "id": self.mostly(str(self.key(50)), EDGE_CASE_PRODUCT_IDS, 0.25),
            "category": self.mostly(
                self.random.choice(["Tea", "tea", "Tools", "Toys"]), EDGE_CASE_TEXTS
            ),
            "sub_category": self.mostly(
                f"kind {self.random.randint(1, 12)}", EDGE_CASE_TEXTS
            ),
            "product": self.mostly(
                f"thing {self.random.randint(1, 60)}", EDGE_CASE_TEXTS, 0.3
            ),
            "price": self.mostly(
                f"{self.random.randint(100, 9999) / 100}", EDGE_CASE_PRICES, 0.3
            ),
        }

    def customer(self) -> dict:
        choice = self.random.choice
        randint = self.random.randint
        return {
            "id": self.key(110),
            "first_name": self.mostly(choice(NAMES), EDGE_CASE_TEXTS, 0.05),
            "last_name": self.mostly(
                choice(["Lee", "Li", "Leigh"]), EDGE_CASE_TEXTS, 0.05
            ),
            "email": self.mostly(f"p{randint(1, 250)}@mail.example", EDGE_CASE_EMAILS),
            "gender": choice(["woman", "man", "Man", None]),
            "phone": self.mostly(
                f"555-0{randint(100, 400)}",
                [None, "n/a", "555010", "(555) 0100", "٥٥٥٠١٠٠"],
            ),
            "country": self.mostly(
                choice(["Aland", "Aland", "aland", "Borduria"]), EDGE_CASE_TEXTS
            ),
            "city": self.mostly("Port Town", [None, "", "port town"]),
            "birthday": self.mostly(
                choice(["1/1/1900", "2/29/2000", "12/15/1982", "1/10/1914"]),
                EDGE_CASE_DATES,
            ),
            "company": self.mostly("Acme", EDGE_CASE_TEXTS, 0.05),
            "department_comp": self.mostly("", [None, "Sales"]),
            "job": self.mostly("Clerk", EDGE_CASE_TEXTS, 0.05),
        }

    def feed(self, record_factory, count: int) -> list[dict]:
        changes = []
        for update_id in self.random.sample(range(count), count):
            change_type = self.mostly(
                "upsert", ["delete", "delete", "delete", "DELETE", ""], 0.3
            )
            values = record_factory()
            values = {
                **({} if change_type == "delete" else values),
                "id": values["id"] or 1,
            }
            changes.append(
                {
                    "update_id": update_id,
                    "changed_at": self.moment(),
                    "change_type": change_type,
                    **values,
                }
            )
        return self.with_repeats(changes)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    customers = generator.with_repeats([generator.customer() for _ in range(150)])
    customers_by_id = {row["id"]: row for row in customers}
    birthdays = {
        "1/1/1900": date(1900, 1, 1),
        "2/29/2000": date(2000, 2, 29),
        "1/10/1914": date(1914, 1, 10),
    }

    def build_served_customer(customer_id: int) -> dict:
        row = generator.mostly(
            customers_by_id.get(customer_id) or generator.customer(),
            [generator.customer()],
            0.3,
        )
        birthday = birthdays.get(
            row["birthday"],
            generator.mostly(date(1982, 12, 15), [None, date(2030, 1, 1)]),
        )
        return {
            **row,
            "id": customer_id,
            "birthday": birthday,
            "load_date": generator.mostly(generator.moment(), [None]),
        }

    def build_served_product(product_id: int) -> dict:
        return {
            "id": product_id,
            "name": f"thing {product_id}",
            "category": generator.product()["category"],
            "price": Decimal(generator.random.randint(-5, 9999)) / 100,
            "stock_quantity": generator.mostly(
                generator.random.randint(1, 200), [None, 0, -4, 2**31 - 1], 0.3
            ),
            "description": generator.mostly(None, EDGE_CASE_TEXTS, 0.5),
            "load_date": generator.mostly(generator.moment(), [None]),
        }

    return {
        "raw_orders": generator.with_repeats(
            [
                {**generator.order(), "landed_at": generator.moment()}
                for _ in range(1500)
            ]
        ),
        "raw_products": generator.with_repeats(
            [generator.product() for _ in range(130)]
        ),
        "raw_customers": customers,
        "order_updates": generator.feed(generator.order, 400),
        "customer_updates": generator.feed(generator.customer, 250),
        "product_history": generator.with_repeats(
            [
                {**generator.product(), "loaded_at": generator.moment()}
                for _ in range(400)
            ]
        ),
        "served_customers": [
            build_served_customer(customer_id)
            for customer_id in (1, 2**40, *range(10, 60), *range(105, 120))
        ],
        "served_products": [
            build_served_product(product_id)
            for product_id in (1, 7, 2**40, *range(20, 60))
        ],
    }
