"""Generate a small marketplace dataset with frequent edge cases and data quality issues.

All data is synthetic, including the corrupted text and records. Any column may be null, rows and
keys are duplicated, one hot key of each kind holds about a third of the rows, labels collide with
reserved report labels, and timestamps fall on week, month and daylight-saving boundaries.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql.types import StringType

from cartlens.sources.schemas import EXPORT_SCHEMAS

_PURCHASE_TIMES = [
    datetime(2016, 12, 31, 23, 59, 59),
    datetime(2017, 1, 1),
    datetime(2017, 10, 15, 0, 30),
    datetime(2018, 2, 17, 23, 30),
    datetime(2018, 3, 31, 12),
    datetime(2018, 4, 30, 23),
    datetime(2018, 5, 31, 23, 59, 59, 500000),
    datetime(2018, 6, 1),
    datetime(2018, 8, 30, 23, 59, 59),
    datetime(2018, 8, 31),
    datetime(2018, 9, 1),
]
_STATES = ["AA", "AA", "AA", "BB", "CC", "aa", "AA ", "", "N/A"]
_ZIP_CODES = ["01000"] * 8 + ["1000", "", *[f"{n:05}" for n in range(2000, 2016)]]
_SELLERS = ["s0"] * 4 + ["s1", "s2", "s3", "s4", "All", "", "Ｓ", "😀"]
_PRODUCTS = ["p0"] * 12 + [f"p{n}" for n in range(1, 22)] + ["", "Ｐ", "😀"]
_CATEGORIES = {
    "a": "toys",
    "b": "toys",
    "c": "All",
    "d": None,
    "e": "N/A",
    "f": "😀",
    "g": "Ｚ",
}
_SCORES = [
    *"12345" * 5,
    " 4 ",
    "04",
    "+2",
    "\t1\n",
    "4.0",
    "4,5",
    "",
    "n/a",
    "9",
    "-1",
    "9" * 20,
]
_WORDS = [
    "ótimo",
    "ÓTIMO",
    "ótimo",
    "ruim",
    "Ruim!",
    "não",
    "a1b",
    "配送",
    "📦",
    "\\",
    "#",
]
_SEPARATORS = [" ", " ", ", ", "\n", '"', '""', "_", "\r\n"]
_BAD_VALUES = [
    "pending",
    "12,50",
    "3x",
    "2018-02-30 00:00:00",
    "2018",
    " 1",
    "1e3",
    "1\n",
    "NaN",
]


class _EdgeCaseGenerator(random.Random):
    def spoil(self, rows, keep=()):
        """Inject nulls outside the `keep` columns, duplicate some rows and shuffle."""
        rows = [
            {
                k: None if k not in keep and self.random() < 0.04 else v
                for k, v in row.items()
            }
            for row in rows
        ]
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def money(self):
        return self.choice(
            [0.0, 0.01, 10.0, 10.05, -3.33, self.randrange(1, 90000) / 100]
        )

    def order_id(self, hot_key_fraction=0.0):
        return "o0" if self.random() < hot_key_fraction else f"o{self.randrange(260)}"

    def later(self, timestamp, day_offsets):
        return timestamp + timedelta(
            days=self.choice(day_offsets), seconds=self.choice([0, 0, 1, 40000])
        )

    def order(self, order_id):
        purchased_at = self.later(
            self.choice(_PURCHASE_TIMES), [0, 0, 0, 7, 14, 21, 30, 90]
        )
        return {
            "order_id": order_id,
            "customer_id": f"c{self.choice([0, self.randrange(130), self.randrange(130)])}",
            "order_status": self.choice(
                ["delivered"] * 12 + ["Delivered", "shipped", "canceled"]
            ),
            "order_purchase_timestamp": purchased_at,
            "order_approved_at": self.later(purchased_at, [0, 0, 1, -1]),
            "order_delivered_carrier_date": self.later(purchased_at, [0, 2, 3]),
            "order_delivered_customer_date": self.later(
                purchased_at, [-1, 0, 4, 10, 11, 17, 18]
            ),
            "order_estimated_delivery_date": self.later(purchased_at, [10, 10, 10, -2]),
        }

    def text(self):
        words = self.choices(_WORDS, k=self.randrange(6))
        return "".join(word + self.choice(_SEPARATORS) for word in words)

    def csv_file(self, schema, rows):
        line_end = self.choice(["\n", "\r\n"])
        quote_all = self.random() < 0.3

        def format_field(value):
            if isinstance(value, datetime):
                value = value.replace(microsecond=0)
            text = "" if value is None else str(value)
            needs_quotes = quote_all or any(char in text for char in ',"\r\n')
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        def make_record(row):
            values = [
                (
                    self.choice(_BAD_VALUES)
                    if not isinstance(column.dataType, StringType)
                    and self.random() < 0.003
                    else row[column.name]
                )
                for column in schema
            ]
            return self.choices(
                [values, ["cut", *values[2:]], [*values, None]], [40, 1, 1]
            )[0]

        lines = [
            ",".join(map(format_field, values))
            for values in [schema.names, *map(make_record, rows)]
        ]
        return line_end.join(lines) + self.choice([line_end, line_end, ""])


def _generate_export_tables(rng):
    orders = [rng.order(f"o{n}") for n in [*range(240), *range(20)]]
    timestamps = [row["order_purchase_timestamp"] for row in orders]
    rows_by_table = {
        "order_items": [
            (
                rng.order_id(0.3),
                rng.randint(1, 3),
                rng.choice(_PRODUCTS),
                rng.choice(_SELLERS),
            )
            + (rng.choice(timestamps[:2]), rng.money(), rng.money())
            for _ in range(800)
        ],
        "order_payments": [
            (
                rng.order_id(),
                rng.randint(1, 2),
                rng.choice(["card", "CARD", "voucher", "N/A"]),
            )
            + (rng.randrange(4), rng.money())
            for _ in range(520)
        ],
        "order_reviews": [
            (
                f"r{rng.randrange(200)}",
                rng.order_id(0.3),
                rng.choice(_SCORES),
                rng.text(),
            )
            + (
                rng.text(),
                rng.choice(timestamps),
                rng.later(rng.choice(timestamps), [0, -90, 10, 40]),
            )
            for _ in range(400)
        ],
        "customers": [
            (f"c{rng.randrange(125)}", f"u{rng.randrange(170)}", rng.choice(_ZIP_CODES))
            + (rng.choice(["São", "sao", " x "]), rng.choice(_STATES))
            for _ in range(220)
        ],
        "products": [
            (
                product,
                rng.choice([*_CATEGORIES, "a", "unlisted"]),
                rng.choice(["40", "n/a"]),
            )
            + (
                rng.randrange(900),
                1,
                rng.choice([0.0, 100.0, 2500.0]),
                10.0,
                rng.random(),
                5.0,
            )
            for product in [*dict.fromkeys(_PRODUCTS), "p1", "p2", "unsold"]
        ],
        "sellers": [
            (seller, rng.choice(_ZIP_CODES), "town", rng.choice(_STATES))
            for seller in _SELLERS[2:-1]
        ],
        "geolocation": [
            (
                rng.choice(_ZIP_CODES[:-1]),
                rng.choice([0.0, 90.0, 999.0, -rng.randrange(99) / 4]),
            )
            + (rng.choice([-180.0, -rng.randrange(9999) / 100]), "town", "AA")
            for _ in range(300)
        ],
        "category_names": [*_CATEGORIES.items(), ("g", "games")],
    }
    tables = {
        name: [dict(zip(EXPORT_SCHEMAS[name].names, row, strict=True)) for row in table]
        for name, table in rows_by_table.items()
    }
    return {
        name: rng.spoil(table)
        for name, table in {"market_orders": orders, **tables}.items()
    }


def _generate_order_updates(rng):
    updates = []
    for update_id in range(300):
        start = rng.choice([datetime(2018, 11, 4, 0, 30), datetime(2018, 8, 1)])
        changed_at = rng.later(start, [0, 1, 9])
        order = rng.order(
            rng.choice(["o1", rng.order_id(), f"o{rng.randrange(230, 260)}"])
        )
        if rng.random() < 0.3:
            order |= {"order_status": "shipped", "order_delivered_customer_date": None}
        cdc_metadata = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": rng.later(changed_at, [0, 0, 1, 120]),
            "is_deleted": rng.random() < 0.15,
        }
        updates.append(cdc_metadata | order)
    return rng.spoil(updates, keep=[*cdc_metadata, "order_id"])


def generate_edge_case_tables(seed):
    """Return all raw tables as lists of dicts, keyed by table name."""
    rng = _EdgeCaseGenerator(seed)
    exports = _generate_export_tables(rng)
    files = [
        (name, rng.csv_file(EXPORT_SCHEMAS[name], chunk))
        for name, rows in exports.items()
        for chunk in (rows[::3], rows[1::3], rows[2::3], [])
    ]
    return exports | {
        "order_updates": _generate_order_updates(rng),
        "state_lookup": [
            {"state": "São d'Água", "iso_code": "BR-AA", "region": "North"},
            {"state": "Beira", "iso_code": "BR-BB", "region": "South"},
        ],
        "landing_files": [
            {
                "file_id": index - 3,
                "table_name": name,
                "file_name": "../x.csv",
                "content": content,
            }
            for index, (name, content) in enumerate(files)
        ],
    }
