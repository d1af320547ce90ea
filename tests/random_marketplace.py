"""Generate random marketplace data from small value pools so that nulls, ties and duplicate keys are common.

The data is skewed so that one order has a third of the items, and the export records are deliberately corrupted.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from marketmill.sources import schemas
from tests.marketplaces import INFINITY, NAN, Tables, arrow_table

_EDGE_DAYS = [
    datetime(2016, 1, 1),
    datetime(2017, 10, 15),
    datetime(2018, 7, 1),
    datetime(2018, 12, 31),
]

# Candidate CSV field values by column type. The first three in each list are sampled most often.
_FIELD_TEXTS = {
    schemas.TEXT: [
        "a",
        "b",
        "A",
        " a",
        "a\xa0",
        "NA",
        " NA",
        "",
        "  ",
        "x,y",
        'q"q',
        "l\nm",
        "l\r\nm\n",
        "\\",
    ],
    schemas.WHOLE: [
        "1",
        "01",
        "1.0",
        "1e0",
        "2.5",
        "2.50",
        "x",
        "",
        "-0",
        "0",
        " 1",
        "NaN",
        "+1",
    ],
    schemas.NUMBER: [
        "1",
        "1.00",
        ".1e1",
        "5.",
        "1d",
        "",
        "n/a",
        "1,5",
        "-0.0",
        "0",
        "10.125",
        "1e400",
        " 2 ",
    ],
    schemas.TIME: [
        "2018-01-01",
        "2018-01-01 00:00:00",
        "2018-01-01T00:00:00",
        "2018-02-30",
        "x",
        "",
        "0001-01-01",
    ],
}


class RandomMarketplace(random.Random):
    def write(self, output_dir: Path, files_per_table: int = 3) -> str:
        """Write each table as a directory of Parquet files, with rows in random order."""
        for name, rows in self._tables().items():
            shuffled = self.sample(rows, len(rows))
            table_dir = output_dir / f"{name}.parquet"
            table_dir.mkdir()
            for part in range(files_per_table):
                pq.write_table(
                    arrow_table(name, shuffled[part::files_per_table]),
                    table_dir / f"{part}.parquet",
                )
        return str(output_dir)

    def _tables(self) -> Tables:
        pick = self._pick
        key = self._key
        amount = self._amount
        updates = [
            (
                index,
                f"2018-01-0{self.randint(1, 4)}",
                key("o", self.choice([8, 300])),
                *self._order()[1:],
            )
            for index in range(250)
        ]
        records = [
            (layout.file_name, self._record(layout))
            for _ in range(150)
            for layout in schemas.EXPORT_LAYOUTS
        ]
        return {
            "raw_orders": [
                ("hot", "c1", "delivered", "2018-03-01"),
                *(self._order() for _ in range(400)),
            ],
            "raw_order_items": [
                self._item("hot" if index % 3 == 0 else key("o", 280))
                for index in range(900)
            ],
            "raw_order_payments": [
                (
                    key("o", 280),
                    pick(1, 2, None),
                    pick("boleto", "voucher", "", None),
                    pick(1, 1.5, 2.5, NAN),
                    amount(),
                )
                for _ in range(600)
            ],
            "raw_order_reviews": [
                (
                    key("r", 300),
                    key("o", 280),
                    pick(1, 2, 3, 4, 5, 5, 2.5, 1.5, 0, -1, 9, 30, NAN),
                )
                for _ in range(400)
            ],
            "raw_customers": [
                (key("c", 95), key("u", 150), *self._address()) for _ in range(150)
            ],
            "raw_products": [
                (key("p", 55), key("k", 22), *(amount() for _ in range(7)))
                for _ in range(80)
            ],
            "raw_sellers": [(key("s", 36), *self._address()) for _ in range(50)],
            "category_translation": [
                (f"k{i}", self.choice(["unknown", "k20", f"e{i}", f"E{i}"]))
                for i in range(12)
            ],
            "geolocation_points": [
                (
                    line * 7,
                    pick(*range(8)),
                    pick(self.uniform(-100, 100)),
                    pick(self.uniform(-190, 190)),
                )
                for line in range(60)
            ],
            "order_updates": updates + self.sample(updates, 30),
            "export_records": [
                (index * 1_000_003, *record) for index, record in enumerate(records)
            ],
        }

    def _pick(self, *values: object) -> object:
        """Return a random choice from `values`, or None with 7% probability."""
        return None if self.random() < 0.07 else self.choice(values)

    def _key(self, prefix: str, cardinality: int) -> str | None:
        edge_case_keys = ["", f"{prefix.upper()}1", f"{prefix}1 ", "\U0001f600", "￮"]
        return self._pick(
            *[f"{prefix}{self.randrange(cardinality)}"] * 30, *edge_case_keys
        )

    def _amount(self) -> float | None:
        typical_amount = self.randrange(-500, 90_000) / 100
        return self._pick(
            *[typical_amount] * 8,
            self.randrange(100_000) / 1000,
            0,
            10,
            10,
            1_000,
            10_000,
            NAN,
            INFINITY,
            1e9,
        )

    def _day(self) -> datetime:
        return self.choice(
            [datetime(2015, 12, 20) + timedelta(self.randrange(1_130))] * 8 + _EDGE_DAYS
        )

    def _time(self, day: datetime, max_offset_days: int) -> str | None:
        seconds = self.choice([0, 0, 1, 1_800, 86_399, self.randrange(86_400)])
        return self._pick(
            (day + timedelta(self.randint(-1, max_offset_days), seconds)).isoformat()
        )

    def _order(self) -> tuple:
        day = self._day()
        status = self._pick(
            *["delivered"] * 8, "canceled", "unavailable", "", "Delivered", "all"
        )
        return (
            self._key("o", 260),
            self._key("c", 90),
            status,
            *(self._time(day, days) for days in (0, 2, 6, 40, 40)),
        )

    def _item(self, order_id: str | None) -> tuple:
        ids = order_id, self._pick(1, 2, 3), self._key("p", 50), self._key("s", 33)
        return *ids, self._time(self._day(), 0), self._amount(), self._amount()

    def _address(self) -> tuple:
        city = self._pick("são josé", "D'ÁGUA-fria 2a", "", "  x", "a_b.c")
        return (
            self._pick(*range(9)),
            city,
            self._pick("aa", "AA", "bb", "", "Éa", "all"),
        )

    def _record(self, layout: schemas.FileLayout) -> str | None:
        choices = (_FIELD_TEXTS[column.dataType] for column in layout.schema)
        fields = [
            self.choice(texts[: self.choice([1, 1, 3, None])]) for texts in choices
        ]
        fields = self.choice(
            [fields] * 12 + [fields[: self.randrange(len(fields))], [*fields, ""]]
        )

        def format_csv_field(field: str) -> str:
            is_quoted = self.random() < (0.9 if set(field) & set(',"\r\n') else 0.1)
            return '"' + field.replace('"', '""') + '"' if is_quoted else field

        text = ",".join(map(format_csv_field, fields))
        return self._pick(*[text] * 20, text[:-1])
