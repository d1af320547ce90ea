"""Small marketplace test datasets. All rows are synthetic, including the deliberately corrupted ones."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketmill.sources.schemas import TABLE_SCHEMAS
from marketmill.warehouse.models import RAW_TABLES

Tables = Mapping[str, Sequence[tuple]]

INPUT_TABLES = (
    *RAW_TABLES,
    "category_translation",
    "geolocation_points",
    "order_updates",
    "export_records",
)

NAN, INFINITY = float("nan"), float("inf")


def arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the declared schema. Timestamps are ISO strings; omitted trailing columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])

    def parse_value(field: pa.Field, value: object) -> object:
        return (
            datetime.fromisoformat(value)
            if value and pa.types.is_timestamp(field.type)
            else value
        )

    records = [
        {
            field.name: parse_value(field, value)
            for field, value in zip_longest(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write(output_dir: Path, tables: Tables, on_top_of: str | None = None) -> str:
    """Write all input tables as Parquet, prepending the rows from the `on_top_of` directory if given."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = arrow_table(name, tables.get(name, ()))
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(f"{on_top_of}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def with_rows(tables: Tables, **extra_rows: Sequence[tuple]) -> Tables:
    """Return a copy of `tables` with the extra rows appended."""
    return {
        **tables,
        **{name: [*tables.get(name, ()), *rows] for name, rows in extra_rows.items()},
    }


# Small enough to compute every expected result by hand. Passes all data quality checks.
CLEAN_TABLES = {
    "raw_orders": [
        (
            "o1",
            "c1",
            "delivered",
            "2018-01-01 23:00",
            None,
            None,
            "2018-01-03 01:00",
            "2018-01-10",
        ),
        (
            "o2",
            "c1",
            "delivered",
            "2018-01-15 08:00",
            None,
            None,
            "2018-01-25 10:00",
            "2018-01-25",
        ),
        ("o3", "c2", "shipped", "2018-03-05 12:00", None, None, None, "2018-03-20"),
        ("o4", "c3", "canceled", "2018-03-06 09:00", None, None, None, "2018-03-21"),
    ],
    "raw_order_items": [
        ("o1", 1, "p2", "s1", None, 100.00, 10.00),
        ("o1", 2, "p1", "s2", None, 50.01, 5.00),
        ("o2", 1, "p1", "s1", None, 900.00, 20.00),
        ("o3", 1, "p3", "s2", None, 30.00, 0.00),
        ("o9", 1, "p1", "s2", None, 5.00, 1.00),
    ],
    "raw_order_payments": [
        ("o1", 1, "voucher", 1, 10.00),
        ("o1", 2, "voucher", 1, 10.00),
        ("o1", 3, "credit_card", 4, 145.01),
        ("o2", 1, "voucher", 1, 460.00),
        ("o2", 2, "boleto", 1, 460.00),
    ],
    "raw_order_reviews": [
        ("r1", "o1", 5),
        ("r2", "o1", 4),
        ("r3", "o1", 4),
        ("r4", "o2", 1),
    ],
    "raw_customers": [
        ("c1", "u1", 1, "vila nova", "aa"),
        ("c2", "u2", 2, "porto", "bb"),
        ("c3", "u2", 2, "porto", "bb"),
        ("c4", "u4", 1, "vila nova", "aa"),
    ],
    "raw_products": [("p1", "cat_a"), ("p2", "cat_b"), ("p3", None), ("p4", "cat_a")],
    "raw_sellers": [
        ("s1", 1, "vila nova", "aa"),
        ("s2", 2, "porto", "bb"),
        ("s3", 2, "porto", "bb"),
    ],
    "category_translation": [("cat_a", "alpha")],
}

_EDGE_CASE_RECORDS = {
    "orders.csv": [
        "x1,c1,delivered,2018-02-30 10:00:00,2018-01-01T10:00:00,2018-01-01,0000-01-01,2018-01-01 24:00:00",
        "x1,c1,delivered,yesterday,2018-01-01T10:00:00,2018-01-01,0000-01-01,2018-01-01 24:00:00",
        "x2,c1, Delivered\u00a0,2017-10-15 00:10:00,2018,2018-1-1,2018-01-01 10:00:00Z,2018-01-01 10:00",
        "x3,c1,shipped,2018-01-01",
        "x3,c1,shipped,2018-01-01 00:00:00",
        "x3,c1,shipped,2018-01-01T00:00:00",
        '"x3",\tc1 ,shipped, 2018-01-01,,NA,"null",""',
        "x4,c1,shipped,,,,,,",
        ",,,,,,,",
        " \t\u3000",
        None,
        "order_id,customer_id,order_status",
    ],
    "order_items.csv": [
        "x3,1,p1,s1,2018-01-05,1.0,+2",
        "x3,1.0,p1,s1,2018-01-05,1.00,0.2e1",
        "x3,2.5,p1,s1,never,5.,.5",
        "x3,2.50,p1,s1,never,5.,.5",
        "x3,3.5,p1,s1,never,5.,.5",
        'x3,4,p1,s1,,1d,"12,50"',
        "x3,4,p1,s1,,1f,Infinity",
        "x3,99999999999999999999,p1,s1,,1e999,0x10",
        "x3,5,p1,s1,,-0,1.005",
        "x3,5,p1,s1,,0,1.005",
        "x3,6,,s1,,\u0661\u0662, NA ",
        'x3,7,p"1,s1',
    ],
    "order_payments.csv": [
        "x3,01,Voucher,1.5,-3",
        "x3,1,Voucher,1.50,-3.0",
        "x3,1,voucher,1.5,-3",
    ],
    "order_reviews.csv": [
        'v1,x3,4,"a ""quoted"" title","one\r\ntwo\n\n\\ three, \U0001f4e6",2018-01-01,2018-01-02',
        'v2,x3,1,,"cut off in the middle',
        'v3,x3,2, NA ,"\nstarts and ends with a line break\n",,',
        'v4,x3,2,   ,"\n' + "long é " * 6_000 + '\n",,',
        'v5,x3,3,"closed"and more,,,',
        "v6,x3,3,line\nbreak outside quotes,,,",
    ],
    "customers.csv": [
        "c1,u1,01037,Vila  Nova,aa",
        "c1,u1,1037.0,Vila  Nova,aa",
        "c1,u1,10 37,Vila  Nova,aa",
    ],
    "products.csv": ["p1,cat_a,1,2", "p1, ,x,2,3,4,5,6,7"],
    "geolocation.csv": [
        "77,NaN,2,first,aa",
        "077,1,2,second,aa",
        "zip,1,2,third,aa",
        ",1,2,fourth,aa",
    ],
    "notes.csv": ["not,part,of,the,export"],
}

# Covers nulls, duplicate rows and keys, ties, orphaned records, invalid numbers and edge-case timestamps.
EDGE_CASE_TABLES = with_rows(
    CLEAN_TABLES,
    raw_orders=[
        (None,),
        (None, "c1", "lost", "2018-01-01"),
        ("bare",),
        ("", "", "", "2016-01-01", None, "2016-01-01", "2016-01-01", "2016-01-01"),
        CLEAN_TABLES["raw_orders"][0],
        (
            "o2",
            "c2",
            "shipped",
            "2018-02-01 08:00",
            None,
            "2018-02-03",
            None,
            "2018-02-10",
        ),
        (
            "o2",
            "c1",
            "delivered",
            "2018-01-10",
            None,
            "2018-01-12",
            "2018-01-20",
            "2018-01-25",
        ),
        (
            "skipped_hour",
            "c5",
            "delivered",
            "2017-10-15 00:10",
            None,
            None,
            "2017-10-16 00:30",
            "2017-10-15",
        ),
        (
            "backwards",
            "c5",
            "delivered",
            "2018-05-02 12:00",
            None,
            None,
            "2018-05-01 11:00",
            "2018-05-09",
        ),
        (
            "barely_backwards",
            "c5",
            "delivered",
            "2018-05-02 12:00",
            None,
            None,
            "2018-05-02 02:00",
        ),
        (
            "ancient",
            "c5",
            "Delivered",
            "1999-12-31 23:59:59",
            None,
            None,
            "2017-01-01",
            "1990-01-01",
        ),
        (
            "last_moment",
            "nobody",
            None,
            "2018-12-31 23:59:59.999999",
            None,
            None,
            "2019-02-01",
            "2019-01-05",
        ),
        (
            "future",
            "c6",
            "delivered",
            "2031-01-01",
            None,
            None,
            "2031-01-31",
            "2031-01-21",
        ),
        (
            "huge",
            "c7",
            "delivered",
            "2018-07-01",
            None,
            None,
            "2018-07-07",
            "2018-07-07",
        ),
    ],
    raw_order_items=[
        (None,),
        ("o1", 3, None, "s1", None, 1, 1),
        CLEAN_TABLES["raw_order_items"][0],
        ("o2", 2, "p2", "s1", "2018-01-12", 1.005, 10.125),
        ("bare", None, "p5", None),
        ("", 1, "", "", "2015-12-31", 0, -0.004),
        ("skipped_hour", 1, "p6", "s4", None, 12_000, None),
        ("backwards", 1, "p6", "s4", None, -12_000, -0.005),
        ("barely_backwards", 1, "unlisted", "unlisted", None, NAN, INFINITY),
        ("ancient", 1, "p1", "s5", None, 99_999_999.995, 1e300),
        ("last_moment", 1, "p6", "s4", None, -1, 2),
        ("future", 1, "p4", "\U0001f600", None, 50_000, 2),
        ("future", 2, "p4", "\uffee", None, 50_000, 2),
        ("huge", 1, "p7", "s6", None, 99_999_999.99, 99_999_999.99),
        ("only_in_updates", 1, "p1", "s1", None, 7, 1),
    ],
    raw_order_payments=[
        (None, 1, "cash"),
        ("bare",),
        ("bare", None, "boleto", 2.5, None),
        ("o3", 1, "credit_card", 1.5, 30),
        ("o3", 2, "Pix", NAN, None),
        ("o4", 1, "", 3e9, 12.345),
        ("backwards", None, "boleto", 1, 5),
        ("backwards", 7, None, -1, 5),
        ("o9", 1, "voucher", 1, 6),
    ],
    raw_order_reviews=[
        (None, "o3", 1),
        ("r4", None, 1),
        ("r4", "o2", 1),
        ("r4", "future", 2.5, "", "too late \U0001f4e6"),
        ("r5", "bare", None),
        ("r6", "backwards", 7),
        ("r7", "ancient", 12),
        ("r8", "skipped_hour", 0.5),
        ("r9", "last_moment", 1.5),
        ("r9", "huge", NAN),
        ("r9", "", 4.5),
    ],
    raw_customers=[
        (None, "u1"),
        ("", "", 3, "", ""),
        CLEAN_TABLES["raw_customers"][0],
        ("c1", "u2", 2, "d'alu-MIR 2A", "ab"),
        ("c3", "u0", None, "  são  ÉLIO ", None),
        ("c5", None, 4),
        ("c6", "u6", 5, None, "éa"),
        ("c6", None),
        ("c7", "u6", 6),
    ],
    raw_products=[
        (None, "cat_a"),
        ("", ""),
        ("p1", "CAT_A"),
        ("p2", "cat_b"),
        ("p5", "unpriced"),
        ("p7", "cat_c", NAN),
    ],
    raw_sellers=[
        (None,),
        ("", 3, "", ""),
        ("s1", 2, None, "bb"),
        ("s4", 1, "o'NEIL", "Aa"),
        ("s5",),
        ("s6", 1),
        ("\U0001f600", 1),
        ("\uffee", 1),
    ],
    category_translation=[("cat_c", "alpha")],
    geolocation_points=[
        (-9, 1, 10.0, 20.0),
        (-8, 2, -23.5, -46.6),
        (-7, 3, 90.0, -180.0),
        (-6, 4, None, 1.0),
        (-5, 4, 1.0, 1.0),
        (-4, 5, 91.0, NAN),
        (-3, 6, -9.0, -159.0),
        (-2, None, 1.0, 1.0),
    ],
    order_updates=[
        (-1, "2018-04-01", None, "c1", "created"),
        (
            -2,
            "2018-04-02",
            "o2",
            "c3",
            "delivered",
            "2017-06-01",
            None,
            None,
            "2017-06-09",
            "2017-06-08",
        ),
        (
            -2,
            "2018-04-02",
            "o2",
            "c3",
            "delivered",
            "2017-06-01",
            None,
            None,
            "2017-06-09",
            "2017-06-08",
        ),
        (-3, "2018-04-02", "o2", "c1", "canceled"),
        (-4, "2018-04-01", "o2", "c1", "delivered"),
        (-9, "2018-04-04", "future", None, None),
        (-8, "2018-04-03", "future", "c6", "shipped"),
        (-7, "2018-04-02", "future", "c6", None),
        (-6, "2018-04-01", "future", "c6", None),
        (-5, "2017-10-15 00:30", "only_in_updates", "c4", "created", "2014-02-03"),
    ],
    export_records=[
        (index - 1_000, *record)
        for index, record in enumerate(
            (name, text) for name, texts in _EDGE_CASE_RECORDS.items() for text in texts
        )
    ],
)
