"""Synthetic test datasets. Malformed uploads are intentional."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopperlens.analyses.demographics import INCOME_BANDS, SIZE_BANDS
from shopperlens.sources.schemas import TABLE_SCHEMAS

ARROW_SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()
} | {
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
    "lineitem": pa.schema({"l_orderkey": pa.int64(), "l_extendedprice": pa.float64()}),
}

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NA",
        "null",
        "007",
        "#note",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"open',
        "back\\",
    ),
    *(
        '\\"',
        "two\nlines",
        "cr\rlf\r\nend",
        "\n",
        "\t",
        "三世代",
        "e\u0301",
        "\U0001f6d2",
        "\uff5e",
        "x" * 5000,
    ),
]
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def line(
    household,
    basket,
    day,
    sales,
    product=None,
    store=None,
    coupon=None,
    load_day=None,
    quantity=1,
) -> tuple:
    """Build a `basket_lines` row, using defaults for unspecified fields."""
    amounts = (_to_decimal(sales), None, _to_decimal(coupon), None)
    return (
        household,
        basket,
        day,
        product,
        quantity,
        store,
        *amounts,
        day if load_day is None else load_day,
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case tables that guarantee only their key and nullability constraints."""
    rng = random.Random(seed)
    choice = rng.choice
    buyer_keys = [-(2**62), -1, 0, 2**62, 2**62 + 1, *range(10, 62)]
    household_keys = [*buyer_keys, 900, 901]
    windows = [
        (100, 150),
        (151, 200),
        (120, 130),
        (120, 130),
        (400, 300),
        (620, 620),
        (600, 800),
        (-50, 5),
    ]
    windows += [(700, INT_MAX), (INT_MIN, -10), (540, 590), (2000, 2001)]
    campaign_ids = [*range(len(windows) - 1), 77]
    categories = [
        None,
        "",
        "Tea",
        "tea",
        "Tea ",
        "Thé",
        "The\u0301",
        "\uff5e",
        "\U0001f6d2",
        "Milk",
        "Milk",
    ]
    basket_lines = _generate_edge_case_lines(rng, buyer_keys)
    rule_bounds = [None, None, -1, 1, 2, 3, 4, 5, 9]
    prices = [
        None,
        0.0,
        -3.0,
        1.005,
        2.675,
        0.004,
        0.005,
        10.0,
        1e16,
        9e15,
        float("nan"),
        float("inf"),
    ]
    timestamps = [
        None,
        *(
            datetime(1969, 12, 20) + timedelta(hours=7 * step, seconds=-1)
            for step in range(90)
        ),
    ]
    return {
        "basket_lines": basket_lines,
        "demographics": [
            (
                key,
                choice([*INCOME_BANDS[:5], "", None, "50-74k", " 25-34K"]),
                choice([*SIZE_BANDS[1:], None, "6"]),
            )
            + tuple(choice(EDGE_CASE_STRINGS) for _ in range(4))
            for key in rng.sample(household_keys, 40)
        ],
        "campaigns": [
            (campaign_id, choice(EDGE_CASE_STRINGS), *window)
            for campaign_id, window in enumerate(windows)
        ],
        "campaign_targets": [
            (
                choice(household_keys[::2]),
                choice(campaign_ids),
                choice([None, "", "A", "a", "A ", "b\nc"]),
            )
            for _ in range(250)
        ],
        "coupon_redemptions": [
            (
                choice([row[0]] * 9 + [900]),
                choice([None, 1, 2, 3]),
                choice([None, *campaign_ids]),
                day,
            )
            for row in rng.choices(basket_lines, k=200)
            for day in [choice([None, *range(row[2] - 1, row[2] + 5), row[2]])]
            * choice([1, 1, 2])
        ],
        "products": [
            (
                key,
                choice([None, "", "Dry", "DRY"]),
                choice(categories),
                choice(EDGE_CASE_STRINGS),
            )
            for key in range(25)
        ],
        "till_files": [
            (file_id, "upload.csv", 1, body)
            for file_id, body in enumerate(_generate_edge_case_uploads(rng))
        ],
        "segment_rules": [
            (
                rule_id,
                choice(["a", "A", "b"]),
                choice([-1, 1, 1, 2]),
                choice(["X", "Others", "it's"]),
            )
            + tuple(
                choice(rule_bounds) if rng.random() < 0.4 else None for _ in range(6)
            )
            for rule_id in range(12)
        ]
        + [(50, "never", 1, "Y", 4, 2, None, None, None, None)],
        "orders": [
            (key, choice([None, *range(23)]), choice(timestamps)) for key in range(120)
        ],
        "lineitem": [(rng.randrange(10, 130), choice(prices)) for _ in range(300)],
        "campaign_costs": [
            (campaign_id, _to_decimal(choice([None, "0", "0.35", "1.20"])))
            for campaign_id in [*campaign_ids[2:], 88]
        ],
        "mailing_trials": [
            (
                choice(household_keys),
                choice([1, 2]),
                choice([True, False]),
                _to_decimal(choice([None, "0", "0", "-4.00", "17.35", "900"])),
            )
            for _ in range(170)
        ],
    }


def _to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def _generate_edge_case_lines(rng: random.Random, buyer_keys: list[int]) -> list[tuple]:
    choice = rng.choice
    boundary_days = [
        -40,
        -27,
        -26,
        0,
        1,
        28,
        29,
        74,
        75,
        99,
        100,
        150,
        151,
        160,
        161,
        529,
        620,
        621,
        711,
        712,
        760,
    ]
    sales = [None, "0", "0", "-2.50", "2.50", "2.50", "1.00", "0.01", "7.99", "120.00"]
    discounts = [None, "0", "0", "-0.50", "-1.25", "0.10"]
    lines = [
        line(70, 9001, 5, 0),
        line(71, 9002, 650, None),
        line(72, 9003, 705, "-1"),
        line(73, 9004, 9, "2.50"),
    ]
    lines += [line(74, 9005, 9, "2.50"), line(75, 9006, 300, "99999999999.99", store=9)]
    lines += [line(76, basket, 200, None) for basket in range(9010, 9014)]
    for basket in range(420):
        household = buyer_keys[5] if rng.random() < 0.3 else choice(buyer_keys)
        day = choice(boundary_days) if rng.random() < 0.4 else rng.randint(1, 711)
        store = choice([None, 1, 1, 1, 2, 3])
        for _ in range(40 if basket == 0 else choice([1, 1, 2, 3, 6])):
            fields = (
                choice(buyer_keys) if rng.random() < 0.05 else household,
                basket,
                day + (rng.random() < 0.05),
                choice([None, *range(28), 1, 1, 2, 2]),
                choice([None, -1, 0, 1, 1, 2]),
                store,
                *(
                    _to_decimal(choice(values))
                    for values in (sales, discounts, discounts, discounts)
                ),
            )
            lines += [
                (*fields, day + choice([0, 0, 0, 7, 13, 14, 400]))
                for _ in range(choice([1, 1, 1, 1, 2, 4]))
            ]
    rng.shuffle(lines)
    return lines


def _generate_edge_case_uploads(rng: random.Random) -> list[str | None]:
    choice = rng.choice
    columns = [
        "household_key",
        "BASKET_ID",
        '"Day"',
        " sales_value ",
        "RETAIL_DISC",
        "coupon_disc",
        "note",
        "DAY",
    ]
    valid_values = ["1", "-7", "007", " 12 ", '"3"', '" 4 "']
    edge_cases = [
        "",
        "NA",
        "N/A",
        "NaN",
        "NULL",
        "null",
        "Null",
        '""',
        "1.5",
        "-0.25",
        "1.",
        ".5",
        "1.234",
        "+1",
        "1e3",
    ]
    edge_cases += [
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9999999999999999.99",
        "1" + "0" * 16,
    ]
    edge_cases += [
        "٣",
        "1\t",
        "1\r",
        "1\u2028",
        '"a,b"',
        '"say ""hi"", then"',
        '"open',
        "1,2",
        "-",
        "0" * 60 + "5",
    ]
    bodies = [
        None,
        "",
        "\n",
        "household_key,basket_id,day",
        "\n1\n1,2",
        '"household_key,basket_id,day\n1,2,3',
    ]
    bodies += [
        "household_key,basket_id,day\r\n1,2,3\r",
        "household_key,basket_id,day\n\n \n1,2,3\n1,2,3\n",
    ]
    for _ in range(30):
        header = rng.sample(columns, choice([6, 7, 8, 8]))
        rows = [
            [
                choice(edge_cases if rng.random() < 0.15 else valid_values)
                for _ in header
            ]
            for _ in range(40)
        ]
        bodies.append(
            "".join(
                ",".join(row) + choice(["\n", "\r\n", "\n\n"])
                for row in [header, *rows, header]
            )
        )
    return bodies
