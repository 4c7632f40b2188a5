"""Small test feeds that cover many edge cases.

All people, addresses and malformed files are synthetic.
"""

from datetime import date
from decimal import Decimal
from random import Random

from spokehouse.sources import datasets
from spokehouse.sources.datasets import Dataset

INT_MAX = 2**31 - 1
MAX_PRICE = Decimal("99999999999999.9999")

VALID_DATES = [
    *(
        "1/1/2022",
        "3/7/2023",
        "03/07/2023",
        "3/07/2023",
        "12/31/2023",
        "1/1/2024",
        "1/28/2024",
    ),
    *("2/29/2024", "6/30/2024", "7/1/2024", "1/1/0001", "10/10/1582", "12/31/9999"),
]
INVALID_DATES = [
    *(
        None,
        "",
        "n/a",
        "2/29/2023",
        "2/30/2023",
        "13/1/2023",
        "0/1/2023",
        "1/1/0000",
        "6/7/23",
    ),
    *(
        "2023-04-05",
        " 1/1/2023",
        "1/1/2023 ",
        "1/1/2023\n",
        "1/1/20233",
        "+1/1/2023",
        "١/١/٢٠٢٣",
    ),
]
LOAD_DATES = [
    date.fromisoformat(day)
    for day in ("2022-01-05", "2023-03-07", "2024-01-01", "2024-07-01", "2025-01-01")
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "\\N",
        "#note",
        " padded ",
        'say "hi"',
        '"',
        '""',
        ",",
        '","',
    ),
    *(
        "\\",
        "\\\\",
        "end\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        "\ttab",
        "\ufeffmark",
        "🚲",
    ),
]

_random = Random(7)


def header(dataset: Dataset) -> str:
    return ",".join(field.header for field in dataset.fields)


def _generate_random_rows(num_rows: int, **choices: list) -> list[dict]:
    """Generate rows by sampling each column from its choices, using a fixed seed."""
    return [
        {column: _random.choice(values) for column, values in choices.items()}
        for _ in range(num_rows)
    ]


def _add_sequential_keys(
    key_column: str, rows: list[dict], start: int = 1
) -> list[dict]:
    return [{**row, key_column: key} for key, row in enumerate(rows, start)]


_DATES = VALID_DATES * 4 + INVALID_DATES
_PRODUCT_KEYS = [1] * 12 + [*range(2, 20), 397, 999, None]
_TERRITORY_KEYS = [1, 1, 2, 3, 4, 99, None]
_PRODUCT = {
    "product_subcategory_key": [1, 1, 2, 3, 4, 5, 6, 7, 88, None],
    "product_name": [
        *(
            "Road-1 Red",
            "Road-1 Blue",
            "ROAD-1 Red",
            "Solo",
            " Lead",
            "No\u00a0Break x",
            "",
            None,
        ),
        *("🚲 big", "\uffff last", "Tab\tname", "Zed 1", "zed 1", "Élan 2"),
    ],
    "product_cost": [None, Decimal(0), Decimal("1.0050"), Decimal("700.1234")],
    "product_price": [
        None,
        Decimal(0),
        Decimal("2.4970"),
        Decimal("19.9900"),
        MAX_PRICE,
    ],
}
_CUSTOMER = {
    "name_prefix": [None, "", "Mx."],
    "first_name": [None, "", "Ana", "ana", "Ana Bo"],
    "last_name": [None, "", "Bo Cy", "Cy"],
    "birth_date": ["3/7/1990", "03/07/1990", "1/1/1900", "2/30/1990", None],
    "gender": ["F", "f", "", None],
    "email_address": [
        *(None, "", "none", "a@x.test", " A@X.TEST "),
        *("É@x.test", "é@x.test", "\ta@x.test"),
    ],
    "annual_income": [
        "$70,000",
        "$24,999",
        "25 000",
        "$45k",
        "-5",
        "1234567890",
        "0",
        "",
        None,
    ],
    "total_children": [0, 3, None],
}

_SALES = _generate_random_rows(
    400,
    order_date=_DATES,
    stock_date=_DATES,
    order_number=[
        None,
        "",
        "so1",
        "🚲",
        "\uffff",
        *(f"SO{number}" for number in range(25)),
    ],
    product_key=_PRODUCT_KEYS,
    customer_key=[1] * 8 + [*range(2, 16), -5, 2**63 - 1, None],
    territory_key=_TERRITORY_KEYS,
    order_line_item=[1, 2, 3, None],
    order_quantity=[1, 1, 2, 5, 0, -3, INT_MAX, None],
    feed_folder=["Sales 2023", "Sales 2024", "sales 2024", ""],
    load_date=LOAD_DATES,
)
_RETURNS = _generate_random_rows(
    60,
    return_date=_DATES,
    territory_key=_TERRITORY_KEYS,
    product_key=[*_PRODUCT_KEYS, 22],
    return_quantity=[1, 1, 2, 0, -1, -INT_MAX - 1, None],
    load_date=LOAD_DATES,
)

_SALES_HEADER = header(datasets.SALES)
_SALE = "1/2/2023,1/1/2023,SO1,1,1,1,1,2"
SOURCES = {
    "sales/plain.csv": f"{_SALES_HEADER}\n{_SALE}\n{_SALE}\n,,,,,,,\nn/a,2/30/2023, x\r,9,9,9,1,-1",
    "sales/marked & spaced %20.csv": f"\ufeff\r\n\n{_SALES_HEADER.upper()}\r\n\r\n{_SALE}\r\n\r\n",
    "sales/damaged.csv": "\n".join(
        [
            _SALES_HEADER,
            _SALES_HEADER,
            '"1/2/2024","","S,\\"O\\\\","1","2","1","001","-0"',
            "1/2/2024,1/1/2024,back\\\\slash\\,9223372036854775807,1,1,2147483647,-2147483648",
            "1/2/2024,1/1/2024,SO2,9223372036854775808,x,1,1,1",
            *(
                f",,SO3,1,1,1,1,{text}"
                for text in ("2147483648", "+1", " 1", "1.0", "-", "١")
            ),
            "short,line",
            f"{_SALE},",
            " ",
        ]
    ),
    "sales/swapped.csv": _SALES_HEADER.replace(
        "ProductKey,CustomerKey", "CustomerKey,ProductKey"
    )
    + f"\n1/2/2023,1/1/2023,SO1,7,1,1,1,2\n{_SALE},\n{_SALE}x\n",
    "sales/wider.csv": f"Channel,{_SALES_HEADER},channel\nweb,{_SALE},\n{_SALE}\n",
    "sales/doubled.csv": f"{_SALES_HEADER},OrderDate\n{_SALE},1/1/2023\n",
    "sales/bare.csv": "OrderDate, StockDate,Émoji,,Extra,extra\n",
    "returns.csv": f"{header(datasets.RETURNS)}\n1/3/2023,1,1,1\n,,,\n1/3/2023,1,1,one\n",
    "empty.csv": "",
    "blank.csv": "\ufeff\n\r\n",
    "products.csv": "\r\n".join(
        [
            header(datasets.PRODUCTS),
            '1,1,A,"Rim 20\\" ",M,"a\\b, \\\\ 🚲 ",NA,0,0,1.5,99999999999999.9999',
            f'1,1,A,Again,M,"{"long, " * 20_000}",,"",,0,000000000000000007.25',
            *(
                f"2,1,A,N,M,D,C,S,U,1,{text}"
                for text in ("1.23456", "1.", ".5", "1e3", "1" * 15)
            ),
        ]
    ),
    "subcategories.csv": f"{header(datasets.SUBCATEGORIES)}\n1,Wheels,1\n1,Rims,1\n2,Lost,9\n",
    "categories.csv": '"ProductCategoryKey","CategoryName"\n"1","Parts"\n',
    "customers.csv": f"{header(datasets.CUSTOMERS)}\n"
    '1,,Ana," Bo",3/7/1990,S,F,a@x.test,"$70,000",2,,,Y\n'
    '1,Mx.,"",Cy,1990,,,,,,,,\n,,,,,,,,,,,,\n2,,,,,,,,,two,,,\n',
    "territories.csv": f"{header(datasets.TERRITORIES)}\n1,North,Aland,East\n1,North,Aland,East\n",
    "calendar.csv": 'Date\n1/2/2023\n01/02/2023\n""\nnever\n1/2/2023,extra\n',
    "notes.csv": "N,n,Score,Seen,Never\n1,2,1.5,1/1/2024,\n3,99999999999999999999,2,2/1/2024,\n4\n",
    "unlisted.csv": "A\n1\n",
}
ENTRIES = [
    ("sales/swapped.csv", "Sales 2023", "plain_20230105.txt"),
    ("sales/plain.csv", "Sales 2023", "plain_20230105.txt"),
    ("sales/gone.csv", "Sales 2023", "plain_20230105.txt"),
    ("sales/plain.csv", "Sales ", "not zipped.gz"),
    ("sales/marked & spaced %20.csv", "Sales 2023", "marked_20230230.txt"),
    ("sales/damaged.csv", "Sales 2024", "damaged_20240101.txt"),
    ("sales/damaged.csv", "Sales 2024", "damaged_20240101.txt"),
    ("sales/swapped.csv", "Sales 2024", "swapped_00000101.txt"),
    ("sales/doubled.csv", "Sales 2024", "doubled_00010101.txt"),
    ("sales/wider.csv", "Sales 2024", "wider.txt"),
    ("sales/bare.csv", "Sales 2024", "b" * 100),
    ("sales/plain.csv", "Sales 2024", "b" * 101),
    ("sales/plain.csv", "Sales 2024", "../escape.txt"),
    ("sales/plain.csv", "Sales 2024", "line.txt\n"),
    ("sales/plain.csv", "_hidden", "plain.txt"),
    ("sales/plain.csv", None, ""),
    ("SALES/PLAIN.CSV", "Sales 2024", "shouted.txt"),
    ("sales/../returns.csv", "Returns", "climbed.txt"),
    ("sales", "Returns", "folder.txt"),
    ("returns.csv/deeper", "Returns", "inside a file.txt"),
    ("x" * 300, "Returns", "long address.txt"),
    (None, "Returns", "none.txt"),
    ("", "Returns", "none.txt"),
    ("returns.csv", "Returns", "returns_20231231.txt"),
    ("returns.csv", "Returns", "returns.txt._COPYING_"),
    ("empty.csv", "Returns", "empty_20240601.txt"),
    ("blank.csv", "Blank", "blank.txt"),
    ("products.csv", "Products", "products.txt"),
    ("subcategories.csv", "Product Subcategories", "subcategories.txt"),
    ("categories.csv", "Product Categories", "categories.txt"),
    ("customers.csv", "Customers", "customers.txt"),
    ("territories.csv", "Territories", "territories.txt"),
    ("calendar.csv", "Calendar", "calendar.txt"),
    ("notes.csv", "Salesroom Notes", "notes_20240229.txt"),
]

EDGE_CASE_FEEDS = {
    "order_lines": [*_SALES, *_SALES[:20], *[_SALES[0]] * 30, {}],
    "product_returns": [*_RETURNS, *_RETURNS[:5], {}],
    "products": _add_sequential_keys(
        "product_key",
        [
            {**row, "product_description": text, "product_style": text}
            for row, text in zip(
                _generate_random_rows(30, **_PRODUCT),
                [*EDGE_CASE_STRINGS, "long " * 50_000],
            )
        ],
    ),
    "product_subcategories": [
        *((1, "Road", 1), (2, "Sale", 1), (3, "Sale", 2), (4, None, 3), (5, "Twin", 4)),
        *((6, "Orphan", 77), (7, "Loose", None), (8, "Unsold", 5)),
    ],
    "product_categories": [
        *((1, "Bikes"), (2, "bikes"), (3, None), (4, "Bikes")),
        *((key, f"Unsold {key}") for key in range(5, 14)),
    ],
    "customer_accounts": _add_sequential_keys(
        "customer_key", [{}, *_generate_random_rows(40, **_CUSTOMER)]
    ),
    "territories": [
        *(
            (1, "North", "Aland", "East"),
            (2, "North", "Aland", "East"),
            (3, "Post", None, None),
        ),
        *((4, "South", "aland", None), (5, "Quiet", "Zland", "West")),
    ],
    "calendar_days": [
        (text,) for text in [*VALID_DATES[1:], "1/27/2024", "1/29/2024", "never", ""]
    ],
    "product_updates": _add_sequential_keys(
        "update_id",
        _generate_random_rows(
            60, product_key=[1, 1, 2, 3, 4, 999], load_date=LOAD_DATES, **_PRODUCT
        ),
    ),
    "customer_updates": _add_sequential_keys(
        "update_id",
        _generate_random_rows(
            30, customer_key=[1, 1, 2, 3, 500], load_date=LOAD_DATES, **_CUSTOMER
        ),
    ),
    "feed_manifest": [
        (7_001 * index - 9_000, *entry) for index, entry in enumerate(ENTRIES)
    ],
    "source_files": list(SOURCES.items()),
}
