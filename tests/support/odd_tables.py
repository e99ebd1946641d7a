"""Generate a small, seeded set of tables covering edge cases and invalid data.

All names, codes and figures are synthetic, and the file corruption is deliberate.
"""

import datetime
import random

from medtally import layouts
from tests.support.building import SheetWithExtent, Formula, sheet_rows, build_workbook

COUNTIES = [
    (1, "Alder"),
    (2, "Birch "),
    (3, "Cedar"),
    (4, "CEDAR"),
    (5, None),
    (6, "O'Dell"),
    (7, "Élan"),
    (8, ""),
]
SUBCOUNTIES = [
    (11, 1),
    (10, 1),
    (20, 2),
    (30, 3),
    (40, 4),
    (50, None),
    (60, 99),
    (80, 8),
]
REGIMENS = [
    (1, "AA1"),
    (2, "bb2 "),
    (3, "CC3"),
    (4, "cc3"),
    (5, None),
    (6, ""),
    (7, "7"),
]
GENERICS = [
    (1, "Alfa", "ALF"),
    (2, "Brava", ""),
    (3, "Carla", None),
    (4, None, None),
    (5, "D'Elta", ""),
]
FORMULATIONS = [(1, "Tabs"), (2, None), (3, "")]
DRUGS = [
    (1, "5mg", "60", 1, 1),
    (2, "5mg", "30 ", 1, 1),
    (3, "1g", "240ml", 2, 1),
    (4, "2g", "60", 3, 1),
    (5, "9mg", "10", 1, 1),
    (6, "9MG", "10", 1, 1),
    (7, None, "1", 4, 2),
    (8, "1g", None, 2, 3),
    (9, "1g", "60", 5, 1),
    (10, "1g", "60", 99, 1),
    (11, "1g", "60", 1, None),
]
FACILITIES = [
    (1, "first post", "F1", 10),
    (2, "Second Post", "f2 ", 20),
    (3, "second post ", "300", 20),
    (4, "twin", "F4", 30),
    (5, "other twin", "f4", None),
    (6, "TWIN", "F6", 30),
    (7, None, None, 50),
    (8, "", "", 60),
    (9, "lost", " ", 77),
    (12, "third twin", "F4  ", 11),
    (-3, "below zero", "É1", 11),
    (2**63 - 1, "last of all", "F6", 40),
]

CODES = ["F1", "f1", " F2", "' F1", 300, ("number", "300.00"), "é1"] * 3 + [
    "N1",
    "n1",
    "N2",
    "N3",
    "N4",
] * 2
CODES += ["F4", "F1 ", "", None, "None", "X" * 21, "Total", Formula("A1", "F1"), True]
NAMES = ["New Post", " St Ann's ", "new  post", "Clínica"] * 3 + [
    "n" * 151,
    "'",
    None,
    7,
]
COUNTY_NAMES = [
    "alder",
    "BIRCH",
    "Cedar",
    "cedar",
    "élan",
    "O'Dell",
    "nowhere",
    "",
    None,
    "c" * 31,
]
REGIMEN_HEADERS = ["AA1", "aa1", "BB2", 7.0] * 3 + [
    "CC3",
    " ",
    "None",
    "none",
    None,
    "ZZ9",
    "SEVEN77",
]
DRUG_HEADERS = [
    ("Alfa (ALF) 5mg Tabs", 60),
    ("ALFA  (alf) 5mg Tabs\n", 30.0),
    ("Brava 1g Tabs", "240ML"),
    ("Carla) 2g Tabs", "60"),
] * 4 + [
    ("Alfa (ALF) 9mg Tabs", 10),
    ("Alfa   (ALF) 5mg Tabs", 60),
    ("Alfa (ALF) 5g Tab", 60),
    ("Br😀va 1g Tabs", "240ml"),
    ("D'Elta 1g Tabs", 60),
    (")", 1),
    ("x", 1),
    ("Brava 1g Tabs", None),
    ("None", 60),
    ("", 60),
    (None, 60),
    ("d" * 256, 60),
    ("Brava 1g Tabs", "p" * 21),
]
MONTH_HEADERS = [
    "JAN",
    "feb",
    " Mar",
    "Dec",
    "Nov",
    "NONE",
    " ",
    "a b",
    "April",
    ("date", "2023-01-01 00:00:00"),
]
ROW_IDS = [1, 2, 3] * 5 + [
    0,
    0.0,
    "0",
    " ",
    "",
    None,
    True,
    False,
    Formula("A1+1", 0),
    Formula("A1+1"),
]
MEASURES = [0, 1, 2, 5, 40, 7.0] * 8 + [
    2.5,
    -12.5,
    "1e3",
    " 7\t",
    "+.5",
    "5.",
    2147483647,
    -2147483648,
]
MEASURES += [
    None,
    None,
    "",
    "n/a",
    "1,000",
    "NaN",
    "٣",
    2147483647.5,
    ("number", "1E+30"),
    ("error", "#REF!"),
]
MEASURES += [Formula("1+1", 2), Formula("1+1"), Formula('""', ""), "two\r\nlines"]
PERIODS = [
    "Jan_2023",
    "JAN_2023_v2",
    "feb_2023",
    "Mar_2023-final",
    "Dec_2022",
    "Nov_2022",
] * 2
PERIODS += [
    "January_2023",
    "Jan_23",
    "_2023",
    "Q1_2022.5",
    "Jan_2023 (1)",
    "east-Jan_2023",
    "Jan",
]
STORED_PERIODS = [
    (year, month)
    for year in (2021, 2022)
    for month in ("Jan", "JUL", "Aug", "sep", "Oct", "Nov")
]
STORED_PERIODS += [
    (2021, "Dec"),
    (2022, "DEC"),
    (2022, "Dec"),
    (2023, "jan"),
    (2023, ""),
    (2022, "Jan "),
    (23, "Jan"),
]
STORED_PERIODS += [(2022, "07"), (2202, "Dec"), (-(2**31), "Jan")]
STORED_TOTALS = [0, 0, 3, 4, 5, 5, 6, 8, -2, 900, 2**31 - 1, -(2**31)]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    facility_ids = [1, 1, 2, 3, 4, 5, 6, 7, 9, 12, 2**63 - 1, 404, None]
    drug_ids = [1, 1, 1, 2, 3, 404, None]
    ledgers = ["consumption", "stock"] * 8 + ["Stock"]
    return {
        "county": COUNTIES,
        "subcounty": SUBCOUNTIES,
        "regimen": REGIMENS,
        "drug_generic": GENERICS,
        "drug_formulation": FORMULATIONS,
        "drug": DRUGS,
        "facility": FACILITIES,
        "patient_totals": [
            (
                choice(facility_ids),
                choice([1, 2, 5, 404, None]),
                *choice(STORED_PERIODS),
                choice(STORED_TOTALS),
            )
            for _ in range(500)
        ],
        "drug_totals": [
            (
                choice(facility_ids),
                choice(drug_ids),
                choice(ledgers),
                *choice(STORED_PERIODS),
                choice(STORED_TOTALS),
            )
            for _ in range(2000)
        ],
        "national_stock": [
            (
                choice(drug_ids),
                *choice(STORED_PERIODS),
                *rng.choices(STORED_TOTALS, k=4),
            )
            for _ in range(80)
        ],
        "sheet_rows": [
            _corrupt_row(row, rng) for row in sheet_rows(_generate_reports(rng, 40))
        ],
        "inbox_files": _generate_inbox_rows(rng),
    }


def _generate_inbox_rows(rng: random.Random) -> list[tuple]:
    files = {
        name: build_workbook(sheets)
        for name, sheets in _generate_reports(rng, 16).items()
    }
    valid_workbook = next(iter(files.values()))
    files |= {
        "Copy of a-Jan_2023.xlsx": valid_workbook,
        "_hidden-Feb_2023.xlsx": list(files.values())[1],
        "at 9:30 100%-Mar_2023.xlsx": list(files.values())[2],
        "cut-Jan_2023.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "empty-Jan_2023.xlsx": b"",
        "notes.txt": b"not a workbook",
        "bare-Jan_2023.xlsx": build_workbook(
            {"Notes": {1: ["nothing"]}, layouts.PATIENTS.sheet: {}}
        ),
    }
    timestamps = [
        datetime.datetime(2023, month, day, 8) for month in (6, 7) for day in (3, 4, 20)
    ]
    return [(name, rng.choice(timestamps), content) for name, content in files.items()]


def _generate_reports(rng: random.Random, count: int) -> dict[str, dict]:
    reports = {}
    for _ in range(count):
        file_name = f"{rng.choice(['a', 'A', 'b', 'é z', '😀', 'ｚ'])}-{rng.choice(PERIODS)}.xlsx"
        sampled_layouts = rng.sample(
            [*layouts.STANDARD_LAYOUTS, layouts.OLD_CONSUMPTION_FORM], 5
        )
        name_transforms = [str] * 12 + [str.upper, lambda text: text + " "]
        reports[file_name] = {
            rng.choice(name_transforms)(layout.sheet): _generate_sheet(layout, rng)
            for layout in sampled_layouts
        }
    return reports


def _generate_sheet(layout: layouts.Layout, rng: random.Random):
    choice, grid = rng.choice, {}

    def generate_labels() -> dict:
        drug_name, pack_size = choice(DRUG_HEADERS)
        return {
            "mflcode": choice(CODES),
            "facility_name": choice(NAMES),
            "county_name": choice(COUNTY_NAMES),
            "regimen_code": choice(REGIMEN_HEADERS),
            "drug_name": drug_name,
            "pack_size": pack_size,
            "period_month": choice(MONTH_HEADERS + [None] * 10),
        }

    width = rng.randint(1, 6) + 2 * len(layout.measures) if layout.measures else 0
    columns = range(layout.first_col, layout.first_col + width)
    for col_no in columns:
        header = generate_labels()
        grid |= {
            (row_no, col_no): header[name] for name, row_no in layout.headers.items()
        }
    for row_no in rng.sample(
        range(layout.first_row, layout.first_row + 9), rng.randint(1, 8)
    ):
        row_labels = generate_labels()
        grid |= {
            (row_no, col_no): row_labels[name] for name, col_no in layout.fields.items()
        }
        grid |= {(row_no, col_no): choice(MEASURES) for col_no in columns}
        if layout.row_id_col:
            grid[row_no, layout.row_id_col] = choice(ROW_IDS)

    rows: dict[int, list] = {}
    for (row_no, col_no), value in sorted(grid.items()):
        if value is not None:
            row = rows.setdefault(row_no, [])
            row += [None] * (col_no - 1 - len(row)) + [value]
    last_row = max(row_no for row_no, _ in grid)
    last_col = max(col_no for _, col_no in grid)
    extents = [
        None,
        None,
        (last_row, last_col),
        (last_row + 1, last_col + 1),
        (1_048_576, 16_384),
    ]
    extent = choice([*extents, (last_row - 1, last_col - 2)])
    return SheetWithExtent(rows, *extent) if extent else rows


def _corrupt_row(row: tuple, rng: random.Random) -> tuple:
    """Randomly inject anomalies that the table schema allows but workbook parsing never produces."""
    *row_key, declared_rows, declared_cols, cells = row
    if rng.random() < 0.1:
        declared_rows, declared_cols = rng.choice([(None, None), (3, None), (None, 5)])
    if rng.random() < 0.1:
        malformed_cell = rng.choice(
            [
                (None, "0"),
                ("text", None),
                ("bool", "FALSE"),
                ("text", "\x0b4\x0c"),
                ("number", "x"),
            ]
        )
        cells[rng.randrange(len(cells))] = malformed_cell
    return *row_key, declared_rows, declared_cols, [] if rng.random() < 0.02 else cells
