"""Small source tables full of awkward rows. All their content is made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from residuum.plans.tables import (
    CSV_LINES,
    LOOKUPS,
    PROPERTIES,
    PARCEL_REGISTRY,
    SALES,
    SCHEMAS,
)

HOT_PARCEL = 2**53 + 1
HEADER = "parcelid,logerror,transactiondate"

EDGE_CASE_TEXTS = [
    "R1",
    "r1",
    " R1 ",
    "",
    " ",
    "None",
    "NA",
    "null",
    "0410",
    "041E2",
    "a,b",
    'say "hi"',
    '""',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "mac\rlines",
    "\ttab",
    "#note",
    "café",
    "cafe\u0301",
    "\U0001f3e0",
    "～",
    "long " * 3000,
]

# Deliberately unusual or broken CSV lines.
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    ",,",
    '"","",""',
    '"7","0.5","2017-03-01"',
    ' 7 , -1.5E-2 , "2017-03-02" ',
    '" 7",0.5,2017-03-01',
    '"7,0.5,2017-03-01',
    "007,+.5,0001-01-01",
    "7,5.,1582-10-10",
    "7,NaN,2016-02-29",
    "NaN,0.5,2017-03-01",
    "7,nan,2017-03-01",
    "7,inf,2017-03-01",
    "7,1e999,2017-03-01",
    "7,1f,2017-03-01",
    "7,.,2017-03-01",
    "7,−0.5,2017-03-01",
    "+7,0.5,2017-03-01",
    "٧,0.5,2017-03-01",
    "9223372036854775807,0.5,9999-12-31",
    "9223372036854775808,0.5,2017-03-01",
    "7,0.5,2017-02-29",
    "7,0.5,0000-01-01",
    "7,0.5,2017-3-1",
    "7,0.5,2017-03",
    "7,0.5",
    "7,0.5,2017-03-01,",
    '7,"0,5",2017-03-01',
]

_ARROW_TYPES = {
    "bigint": "int64",
    "double": "float64",
    "string": "string",
    "date": "date32",
}


def arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in fields])


def append_table_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Add one file to a table."""
    target = folder / f"{table}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(target.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), target / name)


def write_tables(folder: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write every source table, empty unless given, and return the folder."""
    for table in SCHEMAS:
        parts = 1 if table in LOOKUPS else files
        for part in range(parts):
            append_table_file(folder, table, tables.get(table, [])[part::parts])
    return str(folder)


def _make_home(rng: random.Random, number: int) -> dict:
    town = rng.randrange(6)
    bathrooms = rng.choice([0.5, 1, 1.5, 2, 2, 2.5, 3, 4])
    area = rng.choice(
        [350, 1000, 2000, 40_000, *(rng.randint(400, 5000) for _ in range(30))]
    )
    building = rng.randint(20, 900) * 1000
    land = rng.randint(10_000, 2_000_000)
    return {
        "id": number,
        "parcelid": 5_000_000_000 + number,
        **{f"{table}id": rng.choice([1, 99, *[None] * 12]) for table in LOOKUPS},
        "heatingorsystemtypeid": rng.choice([1, 2, 3, 4, 99, None]),
        "propertylandusetypeid": rng.choice([261, 261, 261, 262, 266, 266, 279, 246]),
        "bathroomcnt": bathrooms,
        "calculatedbathnbr": bathrooms,
        "fullbathcnt": int(bathrooms),
        "bedroomcnt": rng.choice([0, 25, *[1, 2, 3, 3, 4, 5, 6] * 5]),
        "roomcnt": rng.choice([0, 5, 7]),
        "buildingqualitytypeid": rng.choice([4, 7, 8, 11, None]),
        "calculatedfinishedsquarefeet": area,
        "finishedsquarefeet12": area,
        "lotsizesquarefeet": rng.choice(
            [None, 5000, rng.randint(2000, 90_000), 6000.5]
        ),
        "unitcnt": rng.choice([*[1] * 12, *[None] * 4, 2]),
        "yearbuilt": rng.randint(1900, 2015),
        "assessmentyear": 2016,
        "latitude": 33_500_000 + 200_000 * town + rng.randint(0, 90_000),
        "longitude": -119_000_000 + 300_000 * (town * 2 % 5) + rng.randint(0, 90_000),
        "fips": [6037, 6037, 6037, 6059, 6111, 6001][town],
        "regionidcounty": 4400 + town // 3,
        "regionidcity": 1000 + town if number > 8 else 2000 + number // 2,
        "regionidzip": 90_000 + 10 * town + rng.randrange(4),
        "regionidneighborhood": rng.randrange(50) if town == 0 else None,
        "rawcensustractandblock": 60_370_000.001 + rng.randrange(9000),
        "censustractandblock": 60_370_000_001_000 + 1_000_000 * rng.randrange(9000),
        "structuretaxvaluedollarcnt": building,
        "landtaxvaluedollarcnt": land,
        "taxvaluedollarcnt": (building + land) * rng.choice([*[1] * 40, 50]),
        "taxamount": round((building + land) * 0.0121, 2),
        "propertycountylandusecode": rng.choice(EDGE_CASE_TEXTS[:10]),
        "propertyzoningdesc": rng.choice(EDGE_CASE_TEXTS),
    }


def _inject_missing_values(
    rng: random.Random, table: str, row: dict, rate: float
) -> dict:
    """The row with a few values turned into null or NaN."""
    doubles = [
        field.name for field in arrow_schema(table) if field.type == pa.float64()
    ]
    gaps = [name for name in row if name != "id" and rng.random() < rate]
    return row | {
        n: rng.choice([None, float("nan")]) if n in doubles else None for n in gaps
    }


def _make_sale(rng: random.Random, parcel: int | None) -> dict:
    error = rng.choice([0.0, round(rng.gauss(0, 0.05), 2), *[rng.gauss(0.01, 0.2)] * 4])
    day = date(2016, 11, 1) + timedelta(rng.randrange(480))
    return {"parcelid": parcel, "logerror": error, "transactiondate": day}


def make_edge_case_tables(homes: int = 600, seed: int = 5) -> dict[str, list[dict]]:
    """Tables with gaps, repeats, ties, orphans and one parcel that holds a third of all sales."""
    rng = random.Random(seed)
    roll = [
        _inject_missing_values(rng, PROPERTIES, _make_home(rng, number), 0.006)
        for number in range(homes)
    ]
    roll[20]["parcelid"] = roll[21]["parcelid"] = HOT_PARCEL
    roll += [
        home | {"id": -1 - n, "taxamount": 1.0} for n, home in enumerate(roll[30:40])
    ]
    roll += [{"id": 10**12, "parcelid": roll[50]["parcelid"]}, {"id": 10**12 + 1}]

    parcels = [home.get("parcelid") for home in roll[: homes * 9 // 10]] + [7, 8, None]
    sales = [
        _make_sale(rng, parcel)
        for parcel in parcels + rng.choices(parcels[10:], k=homes // 2)
    ]
    sales += sales[100:130] + [sale | {"logerror": -0.25} for sale in sales[120:150]]
    sales += [sale | {"logerror": None} for sale in sales[140:160]]
    sales += [_make_sale(rng, HOT_PARCEL) for _ in range(len(sales) // 4)] * 2
    sales = [_inject_missing_values(rng, SALES, sale, 0.02) for sale in sales]
    rng.shuffle(sales)

    def line(sale: dict) -> str:
        return ",".join("" if value is None else str(value) for value in sale.values())

    files = {
        "awkward.csv": [HEADER, *EDGE_CASE_LINES],
        "clean.csv": [
            HEADER,
            *(line(_make_sale(rng, home["parcelid"])) for home in roll[:homes:3]),
        ],
        "resent.csv": [HEADER, *map(line, sales[:50] * 2)],
        "whole numbers.csv": [HEADER, "-1,+2,", "3,NaN,"],
        "only a header.csv": [HEADER],
    }
    numbered = [
        (name, *entry) for name, texts in files.items() for entry in enumerate(texts, 1)
    ]
    described = list(zip([1, 2, 3, 4, 246, 261, 266, 279], EDGE_CASE_TEXTS[5:]))
    return {
        PROPERTIES: roll,
        SALES: sales,
        PARCEL_REGISTRY: [
            {"parcelid": parcel} for parcel in sorted(set(parcels[15:]) - {None})
        ],
        CSV_LINES: [
            {"line_id": line_id, "file_name": name, "line_no": no, "line_text": text}
            for line_id, (name, no, text) in enumerate(numbered)
        ],
        **{
            table: [{f"{table}id": code, name: text} for code, text in described]
            for table, name in LOOKUPS.items()
        },
    }
