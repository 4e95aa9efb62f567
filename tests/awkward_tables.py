"""Small input tables in which nearly every value is an edge case.

All values are synthetic, and many are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, Dataset

RUN_IDS = (
    "20230210_060000",
    "20230214_060000",
    "20230310_230000",
    "20230312_023000",
    "20230312_090000",
    "20230314_023000",
)

_SPACE_IDS = (
    *["GL1"] * 25,
    *(f"A{n}" for n in range(40)),
    *("a1", "A1 ", "", "Ñ1", None) * 2,
)
_LATITUDES = (
    "40.31",
    "40.3100",
    "40.310000005",
    "40.3102",
    "40.3125",
    " 40.32 ",
    "-89.9999",
)
_LONGITUDES = (
    "-107.41",
    "-107.410000004",
    "-107.4102",
    "-107.4",
    "179.99999",
    "-179.99999",
)
_INVALID_COORDINATES = (
    "0",
    "-0.0",
    "0.000000004",
    "88888",
    "123456789012",
    "N/A",
    "",
    "1d",
    None,
)
_STATES = ("VACANT", "OCCUPIED") * 4 + ("UNKNOWN", "vacant", "VACANT ", "", None)
_ADDRESSES = (
    "10 ELM ST",
    "10 elm  st ",
    "11 ELM STREET REAR",
    "205 ÑOR AV",
    "205 ñor av",
    '7 OAK LN, by the "red" gate\nsee photo',
    "#7 OAK LN\r\nback\\slash\rend",
    "駐車場 😀",
    "～",
    "x" * 5000,
    "UNKNOWN ADDRESS",
    "  ",
    "",
    None,
)
_INVALID_TIMESTAMPS = (
    "N/A",
    "",
    "00/00/0000",
    "2023-02-30",
    "2023-03-12T24:00:00",
    "\t2023-03-12",
    None,
)
_VALUES_BY_COLUMN = {
    "ticket_number": (*map(str, range(100, 160)), *["7"] * 20, "7A", "", "  ", None),
    "issue_date": (
        *(f"2023-03-{day}T00:00:00.000" for day in (10, 11, 12, 12, 13)),
        *(
            "2020-12-31T23:59:59.999",
            "2021-01-01",
            " 2022-11-06 10:00:00 ",
            "2023-01-31",
        ),
        *(
            "2023-02-01",
            "2023-02-28",
            "2074-05-01T00:00:00.000",
            "1500-03-01",
            *_INVALID_TIMESTAMPS,
        ),
    ),
    "issue_time": (
        *(
            "5",
            "130",
            "200",
            "230",
            "300",
            "930",
            "1700",
            "2359",
            "9:30",
            "12:30",
            "123045",
        ),
        *("2400", "1260", "", "    ", " 930", "N/A", "٩٣٠", None),
    ),
    "meter_id": (*_SPACE_IDS, "ZZ9", "0", None, None),
    "rp_state_plate": ("QD", "QD", "qd", "", None),
    "plate_expiry_date": (
        "202212",
        "202303",
        "209912",
        "202313",
        "000001",
        "0",
        "",
        None,
    ),
    "make": ("FORD", "ford", "FORD ", "ŠKOD", "😀", "～", *"ABCDEF", "", None),
    "location": _ADDRESSES,
    "agency": (
        "21",
        " 21 ",
        "021",
        "+21",
        "-3",
        "21.0",
        "2147483648",
        "21\n",
        "N/A",
        "",
        None,
    ),
    "violation_code": ("8.1", " 8.1 ", "8.1\t", "8.1\xa0", "9a", "9A", "  ", "", None),
    "fine_amount": (
        "57",
        "57.005",
        " 57 ",
        "-57",
        "0",
        "$57",
        "99999999.995",
        "N/A",
        "",
        None,
    ),
    "loc_lat": _LATITUDES * 3 + _INVALID_COORDINATES,
    "loc_long": _LONGITUDES * 3 + _INVALID_COORDINATES,
    "geocodelocation": (
        '{"type": "Point", "coordinates": [-107.41, 40.31]}',
        '{"coordinates": ["-107.41", "N/A"], "Type": "Point"}',
        '{"type": "Point", "coordinates": []}',
        '{"type": "Point", "coordinates": [-107.4',
        '{"type": "Point"} and more',
        *("[1, 2]", "null", "", None),
    ),
    "spaceid": _SPACE_IDS,
    "blockface": ("0 ELM ST", "1 ELM ST", "201 ÑOR AV", "201 Ñor Av", "", None),
    "raterange": (
        *(
            "$2.00",
            "$1 - $4.505",
            "$3.00/H - $12/DAY",
            "$12.50/day",
            "$123456789012 - $1",
        ),
        *(" free ", "FREE $2", "$", "", None),
    ),
    "timelimit": (
        "30MIN",
        "1HR",
        "2 hr",
        "0MIN",
        "999999HR",
        "1234567MIN",
        "N/A",
        "",
        None,
    ),
    "occupancystate": _STATES,
}


def _write_parquet(
    folder: Path, name: str, rows: list[list], columns: tuple[str, ...]
) -> None:
    types = [
        pa.int64() if column in ("row_id", "line_id") else pa.string()
        for column in columns
    ]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(zip(columns, types, strict=True)))
    pq.write_table(table, folder / f"{name}.parquet")


def _assign_ids(rng: random.Random, rows: list[list]) -> list[list]:
    """Prepend a random unique ID to each row, drawn from a dense range plus a few outliers."""
    ids = rng.sample([*range(-5, len(rows)), 2**60, 2**60 + 1, 2**63 - 1], len(rows))
    return [[row_id, *row] for row_id, row in zip(ids, rows, strict=True)]


def _generate_runs(rng: random.Random, dataset: Dataset, count: int) -> list[list]:
    """Generate one extract per run, with inserts, deletes, duplicates and single-column updates."""
    records = [_generate_record(rng, dataset) for _ in range(count)]
    if dataset == CITATIONS:
        for index, record in enumerate(records[: count // 2]):
            record |= {
                "ticket_number": f"9{index}",
                "loc_lat": "40.31",
                "loc_long": "-107.41",
            }
            record["loc_lat"] = rng.choice(("40.31", "40.3125"))
    rows = []
    for run_id in RUN_IDS:
        for record in rng.sample(records, count // 10):
            column = rng.choice(dataset.columns)
            record[column] = _generate_record(rng, dataset)[column]
        run_records = rng.choices(records, k=rng.choice((count // 4, count, 2 * count)))
        rows += [[*record.values(), run_id] for record in run_records]
        if count:
            rows.append([*[None] * len(dataset.columns), run_id])
    rng.shuffle(rows)
    return rows


def _generate_record(rng: random.Random, dataset: Dataset) -> dict[str, str | None]:
    default_values = ("x", "y", " ", "", None)
    record = {
        name: rng.choice(_VALUES_BY_COLUMN.get(name, default_values))
        for name in dataset.columns
    }
    if dataset == OCCUPANCY:
        valid_timestamp = _moment(rng).isoformat(rng.choice("T "))
        valid_timestamp += rng.choice(("", ".000", ".000", ".25", ".000001"))
        record["eventtime"] = (
            valid_timestamp if rng.random() < 0.9 else rng.choice(_INVALID_TIMESTAMPS)
        )
    if dataset == INVENTORY:
        record["latlng"] = _generate_position(rng)
    return record


def _moment(rng: random.Random) -> datetime:
    """Return a random timestamp, in half-hour steps near the DST change or daily steps before it."""
    hours = rng.choice((rng.randrange(-120, 100) / 2, rng.randrange(-30, 0) * 24))
    return datetime(2023, 3, 12, 2, 30) + timedelta(hours=hours)


def _generate_position(rng: random.Random) -> str | None:
    latitude = rng.choice(_LATITUDES[:5] * 6 + _INVALID_COORDINATES)
    longitude = rng.choice(_LONGITUDES[:3] * 10 + _INVALID_COORDINATES)
    quoted_json = json.dumps(
        {"longitude": longitude, "latitude": latitude, "note": {"checked": True}}
    )
    numeric_json = '{"latitude": 40.3101, "longitude": -107.41}'
    return rng.choice(
        (
            *[quoted_json] * 12,
            numeric_json,
            quoted_json[:-9],
            '{"latitude": "40.31"}',
            "",
            None,
        )
    )


def _generate_payload(rng: random.Random, dataset: Dataset) -> str:
    record = {
        key: value
        for key, value in _generate_record(rng, dataset).items()
        if rng.random() < 0.9
    }
    if dataset != OCCUPANCY:
        record[dataset.columns[-1]] = rng.choice(
            ({"coordinates": [-107.41, 40.31]}, [], None)
        )
    record |= rng.choice(
        ({}, {}, {"photos": ["a", "b"]}, {"Odd Key.1": 7}, {"never": None})
    )
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    malformed = (
        text[:-1],
        text[:30],
        f"[{text}]",
        text + text,
        f"{text} x",
        "null",
        "timeout",
        " ",
    )
    return rng.choice((text, f" {text}\t", "{}", *[text] * 30, *malformed))
