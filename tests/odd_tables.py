"""Small input tables that cover edge cases. All stores, names and CSV lines are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.tables import SCHEMAS

FIRST_DAY = date(2016, 2, 20)
LAST_DAY = date(2016, 11, 28)
MISSING_FROM_CALENDAR = date(2016, 9, 14)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Store ID, first and last report dates, baseline visitor count and weekly closing day.
_REPORTING_STORES = [
    ("air_busy", FIRST_DAY, LAST_DAY, 40, None),
    ("air_rests", FIRST_DAY, LAST_DAY, 20, 1),
    ("air_rests_too", date(2016, 3, 5), LAST_DAY, 14, 0),
    ("air_tiny", date(2016, 3, 31), LAST_DAY, 1, 2),
    ("air_gone", FIRST_DAY, date(2016, 8, 10), 25, 6),
    ("air_july", date(2016, 7, 1), LAST_DAY, 30, 3),
    ("air_new", date(2016, 10, 9), LAST_DAY, 18, 4),
    ("air_newest", date(2016, 11, 15), LAST_DAY, 12, None),
    ("air_zero", date(2016, 5, 1), LAST_DAY, 0, None),
    ("air_once", date(2016, 6, 6), date(2016, 6, 6), 9, None),
    ("air_nowhere", date(2016, 4, 2), LAST_DAY, 22, 5),
    ("air_alone", date(2016, 4, 10), LAST_DAY, 8, 0),
    ("air_unlisted", FIRST_DAY, LAST_DAY, 16, None),
]
_AIR_STORES = [
    ("air_busy", "Grill", "Ålen North 1", 35.0, 139.0),
    ("air_rests", "Old grill", "Ålen  South 2", 35.1, 139.1),
    ("air_rests_too", "Café", "Ålen", 35.1, 139.1),
    ("air_tiny", "café", 'Brim "Quay", East\nGate 3', 34.0, 135.0),
    ("air_gone", "Café", "Brim West 4 ", 34.1, None),
    ("air_july", None, "Brim West 5", 34.2, 135.2),
    ("air_new", "Grill", "Ålen North 6", 35.2, 139.2),
    ("air_newest", "Noodles", "Corve Hill 7", 43.0, 141.0),
    ("air_zero", "", " Dune Side 8", 33.0, 130.0),
    ("air_once", "None", "None None None", 38.0, 140.5),
    ("air_nowhere", "Grill", None, None, None),
    ("air_alone", "Café", "Esk Bank 9", 26.0, 127.0),
    ("air_unopened", "Tea room", "Firth End 10", 33.2, 130.3),
]
_HPG_STORES = [
    ("hpg_busy", "Bar", "Ålen North 1", 35.0, 139.0),
    ("hpg_rests", "Bar", "Brim West 2", 34.0, 135.0),
    ("hpg_july", None, "Alen Rim 3", 35.0, 141.0),
    ("hpg_tiny", "Hall", "None None None", 34.01, 135.02),
    ("hpg_free", "Hall", "Brim West 4", 34.0, 135.0),
    ("hpg_tied", "Hall", "None None None", 35.0, 140.0),
    ("hpg_far", "Bar", None, -40.0, -70.0),
    ("hpg_lost", "Bar", "None None None", None, 139.0),
    ("hpg_unplaced", "Bar", "Corve Hill 5", None, None),
]
_STORE_ID_MAPPINGS = [
    ("air_busy", "hpg_busy"),
    ("air_rests", "hpg_rests"),
    ("air_july", "hpg_july"),
    ("air_tiny", "hpg_tiny"),
    ("air_gone", "hpg_unlisted"),
    ("air_unknown", "hpg_far"),
]
_LABEL_MERGES = [
    ("Old grill", "Grill", "genre"),
    ("Grill", "Hearth", "genre"),
    ("Alen", "Ålen", "city"),
]

# Synthetic raw feed lines, including deliberately malformed records.
_RAW_CSV_LINES = [
    ("air_visit_data", 1, "air_store_id,visit_date,visitors"),
    ("air_visit_data", 2, "air_busy,2016-03-01,777"),
    ("air_visit_data", 1, "air_busy,2016-03-01,555"),
    ("air_visit_data", 1, "air_rests,2016-03-02,5"),
    ("air_visit_data", 1, "air_rests,2016-03-02,6"),
    ("air_visit_data", 2, "air_rests,2016-03-02,"),
    ("air_visit_data", 2, '"air_a,""b""","2016-03-03","007"'),
    ("air_visit_data", 2, "air_zero,2016-05-01,0"),
    ("air_visit_data", 2, None),
    ("air_visit_data", 2, ""),
    ("air_visit_data", 2, " "),
    ("air_visit_data", 2, ",,"),
    ("air_visit_data", 2, '"",2016-03-01,1'),
    ("air_visit_data", 2, "air_busy,2016-02-30,1"),
    ("air_visit_data", 2, "air_busy,2016-3-01,1"),
    ("air_visit_data", 2, "air_busy, 2016-03-01,1"),
    ("air_visit_data", 2, "air_busy,2016-03-01,1 "),
    ("air_visit_data", 2, "air_busy,2016-03-01,1\n"),
    ("air_visit_data", 2, "air_busy,2016-03-01,1234567890"),
    ("air_visit_data", 2, "air_busy,2016-03-01,１２"),
    ("air_visit_data", 2, 'air_busy,2016-03-01,"1,2"'),
    ("air_visit_data", 2, "air_busy,2016-03-01,1,"),
    ("air_visit_data", 2, '"' + 'x,""' * 5000 + '",2016-03-01,1'),
    ("air_reserve", 1, '"air_store_id",anything'),
    ("air_reserve", 1, "air_busy,2016-03-13 02:30:00,2016-03-01 10:00:00,3"),
    ("air_reserve", 1, "air_busy,2016-03-13 19:00:00,,"),
    ("air_reserve", 1, "air_busy,,2016-03-01 10:00:00,3"),
    ("air_reserve", 1, "air_busy,2016-03-13 19:00:00,2016-03-01 25:00:00,3"),
    ("air_reserve", 1, "air_busy,2016-03-13T19:00:00,2016-03-01 10:00:00,3"),
    ("air_reserve", 1, "air_busy,2016-03-13,3"),
    ("hpg_reserve", 1, "hpg_busy,2016-03-13 19:00:00,2016-03-01 10:00:00,-3"),
    ("hpg_reserve", 1, "hpg_busy,2016-03-13 19:00:00,2016-03-01 10:00:00,0"),
]


def days(start_date: date, end_date: date) -> list[date]:
    return [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(output_dir: Path, **overrides: list[tuple]) -> None:
    """Write all input tables; ``overrides`` replaces the default rows of the named tables."""
    rng = random.Random(7)
    air_rows, hpg_rows = _generate_bookings(rng)
    tables = {
        "air_visit_data": _generate_visit_reports(rng),
        "air_reserve": air_rows,
        "hpg_reserve": hpg_rows,
        "store_id_relation": _STORE_ID_MAPPINGS,
        "air_store_info": _AIR_STORES,
        "hpg_store_info": _HPG_STORES,
        "name_merges": _LABEL_MERGES,
        "date_info": [
            (day, day.strftime("%A"), int(day.day in (3, 4, 20)))
            for day in days(FIRST_DAY, LAST_DAY + timedelta(9))
            if day != MISSING_FROM_CALENDAR
        ],
        "sample_submission": _generate_forecast_requests(),
        "feed_lines": [
            (line_number, feed, f"{feed} {batch}.csv", datetime(2016, 12, batch), line)
            for line_number, (feed, batch, line) in enumerate(_RAW_CSV_LINES)
        ],
    }
    for name, rows in {**tables, **overrides}.items():
        write_rows(output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows)))


def _generate_visit_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for (
        store_id,
        start_date,
        end_date,
        base_visitors,
        closed_weekday,
    ) in _REPORTING_STORES:
        for day in days(start_date, end_date):
            if day == start_date or (
                day.weekday() != closed_weekday and rng.random() > 0.06
            ):
                visitors = int(
                    base_visitors * (0.7 + 0.1 * day.weekday()) * rng.uniform(0.5, 1.5)
                )
                rows.append((store_id, day, None if rng.random() < 0.02 else visitors))
    return rows + rng.sample(rows, 40) + [rows[10]] * 900


def _generate_bookings(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_rows(
        store_id: str,
        count: int,
        start: date = FIRST_DAY,
        end: date = LAST_DAY + timedelta(9),
    ):
        rows = []
        for day in rng.choices(days(start, end), k=count):
            visit_time = datetime.combine(day, time(rng.choice([0, 12, 19, 23])))
            booking_time = visit_time - timedelta(
                hours=rng.choice([-30, 1, 5, 26, 50, 100, 400, 1200])
            )
            party_size = rng.choice([0, 1, 2, 2, 3, 4, 12, None])
            rows.append(
                (
                    store_id,
                    visit_time,
                    None if rng.random() < 0.05 else booking_time,
                    party_size,
                )
            )
        return rows

    air_rows = (
        generate_rows("air_busy", 900)
        + generate_rows("air_rests", 200)
        + generate_rows("air_gone", 120, end=date(2016, 8, 20))
        + generate_rows("air_july", 150, start=date(2016, 7, 10))
        + generate_rows("air_new", 40, start=date(2016, 10, 1))
        + generate_rows("air_nowhere", 60, end=date(2016, 6, 20))
        + generate_rows("air_unlisted", 100)
    )
    air_to_hpg = dict(_STORE_ID_MAPPINGS)
    duplicates = [
        (air_to_hpg[store_id], *rest)
        for store_id, *rest in air_rows[::5]
        if store_id in air_to_hpg
    ]
    hpg_rows = (
        generate_rows("hpg_busy", 500)
        + generate_rows("hpg_tiny", 60)
        + generate_rows("hpg_free", 300)
        + generate_rows("hpg_far", 30)
        + generate_rows("hpg_lost", 30)
        + duplicates
    )
    return air_rows + air_rows[:50], hpg_rows + duplicates[:30] + [duplicates[1]] * 600


def _generate_forecast_requests() -> list[tuple]:
    target_dates = [LAST_DAY + timedelta(n) for n in (1, 2, 3, 4, 6, 7, 12)]
    store_ids = [
        store_id for store_id, *_ in _AIR_STORES if store_id != "air_rests_too"
    ] + ["air_unlisted"]
    valid_ids = [
        f"{store_id}_{day}"
        for store_id in store_ids
        for day in target_dates
        if (store_id, day) != ("air_july", target_dates[1])
    ]
    malformed_ids = [
        "plain",
        "air_busy_2016-02-30",
        "air_busy_2016-12-1",
        "air_busy_",
        "air_busy_2016-11-20",
    ]
    return [(request_id, 99.0) for request_id in valid_ids] + [
        (request_id, None) for request_id in malformed_ids
    ]
