"""Synthetic tables with a high density of edge cases.

Values are drawn from short lists and timestamps from a coarse grid, so ties and exact boundary
values are common. The dates cover a year boundary, month ends and a daylight saving time
transition. Some files and API responses are deliberately corrupted.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import tables
from tests.support.tables import at, ms

NAN = float("nan")
ATHLETE_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5]
TIME_ZONES = {
    1: "America/Los_Angeles",
    2: "Asia/Kolkata",
    3: "PST",
    4: None,
    6: "",
    7: "ROC",
}
BOUNDARY_DATES = ["2024-12-31", "2025-01-01", "2025-02-28", "2025-03-09", "2025-03-31"]


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "athletes": [
            {"athlete_id": athlete_id, "time_zone": zone}
            for athlete_id, zone in TIME_ZONES.items()
        ],
        "source_apps": [
            {
                "app_info_id": app_id,
                "app_name": f"app {app_id}",
                "app_priority": priority,
            }
            for app_id, priority in {1: 2, 2: 2, 3: 1, 4: None}.items()
        ],
        "weight_record_table": _inject_duplicates(
            rng, [_random_weight_record(rng, n) for n in range(500)]
        ),
        "distance_record_table": _inject_duplicates(
            rng, [_random_distance_record(rng, n) for n in range(1200)]
        ),
        "steps_record_table": [
            _random_distance_record(rng, n)
            | {"step_count": rng.choice([None, -1, 0, 900, 4000, 12000])}
            for n in range(300)
        ],
        "activities": [
            row for n in range(900) for row in _random_activity_fetches(rng, n)
        ],
        "activity_pages": _random_response_pages(rng),
        "drive_files": _files(rng),
        "sheet_rows": _random_sheet_rows(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.5:
        day = at(rng.choice(BOUNDARY_DATES))
    else:
        day = at("2024-11-25") + timedelta(days=rng.randrange(132))
    minutes = rng.choice([0, 120, 1380]) + rng.choice([0, 2, 4, 10, 20, 30, 40, 50, 60])
    return day + timedelta(minutes=minutes, milliseconds=rng.choice([0, 0, 0, 1]))


def _inject_nulls(rng: Random, row: dict, keep=("athlete_id", "row_id")) -> dict:
    return row | {
        column: None for column in row if column not in keep and rng.random() < 0.04
    }


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows[:60], k=50)
    modified_times = [None, ms("2025-02-01"), ms("2025-03-01")]
    return rows + [
        row
        | {
            "row_id": len(rows) + index,
            "last_modified_time": rng.choice(modified_times),
        }
        for index, row in enumerate(duplicates)
    ]


def _random_weight_record(rng: Random, row_id: int) -> dict:
    grams = [70_000.0] * 4 + [70_400.5, 71_000.0, 72_100.0, 84_000.0]
    grams += [154_000.0, 70.0, 0.0, -1.0, NAN]
    row = tables.make_weight_record(
        row_id, _random_timestamp(rng), rng.choice(grams), rng.choice(ATHLETE_IDS)
    )
    return _inject_nulls(rng, row | {"app_info_id": rng.choice([1, 99])})


def _random_distance_record(rng: Random, row_id: int) -> dict:
    metres = rng.choice([NAN, -1.0, 0.0, 120.5, 800.0, 1500.25, 5000.0, 400_000.0])
    minutes = rng.choice(
        [-5, 0, 1, 1, 2, 10, 10, 10, 20, 20, 30, 60] * 4 + [1440, 4000]
    )
    row = tables.make_distance_record(
        row_id, _random_timestamp(rng), metres, minutes, rng.choice(ATHLETE_IDS)
    )
    row["last_modified_time"] += rng.choice(
        [-5, 0, 60_000, 86_400_000, 86_400_001, 10**9]
    )
    return _inject_nulls(rng, row | {"app_info_id": rng.choice([1, 2, 3, 4, 99])})


def _random_activity_fetches(rng: Random, activity_id: int) -> list[dict]:
    activity_types = ["Run"] * 10 + ["Ride", "Walk", "run", "Run ", "VirtualRun"]
    distances = [NAN, -1.0, 0.0, 4750.0, 5000.0, 5250.0, 9500.0, 10_000.0]
    distances += [21_097.5, 42_000.0, 42_195.0]
    start = _random_timestamp(rng) + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    row = tables.make_activity(
        activity_id,
        start,
        rng.choice(distances),
        rng.choice([0, 15, 21, 1500, 1800, 3600, 10_800, 14_399]),
        rng.choice(activity_types),
        rng.choice(ATHLETE_IDS),
        start_date_local=start - timedelta(hours=rng.choice([0, 8])),
        elapsed_time=rng.choice([0, 120, 600, 600, 1800, 3600, 3600, 90_000]),
        total_elevation_gain=rng.choice([NAN, 0.0, 40.0]),
        average_heartrate=rng.choice([NAN, 110.0, 150.0]),
        workout_type=rng.choice([0, 0, 1, 2]),
        activity_name="Lauf",
        fetched_at=at(start.date().isoformat())
        + timedelta(days=rng.choice([1, 1, 1, 9])),
    )
    rows = [_inject_nulls(rng, row, keep=("athlete_id", "activity_id", "fetched_at"))]
    updates = [
        {},
        {},
        {"activity_name": "lauf"},
        {"activity_name": "Lauf"},
        {"type": "Ride"},
    ]
    updates += [
        {"type": "Run"},
        {"distance": None},
        {"distance": NAN},
        {"athlete_id": 8},
    ]
    updates += [{"start_date_local": _random_timestamp(rng)}, {"elapsed_time": 60}]
    while rng.random() < 0.4:
        delay = timedelta(minutes=rng.choice([1, 1, 60, 60_000]))
        rows.append(
            rows[-1]
            | rng.choice(updates)
            | {"fetched_at": rows[-1]["fetched_at"] + delay}
        )
    return rows + rng.choices(rows, k=rng.choice([0, 0, 0, 1]))


def _random_response_pages(rng: Random) -> list[dict]:
    def make_activity_payload():
        start = _random_timestamp(rng).isoformat(timespec="seconds") + rng.choice(
            ["", "Z"]
        )
        fields = {
            "id": rng.randrange(60),
            "name": rng.choice(['say "hi"\n', "走る 🏃"]),
            "type": rng.choice(["Run", "Run", "Run", "Ride"]),
            "start_date": start,
            "start_date_local": start,
            "distance": rng.choice([0, -1, 5000, 8123.4, 1e22]),
            "moving_time": rng.choice([0, 1500, 2711]),
            "map": {"id": 1, "type": "Run"},
        }
        invalid_values = [None, "7", 7.5, True, [1], {"id": 3}, "2025-02-30T07:00:00Z"]
        corrupted_fields = {
            name: rng.choice(invalid_values) for name in fields if rng.random() < 0.05
        }
        return (
            rng.choice(invalid_values)
            if rng.random() < 0.05
            else fields | corrupted_fields
        )

    rows = []
    for page_id in range(90):
        body = json.dumps(
            [make_activity_payload() for _ in range(rng.randrange(9))],
            indent=page_id % 2,
        )
        edge_case_bodies = [
            None,
            "",
            body[:-1],
            body + "]",
            "<html>",
            '{"message": "no"}',
            f" {body}\n",
        ]
        rows.append(
            tables.page(
                page_id,
                rng.choice(edge_case_bodies) if rng.random() < 0.25 else body,
                rng.choice(ATHLETE_IDS),
                rng.choice([200] * 16 + [None, 401, 429, 503]),
                rng.choice(BOUNDARY_DATES),
            )
        )
    return rows + rows[:8]


def _files(rng: Random) -> list[dict]:
    weight_records = [_random_weight_record(rng, n) for n in range(25)]
    distance_records = [_random_distance_record(rng, n) for n in range(120)]

    def make_export(extra_sql: str = "") -> bytes:
        def mutate_and_sample(rows, column):
            mutated_rows = [
                row | {column: 1.0} if rng.random() < 0.1 else row for row in rows
            ]
            return rng.sample(mutated_rows, len(rows) - 5)

        return tables.export(
            mutate_and_sample(weight_records, "weight"),
            mutate_and_sample(distance_records, "distance"),
            extra_sql,
        )

    schema_changes = """
        PRAGMA journal_mode = WAL;
        CREATE TABLE "odd ""name"" é" ("order" INTEGER PRIMARY KEY AUTOINCREMENT, remark);
        CREATE VIEW long_spans AS SELECT * FROM distance_record_table;
        CREATE INDEX by_time ON weight_record_table (time);
        ALTER TABLE weight_record_table ADD COLUMN note TEXT;
    """
    uploads = {
        1: [make_export(), b"not a zip", make_export(), make_export(schema_changes)],
        2: [make_export(schema_changes), make_export()],
        3: [make_export(), tables.export()],
        4: [make_export(), make_export("DROP TABLE weight_record_table")],
        5: [make_export()],
        9: [make_export(), None],
        10: [
            tables.make_zip(tables.make_database(), "backup/health_connect_export.db")
        ],
        11: [tables.make_zip(b"not a database" * 20)],
        12: [make_export("ALTER TABLE distance_record_table DROP COLUMN end_time")],
        13: [make_export()[:-30], b""],
        14: [make_export()],
    }
    upload_dates = ["2025-01-10", "2025-02-10", "2025-03-10", "2025-03-10"]
    files = [
        tables.make_drive_file(
            f"{'aaZa'[index]}{athlete_id}-{index}",
            content,
            athlete_id,
            upload_dates[index],
        )
        for athlete_id, contents in uploads.items()
        for index, content in enumerate(contents)
    ]
    files.append(
        tables.make_drive_file(
            "near-miss", make_export(), 1, "2025-04-01", "health connect.zip"
        )
    )
    files += [
        tables.spreadsheet(f"sheet-{athlete_id}", athlete_id)
        for athlete_id in (1, 2, 3, 4, 14, 15)
    ]
    files.append(tables.spreadsheet("sheet-old", 1, "2025-01-01"))
    files.append(tables.spreadsheet("text-file", 5) | {"mime_type": "text/plain"})
    return files


def _random_sheet_rows(rng: Random) -> list[dict]:
    def generate_data_rows():
        dates = [
            *BOUNDARY_DATES,
            *BOUNDARY_DATES,
            "2025-02-30",
            "2025-1-5",
            "2025-01-01 ",
            "total",
            "",
            None,
        ]
        cell_values = ["", "", None, "1.5", "a=b", " ", "müde"]
        for _ in range(40):
            yield [rng.choice(dates), *rng.choices(cell_values, k=rng.randrange(7))]
        yield []

    return [
        *tables.make_sheet_rows(
            "sheet-1",
            [
                ["date", "notes", "weight_lbs", "", "shoes", "notes"],
                *generate_data_rows(),
            ],
        ),
        *tables.make_sheet_rows(
            "sheet-1", [["week", "aim"], ["2025-01-01", "40"]], "Plan"
        ),
        *tables.make_sheet_rows(
            "sheet-3", [["", "distance_miles", None, "mood"], *generate_data_rows()]
        ),
        *tables.make_sheet_rows("sheet-4", [[], *generate_data_rows()])[1:],
        *tables.make_sheet_rows(
            "sheet-15", [["local_date", "notes"], *generate_data_rows()]
        ),
        *tables.make_sheet_rows(
            "sheet-old", [["date", "notes"], *generate_data_rows()]
        ),
    ]
