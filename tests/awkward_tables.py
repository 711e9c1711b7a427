"""Generate small random tables full of edge cases that are rare in real data.

All values are synthetic, including the addresses, email subjects and malformed text. They are sampled
from short lists to produce key collisions, duplicate rows and timestamps exactly on boundaries.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from keelwatch.schemas import SHIPMENT, TRACKED_FIELDS
from tests.helpers import append_file

CODES = (
    ["EM-DRAFT"] * 12
    + ["em1", "Em1", "eM1", "EM1 ", 'EM"\\é']
    + [f"EM{n}" for n in range(19)]
)
OTHER_CODES = [None, "", " EM1", "XEM1", "IM1"]
NAMES = [None, "", " ", "ALFA", "Alfa", "AL\u00a0FA", "A / B"]
NAMES += ["Ôlv", "\uffee", "😀", "007", 'a,"b"\\\r\n']
REASONS = [
    None,
    "",
    "\t",
    "\u00a0",
    "\x1c",
    "\u2003\x85",
    "\u200b",
    "Storm",
    " storm\n",
    "Strike",
]
EMAILS = [
    None,
    "",
    " ",
    "ana@desk.example",
    " ANA@desk.example ",
    "bo@desk.example",
    "../é =%",
]
CARRIERS = [None, "", "North Line", "north line"]
BOOKINGS = [None, "", " ", *(f"BK{n}" for n in range(30000))]
CONTAINERS = [
    None,
    "",
    "2 X 20DC / 10 X 40HC",
    "1234567890 X 20DC / 3 X ",
    "x 1 X 20DC",
    "007 X A",
]
TIME_TEXTS = [
    None,
    "2026-03-08",
    "2026-03-08 02:30:00",
    "2026-03-08 02:30:00.120000",
    "2026-03-08 02:30:00.12",
    "2026-03-08T02:30:00",
    "2026-03-07 23:00:00",
    "2026-03-20 00:00:00.000000",
    "2026-03-20 00:00:00\n",
    "2026-02-30 00:00:00",
    "2026-03-01 24:00:00",
    "0000-01-01 00:00:00",
]
# Timestamps around a weekend, a report time, the models' cutoffs and a daylight saving time gap.
TIMESTAMPS = [
    day + offset
    for day in (
        datetime(2026, 2, 27),
        *(datetime(2026, 3, n) for n in (6, 7, 8, 9, 30)),
    )
    for offset in (
        timedelta(0),
        timedelta(hours=1, minutes=30),
        timedelta(hours=2, minutes=30),
        timedelta(hours=2, minutes=30, milliseconds=120),
        timedelta(hours=11, minutes=20),
        timedelta(hours=11, minutes=30),
        timedelta(hours=11, minutes=30, microseconds=1),
    )
]
CYCLES = [-3, 0, 1, 7, 8, 20, 21, 22, 50, 2**40]
FILE_NAMES = [None, "a.pdf", "A.PDF", ".pdf", "a.pdf ", "a.pdf.txt", "apdf"]


class _RowBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some_id(self, num_valid_ids: int) -> int | None:
        return self.pick([None, -1, *range(num_valid_ids + 1)])

    def moment(self, null_probability: float) -> datetime | None:
        return (
            None if self.random.random() < null_probability else self.pick(TIMESTAMPS)
        )

    def booking(self) -> str | None:
        return self.pick(BOOKINGS[:2] if self.random.random() < 0.3 else BOOKINGS)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def movement(self, movement_id: int) -> dict:
        foreign_keys = (
            "client",
            "reason",
            "owner",
            "booking_staff",
            "cs_staff",
            "destination",
        )
        return {
            "movement_id": movement_id,
            "process_code": self.pick(CODES[:-3] + OTHER_CODES),
            "booking": self.booking(),
            "etd": self.moment(0.1),
            "confirmed_at": self.moment(0.7),
            "closed_at": self.moment(0.85),
            **{f"{name}_id": self.some_id(len(NAMES)) for name in foreign_keys},
            **{
                f"{name}_id": self.some_id(2) for name in ("origin", "vessel", "voyage")
            },
        }

    def value(self, column: str):
        if column.endswith("etd"):
            return self.moment(0 if column == "etd" else 0.5)
        if column == "booking":
            return self.booking()
        column_choices = {
            "carrier": CARRIERS,
            "transfer_reason": REASONS,
            "containers": CONTAINERS,
        }
        return self.pick(
            EMAILS if column.endswith("email") else column_choices.get(column, NAMES)
        )

    def polls(self) -> list[dict]:
        rows = []
        for code in CODES:
            values = {column: self.value(column) for column in SHIPMENT.names[1:]}
            for index, cycle_id in enumerate(CYCLES):
                values |= {
                    name: self.value(name)
                    for name in values
                    if self.random.random() < 0.2
                }
                poll = {"cycle_id": cycle_id, "process_code": code}
                if self.random.random() < 0.9:
                    rows.append(
                        values
                        | poll
                        | {"polled_at": self.pick(TIMESTAMPS[4 * index :][:6])}
                    )
        return rows

    def log_row(self) -> dict:
        field = self.pick(
            [*TRACKED_FIELDS, "vessel", "vessel", "etd", "Vessel", "feeder"]
        )
        values = TIME_TEXTS if field.endswith("etd") else [None, *NAMES[3:6]]
        return {column: self.value(column) for column in SHIPMENT.names[1:]} | {
            "cycle_id": self.random.randrange(-9, -3),
            "logged_at": self.pick(TIMESTAMPS),
            "process_code": self.pick(CODES * 3 + [f"EM{n}" for n in range(100, 140)]),
            "field": field,
            "old_value": self.pick(values),
            "new_value": self.pick(values),
        }

    def message(self, index: int) -> dict:
        attachments = [
            {
                "id": "1",
                "name": self.pick(FILE_NAMES),
                "content": self.pick([None, b"", b"\0\xff"]),
            }
            for _ in range(3)
        ]
        a, b = self.pick(CODES), self.pick(CODES)
        subjects = [None, "", f"{a}/{b} NONE", f"nonetheless ({a}) {a}", f"é{a}_{b}x"]
        return {
            "mailbox": ["desk", "desk", "Desk"][index % 3],
            "message_id": f"m{index if index % 3 < 2 else index - 1}",
            "received_at": self.pick(TIMESTAMPS),
            "subject": self.pick(subjects),
            "is_read": self.pick([None, True, False, False]),
            "has_attachments": self.pick([None, False, True, True]),
            "attachments": self.pick(
                [None, [], attachments, [None, *attachments, *attachments]]
            ),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table. Only key columns are guaranteed non-null, and only IDs unique."""
    builder = _RowBuilder(seed)

    def make_child_rows(count: int, **generators) -> list[dict]:
        parent_ids = [builder.some_id(100) if n % 3 else 5 for n in range(count)]
        rows = [
            {"movement_id": p} | {name: f() for name, f in generators.items()}
            for p in parent_ids
        ]
        return builder.with_copies(rows)

    def random_name_id() -> int | None:
        return builder.some_id(len(NAMES))

    tables = {
        "movements": [builder.movement(n) for n in range(100)],
        "movement_services": make_child_rows(
            300,
            service_type=lambda: builder.pick([None, 1, 1, 1, 2]),
            supplier_id=random_name_id,
        ),
        "movement_equipment": make_child_rows(200, equipment_type_id=random_name_id),
        "movement_legs": make_child_rows(
            120,
            location_id=random_name_id,
            vessel_id=random_name_id,
            etd=lambda: builder.moment(0.2),
        ),
        "parties": [{"party_id": n, "name": name} for n, name in enumerate(NAMES)],
        "voyages": [{"voyage_id": n, "name": name} for n, name in enumerate(NAMES)],
        "ports": [
            {"location_id": n, "name": builder.pick(NAMES)} for n in range(len(NAMES))
        ],
        "staff": [{"staff_id": n, "email": email} for n, email in enumerate(EMAILS)],
        "code_lists": [
            {"code_id": n, "kind": kind, "name": builder.pick(names)}
            for kind, names in (
                ("vessel", NAMES),
                ("reason", REASONS),
                ("equipment_type", NAMES),
            )
            for n in range(len(names))
        ],
        "shipment_snapshots": builder.with_copies(builder.polls()),
        "change_log": builder.with_copies([builder.log_row() for _ in range(400)]),
        "mail_messages": builder.with_copies([builder.message(n) for n in range(240)]),
    }
    for movement_id in range(200, 208):
        _add_on_schedule_shipment(tables, builder, movement_id)
    _add_calls_with_conflicting_dates(tables)
    return tables


def _add_on_schedule_shipment(
    tables: dict, builder: _RowBuilder, movement_id: int
) -> None:
    """Add an open shipment whose dates match the last poll, so that it passes the reason gate."""
    shared_fields = {"process_code": f"EM{movement_id}", "etd": builder.moment(0)}
    last_poll = {
        "cycle_id": CYCLES[-1],
        "polled_at": TIMESTAMPS[-1],
        "transship_etd": None,
    }
    tables["shipment_snapshots"].append(
        builder.pick(tables["shipment_snapshots"]) | last_poll | shared_fields
    )
    still_open = {"confirmed_at": None, "closed_at": None}
    tables["movements"].append(
        builder.movement(movement_id) | shared_fields | still_open
    )
    tables["movement_services"].append({"movement_id": movement_id, "service_type": 1})
    tables["movement_legs"].append(
        {"movement_id": movement_id, "vessel_id": builder.some_id(5)}
    )
    if movement_id % 2:
        departed = {"confirmed_at": TIMESTAMPS[0]}
        tables["movements"].append(
            builder.movement(movement_id + 100) | shared_fields | departed
        )


def _add_calls_with_conflicting_dates(tables: dict) -> None:
    """Add one port call with a majority departure date, and one where two dates tie."""
    departures = [
        (8, 7),
        (8, 8),
        (8, 9),
        (8, 0),
        (8, 20),
        (9, 0),
        (9, 1),
        (9, 7),
        (9, 8),
    ]
    for movement_id, (voyage_id, etd_index) in enumerate(departures, start=400):
        port_call = {
            "vessel_id": 1,
            "voyage_id": voyage_id,
            "origin_id": 1,
            "etd": TIMESTAMPS[etd_index],
        }
        tables["movements"].append(
            {"movement_id": movement_id, "process_code": "em-call"} | port_call
        )
        tables["movement_services"] += [
            {"movement_id": movement_id, "service_type": 1}
        ] * 2


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each table as two Parquet files, and return the folder."""
    for name, rows in tables.items():
        append_file(folder, name, rows[::2])
        append_file(folder, name, rows[1::2])
    return folder
