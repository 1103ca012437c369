"""Small synthetic tables of edge-case rows for the tests.

Values are sampled from low-cardinality sets, so ties, duplicates, nulls and shared keys are common.
The data is skewed: one plate, one officer and one ticket ID each account for about a third of the tickets.
"""

import json
import random
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from citeflow.schemas import AUTOMOBILE_FIELDS, PERSON_FIELDS, TICKET_FIELDS
from tests.building import (
    automobile,
    make_batch,
    person,
    make_raw_file_rows,
    ticket,
    parse_utc,
)

_LONG_PLATE = "a long note instead of a plate " * 9

_EDGE_TIMES = [
    None,
    "",
    "N/A",
    "03/04/2022 10:15",
    "2023-02-30 08:15:00",
    "2021-13-01",
    "2022-03-04 25:00:00",
    "2019-12-31",
    "2019-12-31T22:30:00-05:00",
    "2020-01-01",
    "2020-01-01T00:30:00+02:00",
    "2020-02-29 12:00:00",
    "2022-02-28",
    "2022-03-01",
    "2022-03-13 02:30:00",
    "2022-11-06 01:30:00",
    "2023-01-31 23:30:00-05:00",
    "2024-12-31 23:59:59.999999",
    "2024-12-31T21:00:00-05:00",
    "2025-01-01T00:30:00+02:00",
    "2025-01-01",
    "1970-01-01 00:00:00",
    "2099-06-01T08:00:00Z",
]
_GAP_SECONDS = [0, 0, 0.5, 599.5, 600, 600.001, 7199, 7200, 7200.5, 86_400, 86_400 * 40]
_PERSON_IDS = [f"P{n}" for n in range(24)]
_PLATES = [
    *(f"PL-{n:03d}" for n in range(14)),
    *("00123", "12A•345", "", "ab1", _LONG_PLATE),
]
_MISTYPED_PLATES = [
    "pl 001",
    "PL-0O2",
    "PL-03",
    "PL-0044",
    "QQ-999",
    " PL-005 ",
    "AB1",
    _LONG_PLATE + "x",
]


class _RandomRowGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.clock = datetime(2020, 11, 3, 22, 0)

    def pick(self, choices, hot=None, nulls=0.03):
        random_value = self.random.random()
        if random_value < nulls:
            return None
        return (
            hot
            if hot is not None and random_value > 0.66
            else self.random.choice(choices)
        )

    def time(self) -> str | None:
        if self.random.random() < 0.15:
            return self.random.choice(_EDGE_TIMES)
        self.clock += timedelta(seconds=self.random.choice(_GAP_SECONDS))
        if self.clock.year > 2023:
            self.clock = datetime(2020, 1, 5, 8, 0)
        return self.clock.isoformat(self.random.choice(" T"))

    def ticket(self) -> dict:
        ticket_time = self.time()
        lag_hours = self.random.choice([-5, 0, 24, 25, 24 * 30])
        delivered_at = (self.clock + timedelta(hours=lag_hours)).replace(
            minute=0, second=0
        )
        return ticket(
            id=self.pick([f"T{n}" for n in range(400)] + ["é", "Z"], hot=""),
            license_plate=self.pick(_PLATES + _MISTYPED_PLATES, hot="PL-000"),
            officer_id=self.pick(_PERSON_IDS[:8] + ["nobody", ""], hot="P0"),
            recorded_mph_over_limit=self.pick(
                [-7, 0, 1, 9, 9, 10, 11, 12, 100, 101, 65535], hot=9
            ),
            school_zone_ind=self.pick([True, False]),
            speed_limit=self.pick([0, 25, 30]),
            ticket_time=ticket_time,
            work_zone_ind=self.pick([True, False]),
            delivered_at=parse_utc(delivered_at.isoformat(timespec="seconds")),
        )

    def person(self) -> dict:
        birth_dates = [
            date(2004, 2, 29),
            date(1957, 3, 1),
            date(1997, 3, 2),
            date(2021, 6, 1),
        ]
        return person(
            self.pick([*_PERSON_IDS, ""]),
            first_name=self.pick(["Élo", " élo ", "ÉLO", "Ada", "Zed", ""], nulls=0.1),
            last_name=self.pick(["Łuk", "łuk ", "Example", "Sample | Jr"], nulls=0.1),
            address=self.pick(
                ["", " 1 Way", "1 WAY", *(f"{n} Row" for n in range(60))], nulls=0.3
            ),
            phone_number=self.pick(
                [
                    "0000000000",
                    "n/a",
                    "555-0100",
                    "(555) 0100",
                    *map(str, range(1, 60)),
                ],
                nulls=0.3,
            ),
            profession=self.pick(
                ["Police officer", "Police Officer ", "Cook"], hot="Police Officer"
            ),
            date_of_birth=self.pick(
                [*birth_dates, date(1900, 1, 1), date(2061, 5, 17)], nulls=0.15
            ),
        )

    def automobile(self) -> dict:
        return automobile(
            self.pick([*_PERSON_IDS, "stranger"], hot="P1", nulls=0.08),
            self.pick(_PLATES, nulls=0.08),
            vin=self.pick(
                [f"V{n:016d}" for n in range(70)] + ["", "PL-001"], nulls=0.08
            ),
            color=self.pick(["Crème", " CRÈME ", "Black & White", ""], nulls=0.1),
            year=self.pick([0, 1899, 1900, 2019, 2020, 2025, 2026], nulls=0.1),
        )

    def many(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 8)


def _stuck_radar_tickets() -> list[dict]:
    """Build runs of 4, 5 and 40 identical readings. Tickets in the last run share one timestamp."""
    readings = [20] * 4 + [21] * 5 + [22] * 40
    return [
        ticket(
            id=f"S{n:02d}",
            officer_id="P2",
            recorded_mph_over_limit=reading,
            ticket_time=f"2024-05-05 10:{min(n, 9):02d}:00",
        )
        for n, reading in enumerate(readings)
    ]


def _render_ticket_file(tickets: list[dict]) -> str:
    records = [{name: row[name] for name in TICKET_FIELDS} for row in tickets]
    records += [
        None,
        {"id": 77, "speed_limit": "35 mph", "work_zone_ind": 0, "device": {"a": [1]}},
    ]
    return json.dumps({"speeding_tickets": records}, indent=2)


def _render_people_file(people: list[dict], header: str, line_sep: str = "\n") -> str:
    lines = [
        "|".join(
            "" if row[name] is None else f'"{row[name]}"' for name in PERSON_FIELDS
        )
        for row in people
    ]
    malformed_lines = ["P90|short", "", "  ", "P91|a|b|c|d|007|f|g|2023-02-30|surplus|"]
    return line_sep.join([header, *lines, *malformed_lines, ""])


def _render_automobile_file(automobiles: list[dict]) -> str:
    def render_element(row: dict) -> str:
        non_null_fields = [
            name for name in reversed(AUTOMOBILE_FIELDS) if row[name] is not None
        ]
        children = "".join(
            f"<{name}>{escape(str(row[name]))}</{name}>" for name in non_null_fields
        )
        return f"  <automobile>{children}<remark>x</remark></automobile>\n"

    invalid_element = "<automobile><vin>V9</vin><color/><year>n/a</year></automobile>"
    return f'<?xml version="1.0"?>\n<automobiles>\n{"".join(map(render_element, automobiles))}{invalid_element}</automobiles>'


def files() -> dict[str, dict[str, str]]:
    """Return raw file contents keyed by archive table and file name. Some files are deliberately malformed."""
    generator = _RandomRowGenerator()
    header = "|".join(f'"{name}"' for name in PERSON_FIELDS)
    return {
        "ticket_files": {
            "20240101000000_speeding_tickets_1.json": _render_ticket_file(
                generator.many(generator.ticket, 120)
            ),
            "20240102000000_speeding_tickets_2.json": _render_ticket_file(
                generator.many(generator.ticket, 30)
            ),
            "20240103000000_speeding_tickets_3.json": _render_ticket_file(
                generator.many(generator.ticket, 9)
            )[:-9],
            "20240104000000_speeding_tickets_4.json": " \n",
            "20240105000000_speeding_tickets_5.json": '{"speeding_tickets": []}',
            "20240106000000_speeding_tickets_6.json": '{"speeding_tickets": {"id": "no array"}}',
            "20240107000000_speeding_tickets_7.json": '{"speeding_tickets": [{"id": "a"}]} junk',
            "20240108000000_speeding_tickets_8.json": '[{"speeding_tickets": [{"id": "a"}]}]',
            "20240109000000_speeding_tickets_9.json": '{"speeding_tickets": [5, {"id": "b"}]}',
            "20240110000000_speeding_tickets_10.json.tmp": _render_ticket_file(
                [ticket()]
            ),
        },
        "people_files": {
            "20240101000000_people_1.csv": _render_people_file(
                generator.many(generator.person, 25), header
            ),
            "20240102000000_people_2.csv": _render_people_file(
                generator.many(generator.person, 16), header.replace("|", " | "), "\r\n"
            ),
            "20240103000000_people_3.csv": _render_people_file(
                [], header.replace("phone_number", "a | b")
            ),
            "20240104000000_people_4.csv": header,
            "20240105000000_people_5.csv": "",
            "20240106000000_people_6.csv.tmp": _render_people_file(
                [person("left over")], header
            ),
        },
        "automobile_files": {
            "20240101000000_automobiles_1.xml": _render_automobile_file(
                generator.many(generator.automobile, 25)
            ),
            "20240102000000_automobiles_2.xml": _render_automobile_file(
                generator.many(generator.automobile, 16)
            )[:-30],
            "20240103000000_automobiles_3.xml": "<automobiles/>",
            "20240104000000_automobiles_4.xml.tmp": _render_automobile_file(
                [automobile("P0", "TMP")]
            ),
        },
    }


def tables() -> dict[str, list[dict]]:
    """Return the rows of every test table, keyed by table name."""
    generator = _RandomRowGenerator()
    tickets = generator.many(generator.ticket, 700) + _stuck_radar_tickets()
    batch_tickets = [
        generator.many(generator.ticket, 30) + tickets[n::40] + [None] for n in range(4)
    ]
    return {
        "tickets": tickets + [ticket(**dict.fromkeys(TICKET_FIELDS))],
        "people": generator.many(generator.person, 40)
        + [person("P0", profession="Police Officer")] * 2,
        "automobiles": generator.many(generator.automobile, 45),
        "ticket_batches": [
            make_batch(1, "2024-03-01 09:00", batch_tickets[0]),
            make_batch(2, "2024-01-01 09:00", batch_tickets[1]),
            make_batch(3, "2024-01-01 09:00", batch_tickets[2]),
            make_batch(4, "2021-01-01 09:00", batch_tickets[3]),
            make_batch(5, "2024-02-01 09:00", []),
            make_batch(6, "2024-02-02 09:00", None),
        ],
        **{name: make_raw_file_rows(contents) for name, contents in files().items()},
    }
