"""Generate small input tables by sampling edge-case values.

All data is synthetic, including the malformed documents. The tables satisfy only the invariants
the library relies on: non-null ids, unique keys, and duplicates that match in every column.
"""

import json
import random
from datetime import date, datetime, timedelta

from regionflow.functions.markup import DEFAULT_LAYOUT

NAN, INFINITY = float("nan"), float("inf")

STATES = ["Arn", "Bel, the Isle", "Cûr", "D'or", "Eke", "～Fen", "\U0001f30aGulf"]
STATE_VARIANTS = [
    *STATES * 3,
    None,
    "",
    " Arn",
    "arn",
    "Ar",
    "Cu\u0302r",
    "NA",
    'Q"t\\',
    "two\nlines",
]
REASONS = [
    "Work",
    "work",
    "BUSINESS",
    "Work/Employment",
    "employment",
    " work",
    "Study",
    "",
    None,
]
TITLES = [
    "Clerk",
    "clerk ",
    "Night Clerk",
    "Welder",
    "WELDER",
    "",
    None,
    "NA",
    "#1",
    "a\r\nb",
]
TITLES += [
    'say "hi"',
    "back\\slash\\",
    '\\"',
    " ",
    "\t",
    "\r",
    "\ufeffmark",
    "Ü \U0001f600",
    '""',
]
COMPANIES = [
    "Acme",
    " acme ",
    "ACME\t",
    "Éclair",
    "éclair",
    "B, Ltd",
    "C",
    "D",
    "E",
    "",
    " ",
    None,
]
SECTORS = ["Office", "Office", "Trades", "Care", "Other", "", None]
LOCATIONS = [f"Town {number}" for number in range(14)] + ["", None]
SALARIES = [
    (100.0, 200.0),
    (150.0, 150.0),
    (1e-3, 1e21),
    (250.5, 900.25),
    (300.0, 100.0),
]
SALARIES += [
    (0.0, 0.0),
    (None, 5.0),
    (5.0, None),
    (-1.0, 5.0),
    (NAN, NAN),
    (1.0, INFINITY),
]
CREATED_VALUES = [
    "2026-03-04T10:22:31Z",
    "2026-01-01",
    "2026-02-30",
    "2026-3-4",
    " 2026-03-04",
    "",
    None,
]
CREATED_VALUES += [
    "2027-01-01 later",
    "٢٠٢٦-03-04",
    "1582-10-10",
    "2026-04-10x",
    "yesterday",
]
PERSON_COUNTS = [
    None,
    0,
    -7,
    1,
    2,
    3,
    40,
    40,
    500,
    299_999,
    300_000,
    1_000_000,
    5_000_000_000,
]

# The first timestamp falls in the DST gap (02:00 to 03:00) of the test session's time zone.
BASE_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 18, 29, 59, 999_999),
]
BASE_TIMESTAMPS += [
    datetime(2026, 3, 8, 18, 30),
    datetime(2026, 4, 12),
    datetime(2026, 4, 19, 20, 30),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(days=1),
]
TIME_OFFSETS += [
    timedelta(hours=72),
    timedelta(hours=72, microseconds=1),
    timedelta(days=7),
]

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '"text"',
    "<html>",
    '{"results": [{}',
]
INVALID_JSON_OBJECTS += [
    '{"results": [{}]} trailing',
    "{} {}",
    "{'results': [{}]}",
    "{},2",
    "{}]",
]
MIXED_TYPE_VALUES = [
    None,
    True,
    12,
    12.0,
    12.5,
    -3,
    "12",
    "",
    [],
    {},
    ["x"],
    {"label": 1},
]
REPORT_STATE_NAMES = [*STATES, "</script>", "$1 \\", "Live · Updated 01 Jan 2020"]
REPORT_STATE_NAMES += [DEFAULT_LAYOUT.end_marker, DEFAULT_LAYOUT.initial_badge]

HEADER = "State Of Last Residence, state of enumeration ,PERSONS"
CENSUS_FILES = [
    f"{HEADER}\nArn,Eke,5\nArn,Eke,5\n\nEke,Arn, 12.0 \nNA,Arn,-3\nArn\n",
    f'\ufeff{HEADER}\r\n"Bel, the Isle","two\r\nlines","7"\r\n"say ""hi""","","N/A"\r\n',
    f"\n\n{HEADER},Reason For Migration,Males\nArn,Cûr,1,WORK,x\nArn,Cûr,2, work,1\nArn,Cûr,4,,",
    f"Females,{HEADER},reason for migration\n3.0,Eke,Eke,9223372036854775807,business",
    f'{HEADER}\n5" nail,Arn,+4\n,,\n \n',
    HEADER,
    None,
    "",
    "\ufeff\r\n\r\n",
    f'{HEADER}\nArn,"Eke,5\n',
    f"{HEADER}\nArn,Eke,5,\n",
    f"{HEADER},Persons\nArn,Eke,5,5\n",
    "state of  last residence,state of enumeration,persons\nArn,Eke,5\n",
    f'{HEADER},Reason for migration\nArn,Eke,"1,200",Study\n',
    f"{HEADER}\nArn,Eke,12.5\n",
    f"{HEADER}\nArn,Eke,9223372036854775808\n",
]

PAGE_FRAGMENTS = [
    DEFAULT_LAYOUT.start_marker,
    DEFAULT_LAYOUT.end_marker,
    *DEFAULT_LAYOUT.anchors,
]
PAGE_FRAGMENTS += [
    "</SCRIPT>",
    "\r\n",
    "\U0001f5fa $2 \\",
    DEFAULT_LAYOUT.initial_badge,
]
BADGE_DATES = [
    "09 Jan 2026",
    "31 Feb 2026",
    "30 Apr 20260",
    "01 MAY 2026",
    "٠٩ Mär ٢٠٢٦",
    "9 Jan",
]
PAGE_FRAGMENTS += [f"Live · Updated {badge_date}" for badge_date in BADGE_DATES]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    draw = random.Random(seed)
    return {
        "api_pages": _random_api_pages(draw),
        "census_files": [
            {"file_id": file_id, "received_at": BASE_TIMESTAMPS[0], "content": content}
            for file_id, content in enumerate(CENSUS_FILES)
        ],
        "dashboard_pages": [_random_page(draw, page_id) for page_id in range(120)],
        "fallback_postings": [_random_posting(draw) for _ in range(15)],
        "fallback_routes": [
            {"origin": draw.choice(STATES), "destination": "Arn", "persons": persons}
            for persons in PERSON_COUNTS[1:]
        ],
        "job_postings": _with_duplicates(
            draw, [_random_sighting(draw, index) for index in range(700)]
        ),
        "migration_records": _with_duplicates(
            draw, [_random_move(draw) for _ in range(500)]
        ),
        "refresh_runs": [_random_run(draw, run_id) for run_id in range(24)],
        "report_files": [
            _random_report_file(draw, report_id) for report_id in range(90)
        ],
        "search_states": [
            {"state": state, "requested": state != "Eke", **_random_map_point(draw)}
            for state in STATES
        ],
        "towns": [_random_town(draw, town_id) for town_id in range(-2, 36)],
    }


def _with_duplicates(draw: random.Random, records: list[dict]) -> list[dict]:
    all_records = records + draw.choices(records, k=len(records) // 5)
    return draw.sample(all_records, len(all_records))


def _random_timestamp(draw: random.Random) -> datetime:
    return draw.choice(BASE_TIMESTAMPS) + draw.choice(TIME_OFFSETS)


def _random_posting(draw: random.Random) -> dict:
    salary_min, salary_max = draw.choice(SALARIES)
    return {
        "title": draw.choice(TITLES),
        "company": draw.choice(COMPANIES),
        "location": draw.choice(LOCATIONS),
        "state": draw.choice(STATE_VARIANTS),
        "category": draw.choice(SECTORS),
        "salary_min": salary_min,
        "salary_max": salary_max,
        "created": draw.choice(CREATED_VALUES),
        "url": draw.choice(
            [None, "", "ad/busy", "ad/BUSY", *[f"ad/{draw.randrange(150)}"] * 8]
        ),
    }


def _random_sighting(draw: random.Random, index: int) -> dict:
    # Limit the number of distinct postings so that the same ad often recurs unchanged.
    posting = _random_posting(random.Random(draw.randrange(300)))
    fetched_at = _random_timestamp(draw)
    landed_at = fetched_at + draw.choice(TIME_OFFSETS)
    return {
        **posting,
        "sighting_id": index - 5,
        "fetched_at": fetched_at,
        "landed_at": landed_at,
    }


def _random_move(draw: random.Random) -> dict:
    origin = draw.randrange(-2, 40)
    return {
        "state_of_last_residence": draw.choice(STATE_VARIANTS),
        "state_of_enumeration": draw.choice(STATE_VARIANTS),
        "reason_for_migration": draw.choice(REASONS),
        "persons": draw.choice(PERSON_COUNTS),
        "males": draw.choice(PERSON_COUNTS[:6]),
        "females": draw.choice(PERSON_COUNTS[:6]),
        "origin_town_id": draw.choice([None, *[origin] * 9]),
        "dest_town_id": draw.choice(
            [None, 0, origin, origin + 1, origin // 2, draw.randrange(40)]
        ),
        "received_on": draw.choice(
            [date(2026, 3, 9), date(2026, 4, 12), date(2026, 4, 13)]
        ),
    }


def _random_map_point(draw: random.Random) -> dict:
    x_values = [0.0, 0.0, 30.0, 30.0, -25.0, -0.5, 250.0, 1000.0, None, NAN, INFINITY]
    return {
        "map_x": draw.choice(x_values),
        "map_y": draw.choice([0.0, 0.0, 0.0, 40.0, 7.5, None]),
    }


def _random_town(draw: random.Random, town_id: int) -> dict:
    return {
        "town_id": town_id,
        "location": draw.choice(LOCATIONS),
        "state": draw.choice(STATES),
        "population": draw.choice([None, 0, *draw.sample(range(1, 90_000), 8)]),
        **_random_map_point(draw),
    }


def _random_run(draw: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "site_id": draw.randrange(9),
        "started_at": draw.choice(BASE_TIMESTAMPS[:3]),
        "has_credentials": run_id % 3 > 0,
        "file_id": draw.choice(
            [None, 99, draw.randrange(6), draw.randrange(len(CENSUS_FILES))]
        ),
    }


def _corrupt_fields(draw: random.Random, fields: dict) -> dict:
    """Randomly drop some fields and replace others with values of arbitrary types."""
    retained_fields = {
        key: value for key, value in fields.items() if draw.random() < 0.9
    }
    return {
        key: value if draw.random() < 0.85 else draw.choice(MIXED_TYPE_VALUES)
        for key, value in retained_fields.items()
    }


def _random_entries(draw: random.Random, entry_factory) -> list:
    return [
        (
            _corrupt_fields(draw, entry_factory(draw))
            if draw.random() < 0.9
            else draw.choice(MIXED_TYPE_VALUES)
        )
        for _ in range(draw.choice([0, 1, 2, 2, 3, 3, 4, 4, 5, 6]))
    ]


def _random_json_body(draw: random.Random, payload: dict) -> str | None:
    if draw.random() < 0.12:
        return draw.choice(INVALID_JSON_OBJECTS)
    text = json.dumps(
        payload, indent=draw.choice([None, 2]), ensure_ascii=draw.random() < 0.5
    )
    return draw.choice([text, f" {text}\n"])


def _random_board_result(draw: random.Random) -> dict:
    return {
        "title": draw.choice(TITLES),
        "company": _corrupt_fields(draw, {"display_name": draw.choice(COMPANIES)}),
        "location": _corrupt_fields(draw, {"display_name": draw.choice(LOCATIONS)}),
        "category": _corrupt_fields(draw, {"label": draw.choice(SECTORS)}),
        "salary_min": draw.choice([100, 0.1, 1e21, -5]),
        "salary_max": draw.choice([200, 123456.789]),
        "created": draw.choice(CREATED_VALUES),
        "redirect_url": f"ad/{draw.randrange(9)}",
    }


def _random_api_pages(draw: random.Random) -> list[dict]:
    def random_response() -> dict:
        payload = {"count": 9, "results": _random_entries(draw, _random_board_result)}
        return {
            "fetched_at": draw.choice(BASE_TIMESTAMPS[:3])
            + draw.choice(TIME_OFFSETS[:4]),
            "status": draw.choice([*[200] * 30, 399, None, 400, 429, 503]),
            "body": _random_json_body(
                draw, _corrupt_fields(draw, payload) if draw.random() < 0.2 else payload
            ),
        }

    pages = [
        {"run_id": run_id, "state": state, "page": page, **random_response()}
        for run_id in [*range(16), 77]
        for state in [*STATES, "arn"]
        for page in range(draw.choice([0, 1]), draw.choice([1, 3, 7, 7]))
        if draw.random() < 0.95
    ]
    return _with_duplicates(draw, pages)


def _random_flow_entry(draw: random.Random) -> dict:
    return {
        "origin": draw.choice(REPORT_STATE_NAMES[:2]),
        "destination": draw.choice(REPORT_STATE_NAMES),
        "migrants": draw.choice([5, 5, 7.0, 5_000_000_000]),
        "dest_job_openings": 3,
        "origin_job_openings": 12.0,
        "migration_pressure": draw.choice([1.25, 2, 12345678.9]),
        "volume_category": "low",
    }


def _random_count_entry(draw: random.Random) -> dict:
    return {
        "state": draw.choice(REPORT_STATE_NAMES),
        "category": "Care",
        "count": draw.randrange(9),
    }


def _random_report_file(draw: random.Random, report_id: int) -> dict:
    flows = _random_entries(draw, _random_flow_entry)
    summary = {
        "total_job_openings": 8,
        "total_migration_routes": len(flows),
        "total_migrants": 5 * len(flows),
        "states_covered": float(len(flows)),
    }
    payload = {
        "generated_at": "2026-03-08T02:30:00",
        "summary": _corrupt_fields(draw, summary),
        "migration_flows": flows,
        "job_openings_by_state": _random_entries(draw, _random_count_entry),
    }
    return {
        "report_id": report_id,
        "site_id": draw.randrange(1, 14),
        "saved_at": _random_timestamp(draw),
        "body": _random_json_body(draw, _corrupt_fields(draw, payload)),
    }


def _random_page(draw: random.Random, page_id: int) -> dict:
    html = "<p>".join(draw.choices(PAGE_FRAGMENTS, k=draw.randrange(12)))
    return {
        "page_id": page_id,
        "site_id": draw.randrange(14),
        "html": html if page_id % 20 else None,
    }
