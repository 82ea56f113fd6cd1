"""Small input tables of edge cases and dirty data, generated with a fixed seed.

Names and corrupt lines are synthetic. The data is skewed: a third of the rows share one agent, team, id,
upload or time. Values come from short lists, so ties and rounding midpoints are common.
"""

import random
from datetime import date, timedelta

from gradewell.schema import EVALUATION_COLUMNS
from gradewell.storage.keyed import IDS_PER_RANGE
from tests.support import NOON

HEADER = (
    "Evaluation_ID,Date,Agent,Team,Supervisor,Process,Evaluation_Score,Errors,Critical_Error,"
    "Customer_Satisfaction,Resolution_Time_Min,Status"
)

# The last two sort differently by code point than in UTF-16.
_AGENTS = [
    "",
    "Nan",
    "Zed",
    "zed",
    "Éva",
    "O'Hara, Jr.",
    "Ыла",
    *(f"Agent {n}" for n in range(22)),
    "Ａki",
    "𝒜ki",
]
_TEAMS = ["North", "north", "", "Nan", "Süd"]
_PROCESSES = ["Billing", "2Nd-Line", '"Gold" Line', "", "Note, " * 600]

_DIRTY_RAW_VALUES = {
    "eval_date": [
        "2026-02-30",
        "2024-02-29",
        "2026-3-5",
        " 2026-03-05",
        "2026-03-05\n",
        "2026-03",
        "0000-01-01",
        "",
    ],
    "agent": [
        "  ADA vell\t",
        "\xa0ada vell ",
        "d'ORVA 2nd-line",
        " ",
        "ÉVA  MAY",
        "mcDonald ⅷ",
    ],
    "team": ["NORTH ", "　süd\x85"],
    "supervisor": ["", "unknown"],
    "process": ["billing", "Billing\n", "2nd  line", "Gold Line", "?"],
    "evaluation_score": [-0.25, 0.0, 100.25],
    "errors": [-1, 2**40],
    "critical_error": ["YES", " yes\xa0", "Y", ""],
    "customer_satisfaction": [0.75, 10.0, None, None],
    "resolution_time_min": [0.0, -3.5],
    "status": ["PASS", "\tPass", "Pending"],
}

_EDGE_CASE_FIELDS = [
    "NA",
    '"N/A"',
    " NA",
    "#N/A N/A",
    '""',
    '""""',
    '"a,""b"""',
    '"open',
    'in"side',
    '"closed"on',
    "back\\slash",
    " 12 ",
    "+7",
    "-0",
    "007",
    "1.",
    ".5",
    "1e2",
    "1E-2",
    "1e999",
    "91%",
    "0x10",
    "1d",
    "Infinity",
    "\t3",
    "٣",
    "3.0",
    "9223372036854775807",
    "9223372036854775808",
    '"4.25"',
]


def tables():
    """Generate the rows of all five input tables."""
    rng = random.Random(7)
    evaluations = [
        _make_stored_row(rng) | {"evaluation_id": _maybe_null(rng, _make_id(index))}
        for index in range(3000)
    ]
    raw = _make_raw_rows(rng)
    return {
        "evaluations": evaluations + _make_edge_case_evaluations(),
        "evaluations_raw": raw,
        "evaluation_updates": _make_updates(rng),
        "export_lines": _make_export_lines(rng, raw[:600]),
        "dashboard_slicers": [_make_slicer(rng) for _ in range(40)],
    }


def make_null_tables():
    """Return tables in which only the required columns are populated."""
    null_values = dict.fromkeys(
        [
            "eval_date",
            "evaluation_score",
            "errors",
            "customer_satisfaction",
            "resolution_time_min",
        ]
    )
    return {
        "evaluations": [null_values | {"evaluation_id": None}, *[null_values] * 40],
        "evaluations_raw": [dict.fromkeys(EVALUATION_COLUMNS)] * 3,
        "evaluation_updates": [null_values] * 5,
        "export_lines": [{"line_text": ","}],
        "dashboard_slicers": [{}, {"date_to": date(2025, 1, 1)}],
    }


def _make_id(index):
    return (index % 3 - 1) * 2**60 + (index % 5) * IDS_PER_RANGE + index


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _skewed_choice(rng, hot_value, choices):
    return hot_value if rng.random() < 1 / 3 else rng.choice(choices)


def _make_stored_row(rng):
    agent = _skewed_choice(rng, "Virtual Assistant", _AGENTS)
    team_index = (
        rng.randrange(len(_TEAMS))
        if agent not in _AGENTS or rng.random() < 0.1
        else _AGENTS.index(agent)
    )
    return {
        "eval_date": _maybe_null(
            rng, date(2024, 11, 20) + timedelta(_skewed_choice(rng, 41, range(130)))
        ),
        "agent": agent,
        "team": _TEAMS[team_index % len(_TEAMS)],
        "supervisor": ["Sam Orr", "Unknown", ""][team_index % 3],
        "process": _skewed_choice(rng, "Billing", _PROCESSES),
        "evaluation_score": _maybe_null(
            rng,
            rng.choices([20.0, 74.75, 80.0, 85.0, 90.0, 95.25], [1, 9, 9, 30, 20, 9])[
                0
            ],
        ),
        "errors": _maybe_null(rng, rng.choice([0, 0, 1, 2, 3, 50, -1])),
        "critical_error": rng.choices(["No", "Yes", "Nan"], [95, 3, 2])[0],
        "customer_satisfaction": _maybe_null(
            rng, rng.choice([1.25, 3.75, 4.0, 4.25, 4.75, 5.0])
        ),
        "resolution_time_min": _maybe_null(
            rng,
            _skewed_choice(
                rng, 5.0, [0.05, 10.705, 2.675, round(rng.uniform(1, 60), 4)]
            ),
        ),
        "status": rng.choices(["Pass", "Fail", "Void"], [85, 13, 2])[0],
        "data_valid": rng.random() < 0.93,
    }


def _make_edge_case_evaluations():
    null_measures = dict.fromkeys(
        ["evaluation_score", "errors", "customer_satisfaction", "resolution_time_min"]
    )
    tied_rows = [
        {"agent": name, "team": "Twins", "evaluation_score": 84.0}
        for name in ("Twin A", "Twin B")
    ] * 30
    rows = [
        {
            "agent": "Unscored",
            "team": "Unscored",
            "process": "Unscored",
            **null_measures,
        },
        *tied_rows,
    ]
    return [row | {"evaluation_id": 10**9 + index} for index, row in enumerate(rows)]


def _make_raw_rows(rng):
    rows = []
    for _ in range(1800):
        row = _make_stored_row(rng) | {
            "evaluation_id": _skewed_choice(
                rng, rng.choice([0, None]), [_make_id(rng.randrange(4000))]
            )
        }
        row["eval_date"] = row["eval_date"] and row["eval_date"].isoformat()
        for column, dirty_values in _DIRTY_RAW_VALUES.items():
            if rng.random() < 0.04:
                row[column] = rng.choice([None, *dirty_values])
        rows += [row] * rng.choices([1, 2, 3], [90, 7, 3])[0]
    return [
        {
            **row,
            "ingest_seq": ingest_seq,
            "batch_id": _skewed_choice(rng, 0, range(100)),
            "received_at": NOON
            + timedelta(days=0 if ingest_seq % 4 else 300, seconds=ingest_seq),
        }
        for row, ingest_seq in zip(rows, rng.sample(range(10**6), len(rows)))
    ]


def _make_updates(rng):
    updates = [
        _make_stored_row(rng)
        | {
            "update_id": update_id,
            "evaluation_id": _make_id(_skewed_choice(rng, 17, range(2800, 3200))),
            "changed_at": NOON + timedelta(hours=rng.randrange(4)),
        }
        for update_id in range(500)
    ]
    return rng.sample(updates + updates[:40], k=540)


def _make_export_lines(rng, raw):
    texts = [
        HEADER,
        f"\N{BYTE ORDER MARK}{HEADER}\r",
        "",
        "\r",
        " ",
        "," * 11,
        "," * 12,
        "Evaluation_ID",
    ] * 3
    swapped = HEADER.replace("Agent,Team", "Team,Agent")
    renamed = HEADER.replace("Date", "date")
    texts += [
        swapped,
        renamed,
        f'"{HEADER.replace(",", '","')}"',
        f"Note,{HEADER},Team",
        f'{HEADER},"',
        "Team,Team",
    ]
    texts += ['\N{BYTE ORDER MARK}"Status",Errors\r', "Evaluation_ID,"]
    for row in raw:
        fields = [_format_csv_field(row[column]) for column in EVALUATION_COLUMNS]
        if rng.random() < 0.4:
            fields[rng.choice([0, 1, 2, 5, 6, 8, 9, 11])] = rng.choice(
                _EDGE_CASE_FIELDS
            )
        output_fields = (fields + ["extra"])[: rng.choices([12, 13, 7], [92, 4, 4])[0]]
        texts.append(",".join(output_fields) + rng.choice(["", "", "\r"]))
    rng.shuffle(texts)
    lines = [
        {"file_name": f"{n // 50}.csv", "line_no": n % 50 + 1, "line_text": text}
        for n, text in enumerate(texts)
    ]
    return [*lines, {"file_name": "only header.csv", "line_no": 1, "line_text": HEADER}]


def _format_csv_field(value):
    text = "" if value is None else str(value).replace("\n", "")
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def _make_slicer(rng):
    dates = [None, None, date(2024, 12, 1), date(2024, 12, 31), date(2025, 2, 1)]
    return {
        "date_from": rng.choice(dates),
        "date_to": rng.choice(dates),
        "teams": rng.choice(
            [None, [], [None], ["North", "North", None], ["", "Süd"], ["Nowhere"]]
        ),
        "supervisor": rng.choice([None, None, None, "", "Unknown"]),
        "process": rng.choice([None, None, None, "Billing", ""]),
    }
