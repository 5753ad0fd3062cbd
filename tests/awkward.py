"""Small tables in which every column is likely to contain edge-case values.

All data is synthetic, including the malformed lines and JSON.
"""

import hashlib
import json
import random
from pathlib import Path

from adweave.functions.identifiers import ID_TYPES
from adweave.sources.ad_log import LOG_COLUMNS
from tests.support import make_log_line, make_log_row, write_dataset

BLANKS = [None, "", " ", "\t", "　"]
FLAGS = [1] * 8 + [0, 2, None]
PRICES = [1500.0, 20.1234, 7.5, -300.0, 0.0, None, float("nan"), float("inf")]
TIMES = [
    *(f"2024-06-10 23:59:{second}" for second in ("00", "29", "30", "45", "59")),
    *(
        "2024-06-11 00:00:00",
        "2024-06-11 00:30:00",
        "2024-06-11 01:00:00",
        "2024-06-11 01:30:01",
    ),
    *(
        "2024-06-12 00:00:00",
        "2024-06-16 12:00:00",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
    ),
]
INVALID_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-06-10 24:00:00",
    "2024-06-10T10:00:00",
]
POSITIONS = [
    ("112.5", "22.5"),
    ("112.5004", "22.5"),
    (" 1.124999e2 ", "22.4999d"),
    ("116.310003", "39.991957"),
    ("73", "3"),
    ("135", "54"),
    ("22.5", "112.5"),
    ("east", "30"),
    (None, ""),
]
COLUMN_VALUES = {
    "sessionid": [f"s{n}" for n in range(25)] + BLANKS,
    "requestmode": [1, 2, 2, 3, 3, 3, 0, None],
    "processnode": [1, 2, 3, 4, 0, None],
    "requestdate": TIMES * 3 + INVALID_TIMES,
    "iseffective": FLAGS,
    "isbilling": FLAGS,
    "isbid": FLAGS,
    "iswin": FLAGS,
    "winprice": PRICES,
    "adpayment": PRICES,
    "bidfloor": PRICES,
    "advertisersid": [1, 2, 0, -1, None],
    "adorderid": [7, 7, 8, -1, 0, None],
    "adcreativeid": [3, 4, None],
    "adplatformproviderid": [1, 2, 0, None],
    "adspacetype": [7, 12, 123, 0, -1, None],
    "adspacetypename": ["banner", "Banner ", *BLANKS],
    "appid": ["video", "video", "news", "nameless", "unlisted", "Video", *BLANKS],
    "appname": ["QelmoTV", "old name", "\U0001f600", "～", *BLANKS],
    "client": [1, 1, 1, 3, 9, None],
    "devicetype": [1, 2, 3, None],
    "provincename": ["北", "南", "a/b", "007", "*", *BLANKS],
    "cityname": ["城", "x=y%", *BLANKS],
    "ispname": ["Telco", "4G", "Other", None],
    "networkmannername": ["Wifi", "WIFI", "4G", "", None],
    "channelid": ["9001", "09001", "9001 ", " ", *BLANKS],
    "keywords": [
        "ab|abc|abcdefgh|abcdefghi|abc|the",
        "|The||   |\U0001f600\U0001f600|\U0001f600ab|",
        "one|two|three|four|five|six",
        "",
        None,
    ],
}


def generate_log_values(n_rows: int, seed: int) -> list[dict]:
    """Generate column values for ``n_rows`` log rows, a third of which share one device."""
    rng = random.Random(seed)
    rows = []
    for index in range(n_rows):
        row = {name: rng.choice(values) for name, values in COLUMN_VALUES.items()}
        row["long"], row["lat"] = rng.choice(POSITIONS)
        row |= {name: rng.choice(BLANKS) for name in ID_TYPES}
        for name in rng.sample(list(ID_TYPES), rng.randrange(3)):
            row[name] = rng.choice(
                ["a", "A", " a", "b:c", "d", "e", "\U0001f600", "～"]
            )
        if index % 3 == 0:
            row |= {"imei": "000000", "mac": f"m{rng.randrange(30)}"}
        rows.append(row)
    digest = hashlib.md5(b"000000").hexdigest()
    return [
        *rows,
        *rows[:5],
        {"imeimd5": digest},
        {"imeimd5": digest.upper(), "client": 2},
    ]


def make_log_rows() -> list[dict]:
    return [
        dict.fromkeys(LOG_COLUMNS),
        *(make_log_row(**values) for values in generate_log_values(300, seed=1)),
    ]


def make_log_lines() -> list[tuple]:
    well_formed = [
        make_log_line(**values) for values in generate_log_values(90, seed=2)
    ]
    malformed = [
        "",
        "," * 84,
        "," * 85,
        ",".join(LOG_COLUMNS),
        well_formed[0][:60],
        well_formed[1] + ",more",
    ]
    lines = [
        *well_formed,
        *malformed,
        make_log_line(requestmode=" 1", adorderid=2**31, winprice="1e999"),
    ]
    return [(index, f"hour-{index % 3}.log", line) for index, line in enumerate(lines)]


def _make_response_body(areas: list, pois: list, status="1") -> str:
    regeocode = {"addressComponent": {"businessAreas": areas}, "pois": pois}
    return json.dumps({"status": status, "regeocode": regeocode})


def make_responses() -> list[tuple]:
    pois = [
        {
            "id": "p1",
            "name": "Inn",
            "type": "stay;;stay;inn|pub",
            "businessarea": "Quay",
        },
        {"id": "p1", "name": [], "type": "stay", "businessarea": "Quay"},
        {"id": "p2", "name": 5, "type": [], "businessarea": []},
        {"id": 3, "type": None, "businessarea": " "},
        {"id": "p4", "businessarea": "市场"},
        {},
        [{"id": "nested", "type": "nested"}],
        '{"id": "quoted", "type": "quoted"}',
        None,
    ]
    valid_body = _make_response_body(
        [{"name": "Quay"}, [], {"name": ""}, {"name": []}, {"name": "Quay"}], pois
    )
    bodies = [
        *(
            valid_body,
            _make_response_body([{"name": "市场"}], pois[:1], status=1),
            _make_response_body([], []),
            _make_response_body([[]], pois),
        ),
        *(
            _make_response_body([{"name": "Lost"}], pois, status)
            for status in ("0", 0, None, "x")
        ),
        *(
            None,
            "",
            "[]",
            "<html>",
            valid_body[:-1],
            valid_body + "}",
            '{"status": 1, "regeocode": {}}',
        ),
    ]
    requested_positions = [POSITIONS[0], *POSITIONS[3:5], *POSITIONS[6:]]
    pairs = [
        (position, body) for position in requested_positions for body in bodies
    ] + [(POSITIONS[1], None)]
    return [(index, *position, body) for index, (position, body) in enumerate(pairs)]


APP_DICTIONARY = [
    "1\tearlier name\t\t\tvideo",
    "2\t澄屿视频\t\t\tvideo\tabout",
    '3\t"岚汀, 快报\t\t\tnews',
    "4\t\t\t\tnameless",
    "5\tno package\t\t\t",
    "6\ttoo short",
    "",
]
DEVICE_DICTIONARY = [
    *("1\tearlier", "1\tDV101\tsurplus", "2\tDV102", "3\t\t", "4\tDV104", "no tab"),
    *("Wifi\tDV201", "4G\tDV202", "NETWORKOTHER\tDV209", "Telco\t\tempty code"),
]
STOP_WORDS = ["the", "the", " one", ""]
PROFILE_CELLS = [
    ("IM: 000000", "2024-06-02", "a,1,b,2,a,3,,0"),
    ("IM: 000000", "2024-06-09", "a,4,b,1,c,007"),
    ("IM: 000000", "2024-06-16", "stale,1"),
    ("IM: gone", "2024-06-02", ""),
    ("IM: gone", "2024-06-09", "a,0"),
    ("IM: gone", "2024-06-16", "a,b,1"),
    ("IM: gone", "2024-06-23", "later,1"),
    ("IM: odd", "2024-06-02", "a,1234567890"),
    ("IM: odd", "2024-06-09", "a,1"),
    ("IM: odd", "2024-02-30", "a,1"),
    ("", "", "a,1,"),
    ("IM: long", "week/1", ",".join(f"tag{n},1" for n in range(5000))),
]
VERTICES = [
    (1, "Ann", 30),
    (2, None, None),
    (3, "", -1),
    (9, "Ann", 0),
    (2**62, "Far", 5),
]
EDGES = [(1, -4, 0), (-4, 2, 0), (2, -4, 0), (3, 3, 0), (2**62, 3, 0), (50, 51, 0)]


def write(output_dir: Path) -> str:
    return write_dataset(
        output_dir,
        ad_log=make_log_rows(),
        ad_log_lines=make_log_lines(),
        app_dict_lines=enumerate(APP_DICTIONARY),
        device_dict_lines=enumerate(DEVICE_DICTIONARY),
        stop_words=enumerate(STOP_WORDS),
        geocode_responses=make_responses(),
        area_cache=[
            ("ws000000", "Pier,, ,Pier,CN9001"),
            ("wx4ew8q6", ""),
            ("WS000002", "Upper"),
        ],
        profile_cells=PROFILE_CELLS,
        graph_vertices=VERTICES,
        graph_edges=EDGES,
    )
