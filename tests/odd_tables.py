"""Generate a small, deliberately dirty test dataset. All values and corruptions are synthetic.

The data is skewed: one vehicle and one group of duplicates each account for about a quarter of
the samples. It also covers dense clusters, rides through those clusters, traffic at the pole and
the date line, and every kind of invalid value.
"""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, person_tag, sample, vehicle_tag
from wheeltrack.schemas import TABLE_SCHEMAS, sample_columns

NAN, INFINITY = math.nan, math.inf
GRID_SIZE = 4

IDS = [
    "1",
    "2",
    "10",
    "7",
    "007",
    "+7",
    "7 ",
    "",
    "a,b",
    'van "3"',
    "véh",
    "🚚",
    "￮",
    "#1",
]
BAD_VALUES = {
    "id": [None],
    "x": [None, NAN, INFINITY, 0.0, 999.0, 6.11],
    "y": [None, NAN, -INFINITY, 0.0, -999.0, 49.62],
    "angle": [None, NAN, -1.0, 360.0, 361.0],
    "speed": [None, NAN, INFINITY, -1.0, 10.0, 10.01, 80.0],
    "pos": [None, NAN, INFINITY, -1.0, 0.0],
    "lane": [None, "", " e0_0", "E0_0", "unlisted", "straße"],
    "time_s": [None, NAN, INFINITY, -1.0, -0.5, -3601.0, 1e12, 86399.999, 16777217.0],
}

EDGE_CASE_CSV_LINES = [
    "id,x,y,angle,speed,pos,lane,time",
    "",
    ",,,,,,,",
    "1,6.1,49.6",
    "1,6.1,49.6,0,0,5,",
    "1,6.1,49.6,0,0,5,e1_0",
    "1,6.1,49.6,0,0,5,,,,",
    "1,6.1,49.6,0,0,5,,,,extra",
    "1,6.1,49.6,0,0,5,e1_0,empty",
    '1,6.1,49.6,0,0,5,e1_0, 1e3 ,extra,"',
    "1,6,1,49,6,0,0,5,e1_0,1001",
    "1,6.1d,0x1p3,0,0,5,e1_0,1002",
    "1,.5,5.,0, NaN,5,e1_0,1003",
    "1,6.1,49.6,0,inf,5,e1_0,1004",
    "1,1e400,49.6,0,0,5,e1_0,1005",
    "1,6.1,49.6,0,0,5,e1_0,2e9",
    "1,6.1,49.6,0,0,5,e1_0,1704067260",
    "1,6.1,49.6,0,0,5,e1_0,1704067261",
    "2147483648,6.1,49.6,0,0,5,e1_0,1",
    "-2147483648,6.1,49.6,0,0,5,e1_0,1",
    "-2147483648,6.2,49.6,0,0,5,e1_0,3",
    "٣,6.1,49.6,0,0,5,e1_0,٣",
    '"a,b","6.1","",0,0,5,"say ""hi""",1',
    '"open,6.1,49.6,0,0,5,e1_0,1',
    '"a"b,6.1,49.6,0,0,5,e1_0,1',
    '1,6.1,49.6,0,0,5,e1_0" signals="8,1006',
]

EDGE_CASE_XML_LINES = [
    "",
    f"<!-- {vehicle_tag('ghost')} -->",
    vehicle_tag("1") + vehicle_tag("escort"),
    person_tag("p1") + vehicle_tag("2"),
    f"\t{vehicle_tag('3')}\t",
    vehicle_tag("a&amp;b"),
    vehicle_tag("a,b"),
    vehicle_tag("Bus A=1"),
    vehicle_tag(" 🚚 ", lane=""),
    vehicle_tag("4").replace('"', "'"),
    vehicle_tag("4").replace("/>", " />"),
    vehicle_tag("4").replace(" slope", ' signals="8" slope'),
    vehicle_tag("4").replace("/>", ' signals="8"/>'),
    vehicle_tag("4").replace(' x="6.100000"', ' x="n/a" X="1"'),
    vehicle_tag("4").replace("0.00", "NaN").replace("5.10", "1e2"),
    vehicle_tag("4").replace(" id=", " ID="),
    vehicle_tag("4").replace("<vehicle", "<Vehicle"),
    vehicle_tag("4").replace(" speed", "\nspeed"),
    f"<container>{vehicle_tag('inside')}</container>",
    "<vehicle/>",
]
MALFORMED_XML_LINES = [
    '<vehicle id="5" x="6.1',
    vehicle_tag("a&b"),
    "<!-- never closed",
    "</other>",
]


def _node_position(node: int) -> tuple[float, float]:
    return 6.1 + node % GRID_SIZE * 0.001, 49.6 + node // GRID_SIZE * 0.0007


def _make_lane(
    edge: str, nodes: tuple[int, int], endpoints: tuple[float, ...], **overrides
) -> dict:
    return {
        "lane": f"{edge}_0",
        "edge": edge,
        "district": [None, "north", "south"][nodes[0] % 3],
        "length_m": 75.0,
        **dict(
            zip(("from_node", "to_node", "x0", "y0", "x1", "y1"), (*nodes, *endpoints))
        ),
        **overrides,
    }


def make_street_grid() -> list[dict]:
    """Build a square grid with a one-way lane in each direction between adjacent junctions."""
    node_pairs = [
        (a, b)
        for a in range(GRID_SIZE**2)
        for b in range(GRID_SIZE**2)
        if abs(a % GRID_SIZE - b % GRID_SIZE) + abs(a // GRID_SIZE - b // GRID_SIZE)
        == 1
    ]
    return [
        _make_lane(f"e{a}to{b}", (a, b), (*_node_position(a), *_node_position(b)))
        for a, b in node_pairs
    ]


def _edge_case_lanes() -> list[dict]:
    return [
        _make_lane(
            ":point", (5, 5), (*_node_position(5), *_node_position(5)), length_m=0.0
        ),
        _make_lane(
            "twin", (0, 1), (*_node_position(0), *_node_position(1)), length_m=-1.0
        ),
        _make_lane("long", (90, 91), (5.0, 49.0, 7.2, 50.2), length_m=INFINITY),
        _make_lane("lost", (92, 93), (NAN, 49.6, 6.1, 49.6), length_m=NAN),
        _make_lane("beyond", (94, 95), (6.1, 49.6, 200.0, 49.6)),
        _make_lane("polar", (96, 97), (-100.0, 89.99995, 100.0, 89.99995)),
        _make_lane("dateline", (98, 99), (179.9999, 0.0, 180.0, 0.001)),
    ]


def simulate_drive(
    rng: random.Random, vehicle_id: str, start_s: int, duration_s: int
) -> list[dict]:
    """Generate valid samples for a random drive through the grid, at eight seconds per lane."""
    lanes = make_street_grid()
    lane, rows = rng.choice(lanes), []
    for second in range(duration_s):
        if second % 8 == 0:
            lane = rng.choice(
                [
                    candidate
                    for candidate in lanes
                    if candidate["from_node"] == lane["to_node"]
                ]
            )
        fraction = (second % 8 + 0.5) / 8
        x, y = (
            lane[f"{axis}0"] + fraction * (lane[f"{axis}1"] - lane[f"{axis}0"])
            for axis in "xy"
        )
        heading = (
            math.degrees(math.atan2(lane["x1"] - lane["x0"], lane["y1"] - lane["y0"]))
            % 360
        )
        location = {
            "x": round(x, 6),
            "y": round(y, 6),
            "angle": heading,
            "lane": lane["lane"],
        }
        rows.append(
            sample(
                vehicle_id, start_s + second, speed=9.3, pos=75 * fraction, **location
            )
        )
    return rows


def _corrupt_samples(rng: random.Random, rows: list[dict]) -> list[dict]:
    corrupted_rows = []
    for row in rows:
        field = rng.choice(list(BAD_VALUES))
        bad_row = {**row, field: rng.choice(BAD_VALUES[field])}
        half_second_row = {**row, "time_s": row["time_s"] + 0.5}
        outcomes = [
            [row],
            [],
            [bad_row],
            [row, row],
            [row, bad_row],
            [row, half_second_row],
        ]
        corrupted_rows += rng.choices(outcomes, [70, 8, 12, 3, 5, 2])[0]
    return corrupted_rows


def _simulate_delivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    def assign_batch_no(time_s: float | None) -> int:
        on_time_batch = (
            int(time_s // 300) if time_s is not None and 0 <= time_s < 2400 else 7
        )
        return on_time_batch + rng.choices([0, 1, 4], [92, 5, 3])[0]

    delivered_rows = [
        {**row, "batch_no": assign_batch_no(row["time_s"])} for row in rows
    ]
    rng.shuffle(delivered_rows)
    return delivered_rows


def _stationary_samples() -> list[dict]:
    stops = [
        ("s299", range(299), {}),
        ("s300", range(300), {"speed": 5.0}),
        ("twice", [*range(150), *range(1000, 1150)], {"x": 6.1012}),
        ("unnamed", range(200, 520), {"x": 6.1024, "lane": None}),
        ("nowhere", range(300), {"x": NAN, "y": None}),
        ("east", range(300), {"x": 179.9999, "y": 0.0}),
        ("west", range(300), {"x": -179.9999, "y": 0.0}),
    ]
    rows = [
        sample(vehicle_id, tick, **overrides)
        for vehicle_id, ticks, overrides in stops
        for tick in ticks
    ]
    return rows + [
        sample("s300", 300, y=49.60002, speed=2.0),
        sample("unnamed", 820, y=49.7, speed=NAN),
        sample("east", 600, x=179.9999, y=0.0),
        sample("arctic", 1, x=170.0, y=90.0, lane=None),
        sample("arctic", 2, x=0.0, y=89.99993, lane="polar_0"),
    ]


def _crowded_samples(
    rng: random.Random, bus_rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Return vehicle and person samples that form spatial hotspots.

    Forty vehicles share each of the bus's first positions, and a separate dense cluster of
    vehicles overlaps with pedestrians.
    """
    vehicles = [{**row, "id": f"c{n}"} for row in bus_rows[:9] for n in range(40)]
    vehicles += [{**row, "id": f"d{n}"} for row in bus_rows[9:12] for n in range(40)]

    def make_jittered_sample(entity_id: str, stddev: float) -> dict:
        x = 6.1 + rng.gauss(0, stddev)
        y = 49.6 + rng.gauss(0, stddev)
        return sample(
            entity_id, 50, x=round(x, 7), y=round(y, 7), pos=float(rng.randrange(20))
        )

    vehicles += [
        make_jittered_sample(f"w{n}", rng.choice([3e-7, 2e-5])) for n in range(200)
    ]
    return vehicles, [make_jittered_sample(f"pw{n}", 8e-5) for n in range(60)]


def _csv_lines(rng: random.Random, vehicles: list[dict]) -> list[tuple]:
    def format_value(value: object) -> str:
        special_values = {
            "None": "",
            "nan": "NaN",
            "inf": "Infinity",
            "-inf": "-Infinity",
        }
        return special_values.get(str(value), str(value))

    lines = [
        ",".join(format_value(row[name]) for name in sample_columns())
        for row in vehicles
    ]
    lines += EDGE_CASE_CSV_LINES + [
        f"5,6.1{'0' * (t % 2)},49.6,0,0,5,e1_0,{t}" for t in range(300)
    ]
    rng.shuffle(lines)
    return [(i % 3 - 1, i // 3 + 1, line) for i, line in enumerate(lines)]


def _make_xml_trace(rng: random.Random, duration_s: int) -> list[str]:
    lines = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        "<fcd-export>",
        vehicle_tag("early"),
    ]
    for second in range(duration_s):
        valid_time = f"{second}.00"
        time = rng.choices(
            [valid_time, f"{second - 1}", "-3.5", "1,5", "soon"], [94, 3, 1, 1, 1]
        )[0]
        if rng.random() < 0.02:
            lines += [f'  <timestep time="{time}"/>', vehicle_tag("stray")]
            continue
        children = [
            vehicle_tag("1"),
            vehicle_tag("2", y=49.6 + second * 1e-4, speed=11.1),
        ]
        children += [person_tag("p1")] * (second % 2)
        children += rng.sample(EDGE_CASE_XML_LINES, rng.choice([0, 0, 1]))
        children += rng.sample(MALFORMED_XML_LINES, rng.random() < 0.04)
        lines += [f'  <timestep time="{time}">', *[f"    {tag}" for tag in children]]
        endings = [["  </timestep>"], ["</timestep>", person_tag("p2")], []]
        lines += rng.choices(endings, [96, 2, 2])[0]
    return "\n".join(lines).split("\n")


def _trace_lines(rng: random.Random) -> list[tuple]:
    inline_timesteps = (
        f'<timestep time="1">{vehicle_tag("1")}</timestep><timestep time="2"/>'
    )
    traces = {
        1: [*_make_xml_trace(rng, 360), "</fcd-export>"],
        2: [
            *_make_xml_trace(rng, 40),
            '  <timestep time="40.00">',
            '    <vehicle id="1" x="6.',
        ],
        -3: [
            inline_timesteps,
            '<timestep time="3" k="v">',
            vehicle_tag("1"),
            "</timestep>",
        ],
        10: ["<fcd-export/>"],
    }
    return [
        (trace_id, line_no, line)
        for trace_id, lines in traces.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    drives = [
        simulate_drive(rng, vehicle_id, rng.randrange(900), 70) for vehicle_id in IDS
    ]
    drives += [simulate_drive(rng, "1", 1400, 30), simulate_drive(rng, "2", 1000, 1)]
    drives += [simulate_drive(rng, "99", start, 800) for start in (0, 0, 300, 1500)]
    bus_rows = simulate_drive(rng, "bus", 100, 120)
    hotspot_vehicles, hotspot_persons = _crowded_samples(rng, bus_rows)
    duplicate_rows = [
        sample("98", 1),
        sample("98", 3, y=49.7),
        *[sample("98", 2, x=6.2, speed=12)] * 3000,
    ]
    moving_rows = _corrupt_samples(rng, [row for rows in drives for row in rows])
    vehicles = _simulate_delivery(
        rng,
        moving_rows
        + bus_rows
        + hotspot_vehicles
        + duplicate_rows
        + _stationary_samples(),
    )

    rides = [
        bus_rows[:9],
        bus_rows[:10],
        bus_rows[:13],
        bus_rows[10:25] + bus_rows[84:99],
        bus_rows[10:25] + bus_rows[85:99],
    ]
    persons = [{**row, "id": f"p{n}"} for n, rows in enumerate(rides) for row in rows]
    persons += _corrupt_samples(
        rng, [{**row, "id": f"p{row['id']}"} for row in drives[2] + drives[4]]
    )
    persons += [sample("waiting", tick) for tick in range(300)] + hotspot_persons
    persons += [
        sample("sailor", 5, x=-180.0, y=0.0),
        sample("skier", 2, x=120.0, y=89.99999),
    ]
    persons = _simulate_delivery(rng, [{**row, "edge": row["lane"]} for row in persons])

    resent_rows = _corrupt_samples(
        rng, drives[0][:40] * 2 + drives[1][10:30] + simulate_drive(rng, "new", 7200, 9)
    )
    resent_rows += duplicate_rows[-2:]
    rng.shuffle(resent_rows)
    tables = {
        "vehicle_samples": vehicles,
        "person_samples": persons,
        "vehicle_resends": [
            {**row, "resend_id": i} for i, row in enumerate(resent_rows)
        ],
        "road_lanes": make_street_grid() + _edge_case_lanes(),
        "vehicle_csv_lines": _csv_lines(rng, vehicles),
        "trace_lines": _trace_lines(rng),
    }
    for name, rows in tables.items():
        table = make_arrow_table(rows, TABLE_SCHEMAS[name])
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=2000)
    return str(output_dir)
