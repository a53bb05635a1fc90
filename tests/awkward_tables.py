"""Small edge-case tables with nulls, ties, duplicates, boundary IDs and malformed text.

All values, including the corrupted lines and files, are synthetic test data.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.support import Records

NAN, INF = math.nan, math.inf
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
DATASETS = ["training", "training", "testing"]
TAGS = ["H1", "H1", "A", "a", "", " A", "Ä", "Ä", "Ａ", "\U0001d400", "it's", "${x}\\"]
KINDS = ["title", "title", "unknown", "unknown", "unknown", "Title", "title ", ""]
PAGES = [1, 1, 1, 2, 3, -4, LONG_MAX]
BAD_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "7d",
    "1f",
    "0x10",
    "1e999",
    "1e",
    "+",
    "--1",
]
BAD_NUMBERS += [".", "1.2.3", "1_0", "١", "1\t", "1 ", "1;2", "1 2", "9" * 400]
# The hour from 02:00 on this day does not exist in North American time zones (DST gap).
START_TIME = datetime(2025, 3, 9, 1, 50)


def generate_edge_case_tables(seed: int = 7) -> dict[str, Records]:
    """Return the generated records, keyed by table name."""
    rng = Random(seed)
    elements = _generate_page_elements(rng)
    return {
        "page_elements": elements,
        "element_lines": _generate_element_lines(rng),
        "feed_lines": _generate_feed_lines(rng),
        "page_texts": _generate_page_texts(rng),
        "score_log": _generate_score_log(
            rng, [element["element_id"] for element in elements]
        ),
        "hvac_readings": _generate_hvac_readings(rng),
        "system_requests": [
            {"request_id": i, "system_info": text}
            for i, text in enumerate(_SHORT_TEXTS)
        ],
        "net_connections": _generate_net_connections(rng),
        "labeled_points": _generate_dense_points(rng, 16),
        "plain_points": _generate_dense_points(rng, 6),
        "sparse_points": _generate_sparse_points(rng),
        "saved_models": _generate_saved_models(rng),
        "documents": [
            {"doc_id": i, "text": text} for i, text in enumerate(_SHORT_TEXTS)
        ],
        "labels": [
            {"doc_id": i, "quality": [0, 1, 1, None, 2][i % 5]} for i in range(2, 20)
        ],
    }


_SHORT_TEXTS = [
    None,
    "",
    " ",
    " \t",
    "1 2",
    "2 1",
    " 1  2 ",
    "1 2",
    "1\x0b2\n",
    "ÄB äb",
    "1 1",
]


def _ids(rng: Random, count: int) -> list[int]:
    """Return unique IDs in random order, some consecutive and some near the 64-bit limits."""
    bases = [
        -LONG_MAX - 1,
        -count // 2,
        2**16 - count // 2,
        2**40 - count // 2,
        LONG_MAX - count,
    ]
    return rng.sample(
        [base + offset for base in bases for offset in range(count)], count
    )


def _random_timestamp(rng: Random) -> datetime:
    offsets = {
        "days": [0, 0, 1, 8, 15],
        "minutes": range(0, 90, 5),
        "microseconds": [0, 0, 1],
    }
    return START_TIME + timedelta(
        **{unit: rng.choice(values) for unit, values in offsets.items()}
    )


def _random_record(rng: Random, null_rate: float, **choices: list) -> dict:
    """Pick a random value for each column, or null with probability `null_rate`."""
    return {
        name: None if rng.random() < null_rate else rng.choice(values)
        for name, values in choices.items()
    }


def _generate_page_elements(rng: Random) -> Records:
    measurements = [-5, 0, 9, 10, INT_MAX]
    return [
        _random_record(rng, 0, element_id=[element_id], page_id=PAGES, dataset=DATASETS)
        | _random_record(
            rng,
            0.04,
            site_id=[1, 1, 2, -3, 10],
            captured_at=[_random_timestamp(rng)],
            tag=TAGS,
            tag_code=[121, 65, 0, 0x1D400, 65 + 0x308],
            x=range(-9, 200),
            y=measurements,
            offset_x=[-1, 0, 15, 65],
            offset_y=[0, 15],
            width=measurements,
            height=measurements,
            text_length=measurements,
            kind=KINDS,
        )
        for element_id in _ids(rng, 400)
    ]


def _build_possibly_malformed_line(
    rng: Random, fields: list[str], separator: str
) -> str:
    """Join the fields into a delimited line, injecting one fault about half of the time."""
    index = rng.randrange(len(fields))
    fault = rng.randrange(14)
    if fault < 4:
        fields[index] = rng.choice(BAD_NUMBERS)
    elif fault == 4:
        fields[index] = rng.choice(["1.0", "2", str(INT_MAX + 1), str(LONG_MAX + 1)])
    elif fault == 5:
        fields = fields[:index]
    elif fault == 6:
        fields.insert(index, "")
    return separator.join(fields)


def _random_integer_strings(rng: Random, count: int) -> list[str]:
    return rng.choices(
        ["0", "15", "15", "+15", " 065 ", "-0", "-1", str(-INT_MAX - 1)], k=count
    )


def _random_number_strings(rng: Random, count: int) -> list[str]:
    return rng.choices(
        ["0", "-0", "1", "+.5", "2.", "-1.25", "1E1", "25e-2", "1e-999"], k=count
    )


def _generate_element_lines(rng: Random) -> Records:
    def generate_line() -> str:
        fields = [
            rng.choice([*TAGS, "a,b"]),
            *_random_integer_strings(rng, 8),
            rng.choice(KINDS),
        ]
        return _build_possibly_malformed_line(rng, fields, ", ")

    lines = [
        _random_record(
            rng, 0, line_id=[line_id], page_id=[1, -4, 70_000], dataset=DATASETS
        )
        | {"line": generate_line()}
        for line_id in _ids(rng, 400)
    ]
    return [*lines[1:], lines[0] | {"page_id": 2, "line": ""}]


def _generate_feed_lines(rng: Random) -> Records:
    def generate_line(feed: str) -> str:
        if feed == "readings":
            date = rng.choice(["3/9/2025", "", "date", "Date", "upDated"])
            return _build_possibly_malformed_line(
                rng, [date, "2:30:00", *_random_integer_strings(rng, 5)], ","
            )
        if feed == "connections":
            outcome = rng.choice(
                [[], [""], ["normal."], ["normal."], ["normal"], ["flood."]]
            )
            categories = rng.choices(["tcp", "TCP", " tcp", ""], k=3)
            return _build_possibly_malformed_line(
                rng,
                [" 1 ", *categories, *_random_number_strings(rng, 37), *outcome],
                ",",
            )
        label = [rng.choice(["0", "1", "1.0", "-0", "10e-1", "-1"])]
        fields = (
            label + _random_number_strings(rng, 16)
            if feed == "labeled_points"
            else _random_number_strings(rng, 6)
        )
        return _build_possibly_malformed_line(rng, fields, " ")

    feeds = ["readings", "connections", "labeled_points", "points"]
    records = [
        _random_record(
            rng,
            0,
            line_id=[i],
            feed=feeds,
            dataset=DATASETS,
            file_name=["a", "A", "a "],
        )
        for i in _ids(rng, 900)
    ]
    return [record | {"line": generate_line(record["feed"])} for record in records]


def _generate_page_texts(rng: Random) -> Records:
    def generate_body() -> str:
        offsets = [
            15,
            15.0,
            "15",
            " 1.5e1 ",
            0,
            -0.0,
            "auto",
            "NaN",
            "15d",
            True,
            [15],
            {"px": 15},
        ]
        texts = ["", 'a "quoted"\n\\ line', "Øre \U0001f600", "x" * 20_000]
        choices = {
            "tag": TAGS,
            "offset_x": offsets,
            "offset_y": offsets,
            "text": texts,
            "Tag": [1],
        }
        field_lists = [
            list(_random_record(rng, 0.05, **choices).items()) for _ in range(40)
        ]
        objects = [
            dict(rng.sample(fields, rng.randint(4, 5))) for fields in field_lists
        ]
        indent = rng.choice([None, 1])
        ensure_ascii = rng.random() < 0.5
        return json.dumps(
            [*objects, *objects[:5], {}], indent=indent, ensure_ascii=ensure_ascii
        )

    obj = '{"tag": "H1", "offset_x": 15, "offset_y": 15, "text": "t"}'
    malformed = [
        None,
        "",
        "null",
        obj,
        f"[{obj}",
        f"[{obj}, 1]",
        f"[{obj}, null]",
        f"[[{obj}]]",
    ]
    malformed += [f"[{obj}] x", f"[{obj}]]", f"[{obj}], [{obj}]", f"[{obj}], []]"]
    malformed += ["[{'tag': 'A'}]"]
    files = [
        {"page_id": page_id, "body": generate_body()}
        for page_id in [*PAGES, 70_000, 99]
    ]
    return [
        *files,
        files[0],
        *({"page_id": 1, "body": text} for text in [*malformed, " [ ] "]),
    ]


def _generate_score_log(rng: Random, element_ids: list[int]) -> Records:
    probabilities = [0.0, 0.07, 0.1, 0.29, 0.3, 0.5, 0.57, 0.58, 0.9, 1.0]
    probabilities += [
        math.nextafter(0.5, 1),
        math.nextafter(0.07, 1),
        None,
        -1.0,
        1.5,
        NAN,
    ]
    rows = [
        _random_record(
            rng,
            0,
            element_id=[*element_ids[:300], 12345],
            model=["b", "B", "a ", "é"],
            scored_at=[START_TIME, _random_timestamp(rng)],
            probability=probabilities,
        )
        for _ in range(2500)
    ]
    base = {"element_id": element_ids[0], "scored_at": START_TIME}
    rare_models = [
        base | {"model": "once", "probability": 0.5},
        base | {"model": "failed"},
    ]
    return [*rows, *rows[:300], *rare_models]


def _generate_hvac_readings(rng: Random) -> Records:
    dates = [
        "3/9/2025",
        "03/09/2025",
        "12/31/2025",
        "2/29/2024",
        "10/10/1582",
        "1/1/0001",
    ]
    dates += [
        "2/29/2025",
        "13/1/2025",
        "0/1/2025",
        "1/1/0000",
        "3/9/25",
        " 3/9/2025",
        "3/9/2025\n",
    ]
    temperatures = [9, 70, 70, 104, -40, INT_MAX, -INT_MAX - 1]
    rows = [
        {"reading_id": reading_id, "received_at": START_TIME}
        | _random_record(
            rng,
            0.04,
            reading_date=dates,
            target_temp=temperatures,
            actual_temp=temperatures,
            system_id=[1, 2, 3, LONG_MAX],
            system_age=[1, 2, -3],
            building_id=[1, 1, 2, -3],
        )
        for reading_id in _ids(rng, 300)
    ]
    return [*rows, *rows[:40], *[rows[0]] * 100]


def _generate_net_connections(rng: Random) -> Records:
    def generate_record(connection_id: int) -> dict:
        features = {
            f"f{i}": rng.choice([0.0, -0.0, 0.5, 1.0, 5e9]) for i in [0, *range(4, 39)]
        }
        features |= {"f39": 1.0, "f40": 0.0}
        if rng.random() < 0.3:
            features[rng.choice(["f0", "f4", "f5"])] = rng.choice(
                [None, NAN, INF, -INF]
            )
        attributes = _random_record(
            rng,
            0.04,
            sensor_id=[1, 1, 2, -3],
            seen_at=[_random_timestamp(rng)],
            protocol=["tcp", "TCP", "udp"],
            service=[*TAGS, f"rare {connection_id % 50}"],
            flag=["OK", "OK ", ""],
            outcome=["normal.", "normal.", "normal.", "normal", "flood.", ""],
        )
        key_fields = {"connection_id": connection_id, "dataset": rng.choice(DATASETS)}
        return key_fields | features | attributes

    return [generate_record(connection_id) for connection_id in _ids(rng, 400)]


_LABELS = [0.0, 0.0, 0.0, 1.0, 1.0, 1.0, None, -1.0, 2.0, NAN]


def _generate_dense_points(rng: Random, size: int) -> Records:
    def generate_features() -> list | None:
        valid = rng.choices([0.0, 0.0, 1.0, 2.0], k=size)
        invalid = [
            None,
            [],
            valid[1:],
            [*valid, 0.0],
            *([*valid[1:], v] for v in (None, NAN, -INF)),
        ]
        edge_cases = [[0.0] * size, [4096.0] * size, *invalid]
        return valid if rng.random() < 0.75 else rng.choice(edge_cases)

    return [
        _random_record(
            rng,
            0,
            point_id=[i],
            dataset=DATASETS,
            label=_LABELS,
            features=[generate_features()],
        )
        for i in _ids(rng, 200)
    ]


def _generate_sparse_points(rng: Random) -> Records:
    def generate_vector() -> dict:
        size = rng.choice([16, 10_000, 10_000, 3])
        count = rng.randrange(4)
        indices = rng.sample([0, 1, size - 1], count)
        entries = rng.choices([1.0, 1.0, 2.0, 0.5, 0.5, 0.0, -0.0, -1.0], k=count)
        faults = [{"vector_size": v} for v in (None, 0, -16)]
        faults += [{"indices": None}, {"entries": None}]
        faults += [
            {"indices": [0, i], "entries": [1.0, 1.0]} for i in (None, -1, 0, size)
        ]
        faults += [
            {"indices": [0], "entries": e}
            for e in ([None], [NAN], [INF], [], [1.0, 1.0])
        ]
        valid = {"vector_size": size, "indices": indices, "entries": entries}
        return valid if rng.random() < 0.75 else valid | rng.choice(faults)

    return [
        _random_record(rng, 0, point_id=[i], dataset=DATASETS, label=_LABELS)
        | generate_vector()
        for i in _ids(rng, 400)
    ]


def generate_skewed_tree(rng: Random, depth: int) -> Records:
    """Return the nodes, in random order, of a decision tree where every split has a leaf child."""
    splits = [
        {"field": f"f{i}", "threshold": t}
        for i in (0, 4, 5, 9)
        for t in (-1e-7, 0.0, 1e22)
    ]
    splits += [{"field": "service", "categories": c} for c in ([], TAGS[4:6], TAGS[6:])]
    nodes = [{"node_id": 2 * depth, "leaf_class": 1.0}]
    for level in range(depth):
        split = rng.choice(splits)
        leaf_id = 2 * level + 1
        next_id = 2 * level + 2
        left, right = (
            (next_id, leaf_id) if split.get("threshold") == 1e22 else (leaf_id, next_id)
        )
        nodes.append(
            {"node_id": 2 * level, "left_id": left, "right_id": right, **split}
        )
        nodes.append({"node_id": leaf_id, "leaf_class": float(level % 2)})
    return rng.sample(nodes, len(nodes))


def _generate_saved_models(rng: Random) -> Records:
    def generate_weights(size: int) -> list[float]:
        return rng.choices([-1.0, -0.5, 0.0, 0.5, 2.0], k=size)

    models = [
        {"kind": "logistic", "weights": generate_weights(16), "intercept": -0.5},
        {"kind": "svm", "weights": generate_weights(16)},
        {"kind": "svm", "weights": generate_weights(10_000), "intercept": 0.25},
        {"kind": "kmeans", "centres": [[0.0] * 6, [2.0] * 6]},
        {
            "kind": "kmeans",
            "centres": [[1.0] * 6, [1.0] * 6, [0.5] * 6, [-9.0] * 6, [4e3] * 6],
        },
        {"kind": "kmeans", "centres": [[-9.0] * 6, [0.0] * 6]},
        *(
            {"kind": "tree", "nodes": generate_skewed_tree(rng, depth)}
            for depth in (0, 3, 12, 40)
        ),
    ]
    defaults = {"intercept": 0.0, "weights": [], "centres": [], "nodes": []}
    model_ids = _ids(rng, len(models))
    return [
        defaults | model | {"model_id": i}
        for i, model in zip(model_ids, models, strict=True)
    ]
