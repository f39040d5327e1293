"""Small input tables that cover many edge cases.

All data here, including the malformed JSON, is synthetic. Values are sampled from small pools so
that nulls, ties, duplicates and ids that collide after cleaning frequently occur together.
"""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from refinery.schemas import DATASET_SCHEMAS, INPUT_TABLES

BUSINESS_IDS = [
    None,
    "",
    "--",
    "b-1",
    "b_1",
    " b1 ",
    "B1",
    *(f"b{n}" for n in range(2, 22)),
]
USER_IDS = [
    None,
    "",
    "_",
    "u-1",
    "u1",
    '"u1"',
    "None",
    *(f"u{n}" for n in range(2, 14)),
]
REVIEW_IDS = [None, "", "r-1", "r_1", *(f"r{n}" for n in range(2, 90))]
STARS = [1.0, 2.0, 3.0, 4.0, 4.5, 5.0] * 4 + [None, -1.0, 0.0, 50.0]
COUNTS = [0, 1, 2, 3] * 9 + [None, -2, 2**31 - 1, 2**31, -(2**40)]
VALID_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "2020-02-29 00:00:00",
    "2021-03-14 02:30:00",
    "2021-03-31 23:59:59",
    "2022-12-31 23:59:59",
    "2023-01-01 00:00:00",
    "2024-01-07 23:59:59",
    "2024-01-15 00:00:00",
    "2024-01-25 12:00:00",
]
INVALID_TIMESTAMPS = [
    "",
    "2021-02-30 10:00:00",
    "2021-01-01",
    "2021-1-01 10:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01 10:00:00\n",
]
TIMESTAMPS = [*VALID_TIMESTAMPS * 4, *INVALID_TIMESTAMPS, None]
TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "The AND the",
    "  Don't  miss the Soup!\n",
    "soup\x0bsoup\x0cbread\rbutter",
    "Crêpe İstanbul Kelvin 🙂 東京 inn",
    "good bread " * 20,
]
CATEGORIES = [
    None,
    "",
    "Tea",
    "Tea, Tea",
    "Tea,Bread",
    "Tea & Co, Bread, ",
    "Café, tea",
    "Bread, Tea",
]
HOURS = [
    None,
    "",
    "{}",
    "soon",
    '{"Monday":"8:0-9:0","sunday":"x"}',
    '{"Friday":{"a":[1]},"Sunday":7}',
    '{"Monday":"8:0",',
]
DELIVERY_DATES = [
    date(2023, 12, 25),
    date(2024, 1, 1),
    *[date(2024, 1, 15), date(2024, 1, 22)] * 3,
]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "42",
    '"text"',
    "plain words",
    '[{"business_id":"b1"}]',
    '{"business_id":"b1"',
    '{"business_id":"b1"} and more',
    '{"business_id":"b1"}{"business_id":"b2"}',
    '{"business_id":"b1"},{"business_id":"b2"}',
    '{"business_id":"b1"}]}',
    '{"business_id":"b1"}],"closed":true}',
    '{"business_id":"b1"}],"other":[1',
    '{"business_id":"b1"}],"items":[{"business_id":"b2"}',
    "{'business_id':'b1'}",
    '{"business_id":"b1",}',
    '{"unknown":NaN}',
    '{"unknown":"\\q"}',
    '{"unknown":01}',
]
EDGE_CASE_LINES = [
    "{}",
    ' {"business_id":"b1","user_id":"u1"}\r',
    '{"business_id":7,"user_id":true,"date":{"a":[1,"x"]},"name":1.5,"postal_code":1234}',
    '{"Business_id":"b1","Stars":4,"Review_count":3}',
    '{"stars":2,"Stars":4,"review_count":null,"Review_count":3}',
    '{"Stars":"4"}',
    '{"stars":"4","average_stars":"NaN","compliment_count":""}',
    '{"useful":1.0,"review_count":1e2,"compliment_count":2.5}',
    '{"useful":9223372036854775808,"is_open":9223372036854775807,"compliment_count":-9223372036854775808}',
    '{"stars":"many","stars":3,"fans":[1],"fans":2,"compliment_count":{},"compliment_count":null}',
    '{"stars":3,"stars":"3","fans":2,"fans":99999999999999999999,"date":"a","date":"b"}',
    '{"attributes":"None"}',
    '{"attributes":[],"attributes":{"ByAppointmentOnly":true,"other":1}}',
    '{"text":"one\\ntwo \\u00e9 \\"quoted\\" \\\\","a \\"b\\"":{"k":1,"k":2},"closed":false,"_corrupt":"x"}',
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted fields are null."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_export(folder: Path, files: dict[str, list[str]]) -> str:
    """Write export files from a mapping of relative paths to lines."""
    for relative_path, lines in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_delimited_string(
        items: list, separators: tuple[str, ...] = (", ", ", ", ",")
    ) -> str | None:
        sampled = [
            item for item in rng.choices(items, k=rng.randint(0, 4)) if item is not None
        ]
        return None if rng.random() < 0.1 else choice(separators).join(sampled)

    def generate_value(dataset: str, field: str):
        match field:
            case "business_id":
                return choice(
                    BUSINESS_IDS[
                        : 12 if dataset == "review" and rng.random() < 0.95 else None
                    ]
                )
            case "user_id":
                return choice(USER_IDS)
            case "review_id":
                return choice(REVIEW_IDS)
            case "stars" | "average_stars":
                return choice(STARS)
            case "latitude" | "longitude":
                return choice([None, 0.0, -0.0, -70.5])
            case "date" if dataset == "checkin":
                return generate_delimited_string(TIMESTAMPS)
            case "date" | "member_since":
                return choice(TIMESTAMPS)
            case "text":
                return choice(TEXTS)
            case "name" | "address" | "city" | "state" | "postal_code":
                return choice(
                    [None, "", "St. Ö", "St", "st"] if rng.random() < 0.3 else ["St"]
                )
            case "attributes":
                return choice(
                    [
                        None,
                        {
                            "ByAppointmentOnly": choice(
                                [None, "", "None", " FALSE\t", "Y", "1", "\x01no"]
                            )
                        },
                    ]
                )
            case "categories":
                return choice(CATEGORIES)
            case "hours":
                return choice(HOURS)
            case "elite":
                return generate_delimited_string(
                    ["2018", "2019", " 0020 ", "20", "None", "", "٢٠١٨", "2018\t"]
                )
            case "friends":
                return generate_delimited_string(
                    USER_IDS + [f"f{n}" for n in range(40)]
                )
        return choice(COUNTS)

    def generate_records(dataset: str, count: int) -> list[dict]:
        rows = [
            {
                field: generate_value(dataset, field)
                for field in DATASET_SCHEMAS[dataset].names
            }
            for _ in range(count)
        ]
        key = "user_id" if dataset == "user" else "business_id"
        padded_rows = [
            row | {key: f" {row[key]}"}
            for row in rng.sample(rows, 3)
            if row[key] is not None
        ]
        return [*rows, *rng.sample(rows, 3), *padded_rows, dict.fromkeys(rows[0])]

    def generate_updates(dataset: str, count: int) -> list[dict]:
        rows = generate_records(dataset, count) + rng.choices(
            tables[f"{dataset}_raw"], k=count // 2
        )
        rng.shuffle(rows)
        return [
            row | {"update_id": n - 5, "batch_date": choice(DELIVERY_DATES)}
            for n, row in enumerate(rows)
        ]

    row_counts = {"business": 24, "checkin": 25, "review": 150, "tip": 40, "user": 22}
    tables = {
        f"{dataset}_raw": generate_records(dataset, count)
        for dataset, count in row_counts.items()
    }
    tables |= {
        f"{name}_updates": generate_updates(name, n)
        for name, n in {"business": 20, "review": 60, "user": 10}.items()
    }
    tables["star_corrections"] = [
        {
            "correction_id": n,
            "user_id": choice(USER_IDS),
            "business_id": choice(BUSINESS_IDS[:8]),
            "stars": choice(STARS),
        }
        for n in range(60)
    ]
    tables["stop_words"] = [{"word": word} for word in ("the", "and", "don't")]
    lines = [
        (dataset, line)
        for dataset in DATASET_SCHEMAS
        for line in [
            *map(json.dumps, tables[f"{dataset}_raw"]),
            *MALFORMED_LINES,
            *EDGE_CASE_LINES,
        ]
    ]
    lines += [("photo", '{"size":1}'), ("photo", "junk")]
    tables["json_lines"] = [
        {
            "line_id": n,
            "dataset": dataset,
            "file_name": choice(["1.json", "_a b+c%.json"]),
            "line": line,
        }
        for n, (dataset, line) in enumerate(lines)
    ]
    tables["json_lines"].append(
        {"line_id": -1, "dataset": "tip", "file_name": "blank.json", "line": ""}
    )
    return tables
