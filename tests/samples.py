"""Small test datasets. All IDs, titles and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from corate.sources.tables import SCHEMAS

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"

RATINGS = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 20, 3.0),
    (2, 30, 5.0),
    (3, 20, 1.0),
    (3, 30, 4.0),
    (3, 40, 3.0),
    (4, 10, 2.0),
    (4, 40, 5.0),
    (5, 50, 4.0),
    (6, 30, 1.0),
    (7, 40, 3.0),
]
TITLES = [
    (10, "Amber Road"),
    (20, "Blue Hour"),
    (30, "Salt, Sand and Stone"),
    (50, "Echo: Part Two"),
]

NAN, INF = float("nan"), float("inf")
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(hours: float = 0, month: int = 1, year: int = 2025) -> datetime:
    """Return the UTC timestamp ``hours`` after the start of the given month."""
    return datetime(year, month, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = RATING_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_text(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_text(directory: Path | str) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


def csv_lines(rows: list[tuple]) -> list[str]:
    return [",".join(map(str, row)) for row in rows]


def make_line_table(lines: list[str]) -> list[tuple]:
    """Build rows that split the lines across two files whose names do not sort in read order."""
    return [
        (3 * i + 1, "b.txt" if 2 * i < len(lines) else "a.txt", line)
        for i, line in enumerate(lines)
    ]


def make_edge_case_ratings() -> list[tuple]:
    """Generate ratings for two user segments, plus edge cases.

    Covers a hot item, a long history, duplicate rows, identical profiles, disconnected
    components and invalid rows.
    """
    rng = random.Random(1)
    timestamps = [
        None,
        make_timestamp(0, 10, 2024),
        make_timestamp(0, 11, 2024),
        make_timestamp(0, 12, 2024),
    ]
    timestamps += [make_timestamp(rng.randrange(8760), 1, 2024) for _ in range(20)]
    rating_values = [0.5, 1.0, 2.5, 3.0, 3.25, 4.0, 4.0, 5.0, 0.0, -1.0, 10.0]
    rows = [
        (user, item, rng.choice(rating_values), rng.choice(timestamps))
        for user in range(1, 61)
        for item in [
            1,
            *rng.choices(range(2, 7) if user % 3 else range(7, 30), k=user % 13),
        ]
    ]
    rows += [(100, item, 3.0, timestamps[5]) for item in range(1, 30)]
    rows += [(2, 1, 4.5, timestamps[6])] * 40
    rows += [
        (user, item, 5.0, timestamps[7])
        for user in range(200, 226)
        for item in range(1, 6)
    ]
    rows += [(226, item, 5.0 - (item == 5), timestamps[7]) for item in range(1, 6)]
    rows += [
        (250 + i, item, 4.0, timestamps[8])
        for i in range(10)
        for item in range(7 + i, 16 + i + i % 4)
    ]
    rows += [
        (300 + step, 500 - step - offset, 2.0, None)
        for step in range(6)
        for offset in (0, 1)
    ]
    rows += [
        (LARGEST_ID, LARGEST_ID, 4.0, make_timestamp()),
        (LARGEST_ID, SMALLEST_ID, 1.0, make_timestamp()),
    ]
    rows += [(SMALLEST_ID, SMALLEST_ID, 2.0, None), (400, 999, 3.0, make_timestamp())]
    rows += [
        (None, 1, 3.0, make_timestamp()),
        (1, None, 3.0, make_timestamp()),
        (None, None, None, None),
    ] * 2
    rows += [
        (user, 2, invalid, make_timestamp(9))
        for user in (1, 401)
        for invalid in (None, NAN, NAN, INF, -INF)
    ]
    rng.shuffle(rows)
    return rows


def make_edge_case_changes() -> list[tuple]:
    """Generate an out-of-order change feed with timestamp ties and late, duplicate and invalid events."""
    rng = random.Random(2)
    rows = []
    for change_id in range(160):
        op = rng.choice(["put"] * 6 + ["delete"] * 3 + ["PUT", "flag"])
        rating = rng.choice([1.0, 2.5, 4.0, 5.0, -1.0, 0.0, None, NAN])
        changed_at = (
            make_timestamp(6 * rng.randrange(16))
            if change_id % 9
            else make_timestamp(0, 11, 2024)
        )
        received_at = changed_at + timedelta(
            seconds=rng.choice([0, 5, 5, 3600, 3601, 900_000])
        )
        user = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 777])
        item = rng.choice([*range(1, 13), 888, None])
        rows.append((change_id, user, item, op, rating, changed_at, received_at))
    rows += [
        (900, 8, 1, "put", 3.0, make_timestamp(), make_timestamp()),
        (901, 8, 1, "delete", None, make_timestamp(1), make_timestamp(1)),
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def make_edge_case_viewings() -> list[tuple]:
    """Generate hour-aligned viewings so that time gaps land exactly on the thresholds under test."""
    rng = random.Random(3)
    users = [1, 1, 1, 2, 3, 4, 555, None]
    items = [*range(1, 15), None]
    rows = [
        (
            rng.choice(users),
            rng.choice(items),
            make_timestamp(3 * rng.randrange(-40, 32)),
        )
        for _ in range(250)
    ]
    rows += [
        (
            rng.choice(users),
            rng.choice(items),
            make_timestamp(-rng.randrange(9), 10, 2024),
        )
        for _ in range(40)
    ]
    return (
        rows
        + rows[:30]
        + [
            (5, None, make_timestamp(100)),
            (6, 1, make_timestamp(-68)),
            (7, 1, make_timestamp(-68.001)),
        ]
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table."""
    ratings = make_edge_case_ratings()
    titles = [
        "Caf\u00e9",
        "CAFE\u0301 ",
        "Cafe",
        "a\u00a0\tb",
        " A B",
        "",
        " ",
        None,
        "null",
        "x, y: z",
    ]
    rating_lines = csv_lines([row[:3] for row in ratings]) + [
        *(
            " 2 , 010 ,\t4.5 ",
            "+3,7,4.",
            "3,8,.5,extra",
            "4,9,5.0E-4",
            "-5,1,1e7",
            "6,2,3\r",
        ),
        *(
            "",
            " \t",
            "1,2",
            "1,2,",
            "x,2,3",
            "1,7.0,3",
            "1,2,4d",
            "1,2,0x1p3",
            "1,2,1e999",
            '"1",2,3',
        ),
        *("1;2;3", "1,\u00a02,3", "\u0661,2,3", "1,2,3\u2028", f"{2**63},2,3", ",,"),
    ]
    title_lines = [
        "1,First",
        "01, Second, cut: no ",
        "1, ",
        "2,null",
        "3",
        "x,y",
        "",
        "4,\u00a0",
        "5,A",
    ]
    history_lines = [
        *(
            "1\t1:4.0,2:3,1:5",
            "1\t1:4.0,2:3,1:5",
            " 2\t 03 : .5 , 4:1:x \textra",
            "3\t1:1",
        ),
        "4\t" + ",".join(f"{item}:2" for item in range(1, 20)),
        *("5\t", "6\t1:2,", "7\t1:2,3", "8\t1:NaN", "x\t1:2", "9 1:2", ""),
    ]
    matrix_lines = [
        f"{a}:{b}\t{1 + a * b % 7}" for a in range(1, 12) for b in range(1, 12)
    ] + [
        *(
            "1:2\t3",
            " 02 : 3:9\t+4 \tx",
            "1:12\t2",
            "12:12\t0",
            "1:13\t5",
            "2:14\t1",
            "14:2\t-3",
        ),
        *("1:2", "1-2\t3", "1:2\t2.5", ""),
    ]
    score_lines = [
        f"{user}\t{item}:{item * user / 8}"
        for user in (1, 2, 9000)
        for item in range(14)
    ]
    score_lines += [
        "1\t30:2.5",
        " 01\t30 : 2 \tx",
        "2\t31:-5.0E-4",
        "1\t30:0,75",
        "1\t30:NaN",
        "1\t30",
        "",
    ]
    return {
        "ratings": ratings,
        "movies": [
            *enumerate(titles, start=1),
            (70, "Never\nrated"),
            (LARGEST_ID, "NULL"),
        ],
        "rating_changes": make_edge_case_changes(),
        "watch_log": make_edge_case_viewings(),
        "closed_accounts": [
            (user, make_timestamp()) for user in (2, 2, 100, 400, 12345)
        ],
        "rating_lines": make_line_table(rating_lines),
        "title_lines": make_line_table([*title_lines, "5,B"]),
        "history_lines": make_line_table(history_lines),
        "matrix_lines": make_line_table(matrix_lines),
        "score_lines": make_line_table(score_lines),
    }
