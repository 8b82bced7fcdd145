"""Synthetic test data, including deliberately corrupted lines and payloads."""

import math
import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.tables import SCHEMAS, table_path

NAN, INF = math.nan, math.inf
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

SENSORS = ["sensor_1"] * 6 + [
    "sensor_10",
    "Sensor_1",
    "sensor_1 ",
    "",
    "null",
    "o'k#1",
    "\xe9",
    "e\u0301",
]
EDGE_CASE_TEMPERATURES = [NAN, INF, -INF, -0.0, 0.0, -999.0, 4e-4, 1.25e7, None]
EDGE_CASE_TIMESTAMPS = [None, -1, 0, 3, 2**32, 1_547_718_199_000, LONG_MIN, LONG_MAX]
EDGE_CASE_LINES = [
    "",
    " ",
    ",,",
    ",1,2",
    "s,1",
    "s, 1,2.0",
    "s,1,2.0,extra",
    "s,+007,\t.5 ",
    "s,-1,215e-1",
    "s,1,21.",
    "s,1,nan",
    "s,1,-NaN",
    "s,1,+Infinity",
    "s,1,1e999",
    "s,1,2.0d",
    "s,1,0x1p3",
    "s,1.0,2",
    "s,\u0661,2",
    "s,1,2\xa0",
    "s,9223372036854775807,2e23",
    "s,9223372036854775808,1",
    "\ufeffs,1,2",
    '"s,t",1,2',
    "a#b,1,2,#c",
    "sensor_id,ts,temperature",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"s\xff\xe2\x82?,5,2.5",
    b"s,5,2.5\n",
    b"\xed\xa0\x80,5,40",
]
DISPLAY_TEXTS = [
    "SensorReading{sensorId='s', timestamp=1, temp=2.0}",
    "SensorReading{sensorId='null', timestamp=null, temp=null}",
    "SensorReading{sensorId='', timestamp=+01, temp=-Infinity}",
    "SensorReading{sensorId='a', timestamp=1, temp=2}\n', timestamp=-3, temp=.5E1}",
    "SensorReading{sensorId='s', timestamp=9223372036854775808, temp=2.0}",
    "SensorReading{sensorId='s', timestamp=1, temp= 2.0}",
    "SensorReading{sensorId='s', timestamp=1, temp=2.0}\n",
    "SensorReading{sensorId='s', timest",
]
INTEGER_TEXTS = [
    "1",
    "-2",
    "+003",
    "2147483647",
    "2147483648",
    "-2147483648",
    " 1",
    "1\n",
    "1.0",
    "1e2",
    "-",
]
WORDS = ["the"] * 6 + [
    "The",
    "the,",
    "",
    "",
    "a\tb",
    "a\xa0b",
    "\xe9",
    "e\u0301",
    "\ufeffthe",
    "\u6e29\u5ea6",
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_shuffled_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from shuffled rows so that results cannot depend on physical row order."""
    rows = list(rows)
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_landing_batches(
    folder: Path, table: str, *batches: Iterable[Sequence]
) -> str:
    """Add one Parquet file per batch to a landing folder, with increasing modification times."""
    folder.mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(list(folder.iterdir()))
        file = folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, SCHEMAS[table]), file)
        os.utime(file, (1e9 + file_index, 1e9 + file_index))
    return str(folder)


def readings(count: int, seed: int = 0, start: float = 81_700) -> list[tuple]:
    """Generate ``readings`` rows with key skew, out-of-order events, gaps, duplicates and edge-case values."""
    rng = random.Random(seed)
    rows = []
    seq = -(2**40)
    clock = start
    for _ in range(count):
        seq += rng.choice([1, 1, 7, 2**36])
        clock += rng.choices(
            [0, 0.000001, 0.5, 1, 2, -1.5, 10, 60], [6, 3, 9, 9, 3, 3, 1, 0.3]
        )[0]
        ts = (
            int(clock)
            - rng.choices([0, 1, 7, 13, 18, 90, -12], [20, 5, 3, 3, 2, 1, 0.3])[0]
        )
        temperature = rng.choice(
            [20.0, 20.5, 21.25, 22.0, 23.5, 30.0, 40.5, -5.0, rng.uniform(19, 24)]
        )
        fields = [rng.choice(SENSORS), ts, temperature]
        for index, edge_cases in enumerate(
            [[None], EDGE_CASE_TIMESTAMPS, EDGE_CASE_TEMPERATURES]
        ):
            if rng.random() < 0.04:
                fields[index] = rng.choice(edge_cases)
        if rows and rng.random() < 0.05:
            fields = rows[-1][1:4]
        rows.append((seq, *fields, at(clock)))
    return rows


def lines(count: int, seed: int) -> list[tuple]:
    """Generate ``feed_lines`` rows that include every edge-case line."""
    rng = random.Random(seed)
    edge_cases = dict(
        zip(rng.sample(range(count), len(EDGE_CASE_LINES)), EDGE_CASE_LINES)
    )
    non_finite_literals = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    return [
        (
            seq,
            arrival,
            edge_cases.get(
                index, f"{sensor},{ts},{non_finite_literals.get(str(value), value)}"
            ),
        )
        for index, (seq, sensor, ts, value, arrival) in enumerate(
            readings(count, seed, start=-40)
        )
    ]


def log(count: int, seed: int) -> list[tuple]:
    """Generate ``topic_records`` rows with offset rewinds, offset gaps and a partition that starts late."""
    rng, rows = random.Random(seed), []
    offsets = {
        (topic, p): [0, 2**33 - 20, -70][p]
        for topic in ("test", "sensor", "counter", "Test")
        for p in range(3)
    }
    for index, (seq, arrival, line) in enumerate(lines(count, seed)):
        topic = rng.choices(["test", "sensor", "counter", "Test"], [14, 3, 3, 1])[0]
        partition = rng.randrange(3 if index > count // 5 else 2)
        offsets[topic, partition] += rng.choices([1, 0, -3, 2, 130], [40, 2, 2, 2, 1])[
            0
        ]
        text = rng.choice(
            {"sensor": DISPLAY_TEXTS, "counter": INTEGER_TEXTS}.get(topic, [line])
        )
        payload = (
            rng.choice(EDGE_CASE_PAYLOADS) if rng.random() < 0.06 else text.encode()
        )
        rows.append(
            (seq, topic, partition, offsets[topic, partition], payload, arrival)
        )
    return rows


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write a small, shuffled version of every table, with far more edge cases than real fleet data."""
    rng = random.Random(seed)
    records = log(600, seed + 1)
    consumer_groups = ["alerting", "Alerting", "", "a/b=c", "007", "g" * 300]
    tables = {
        "readings": readings(700, seed)
        + [(LONG_MIN, "early", 2, 1.0, at(-0.5)), (LONG_MAX, "", 7, 1.0, at(0))],
        "feed_lines": lines(400, seed + 2),
        "file_lines": [
            (seq, f"f{n // 9 % 40}", line)
            for n, (seq, _, line) in enumerate(lines(400, seed + 3))
        ],
        "text_lines": [
            (
                seq,
                arrival,
                " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 5, 8, 8, 8, 60]))),
            )
            for seq, arrival, _ in lines(120, seed + 4)
        ],
        "topic_records": records,
        "offset_commits": 2
        * [
            (
                rng.choice(consumer_groups),
                topic,
                partition,
                rng.choice([offset, offset, None, 2**40]),
                at(n % 3),
            )
            for n, (_, topic, partition, offset, _, _) in enumerate(
                rng.sample(records, 50)
            )
        ],
        "number_series": [
            (number,) for number in (LONG_MIN, -5, 0, 1, 2, 10**12, LONG_MAX)
        ],
        "events": [
            (
                rng.choice([7, 7, rng.randrange(100)]),
                rng.choice([1, 1, 1, 2, None]),
                rng.choice(["view", "view", "", None]),
                rng.choices([rng.random(), None, NAN], [50, 3, 1])[0],
            )
            for _ in range(400)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, tables)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)
