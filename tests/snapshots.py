"""Generate small test snapshots. All data, including malformed lines and contact details, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from idmend.functions.lines import FIELDS
from idmend.sources import schemas

TABLES = {
    "conversions": schemas.CONVERSIONS,
    "raw_conversions": schemas.CONVERSIONS,
    "customer_matches": schemas.MATCHES,
    "finished_days": schemas.DAY_LOG,
    "landing_lines": schemas.LANDING_LINES,
    "match_updates": schemas.MATCH_UPDATES,
    "customer_records": schemas.CUSTOMER_RECORDS,
    "reviewed_pairs": schemas.REVIEWED_PAIRS,
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "N/A",
    "null",
    "\\N",
    "Ünï",
    "ünï ",
    "😀",
    "￮",
    'a,"b"',
    "two\nlines",
    "#",
    "x" * 400,
]
FILES = [
    None,
    "",
    "/",
    "loose.csv",
    "web/a.csv",
    "web/b.csv",
    "app/a.json",
    "shop/Tag (ü)/a.csv",
]
LOAD_DAYS = [
    date(2024, 2, 20) + timedelta(days=n) for n in (*range(14), 19, 31, 39, 40)
]
BOUNDARY_DATES = [
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(2999, 12, 31),
    date(3000, 1, 1),
    date(3000, 1, 2),
]


def write(output_dir, tables):
    """Write a snapshot as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class SkewedValueGenerator(random.Random):
    """Generate low-cardinality values to force collisions, with a hot key in about a third of the rows."""

    def text(self, prefix, cardinality):
        draw = self.random()
        if draw < 0.33:
            return f"{prefix}-hot"
        return (
            self.choice(EDGE_CASE_STRINGS)
            if draw < 0.45
            else f"{prefix}{self.randrange(cardinality)}"
        )

    def customer(self):
        customer_id = self.text("C", 60)
        return (
            f" {customer_id.lower()}"
            if customer_id and self.random() < 0.05
            else customer_id
        )

    def day(self):
        if self.random() < 0.04:
            return self.choice(BOUNDARY_DATES)
        return date(2024, 2, 20) + timedelta(days=self.randrange(45))

    def time(self):
        time_of_day = timedelta(
            seconds=self.randrange(86_400), microseconds=self.choice([0, 1, 999_999])
        )
        if self.random() < 0.05:
            return datetime(2024, 3, 10, 2, 30)
        return datetime.fromordinal(self.day().toordinal()) + time_of_day

    def maybe(self, value, probability=0.8):
        return value if self.random() < probability else None

    def conversion(self, seq, load_days):
        demand_ts = self.time()
        shipped_ts = demand_ts + timedelta(seconds=self.uniform(-9_000, 300_000))
        utc_offset = timedelta(minutes=self.choice([-300, -300, -240, -0.5, 60, 841]))
        timestamps = [
            self.maybe(ts, 0.6)
            for ts in (
                demand_ts,
                shipped_ts,
                demand_ts + utc_offset,
                shipped_ts + utc_offset,
            )
        ]
        ids = (
            self.choice([("x1", "2G"), ("x12", "G")])
            if seq % 25 == 0
            else (self.text("c", 150), self.customer())
        )
        ids = ("test12_order3", ids[1]) if seq % 31 == 0 else ids
        return (
            seq,
            self.text("k", 500),
            *ids,
            self.choice(FILES),
            *timestamps,
            self.choice(load_days),
        )

    def match(self):
        customer_id, start = self.customer(), self.day()
        end = self.choice(
            [None, start, start, start + timedelta(days=self.randrange(-3, 12))]
        )
        identity = customer_id if self.random() < 0.4 else self.customer()
        return (
            customer_id,
            identity,
            self.text("m", 400),
            self.maybe(start, 0.93),
            self.maybe(end, 0.9),
        )

    def line(self, is_json):
        malformed_timestamps = [
            "",
            "N/A",
            "2024-02-30 10:00:00",
            "2024-03-01",
            "2024-03-01 24:00:00",
            "2024-03-01T10:00:00",
        ]
        timestamps = [self.maybe(f"{self.time():%Y-%m-%d %H:%M:%S}") for _ in range(4)]
        if self.random() < 0.1:
            timestamps[self.randrange(4)] = self.choice(malformed_timestamps)
        fields = [self.text("k", 900), self.text("c", 50), self.customer(), *timestamps]
        if is_json:
            line = json.dumps(
                {
                    name: value
                    for name, value in zip(FIELDS, fields)
                    if value or self.random() < 0.5
                }
            )
        else:
            line = ",".join(
                "" if value is None else '"' + value.replace('"', '""') + '"'
                for value in fields
            )
        malformed_lines = [
            None,
            "",
            ",".join(FIELDS),
            line[: self.randrange(len(line))],
            line + ",1",
            "﻿" + line,
        ]
        return self.choice(malformed_lines) if self.random() < 0.15 else line

    def record(self, record_id):
        name = f"{self.choice(['Ana', 'ANA', 'Änne', 'Bo', 'B.'])} {self.choice(['Vel', 'Vell', 'Korrin', '😀'])}"
        street = f"{self.randrange(1, 4)} {self.choice(['Oak Lane', 'Oak Ln', ' Mill Road '])}"
        email = self.choice([self.text("e", 150), f" E{self.randrange(150)} "])
        phone = self.choice([self.text("0", 200), f"(0) {self.randrange(200)}"])
        attributes = [
            self.maybe(value)
            for value in (
                name,
                email,
                phone,
                street,
                str(self.randrange(5)),
                self.time(),
            )
        ]
        return record_id, self.text("C", 200), *attributes


def generate_adversarial_tables(seed):
    """Generate tables with non-null required keys but otherwise skewed, duplicated and malformed data."""
    rng = SkewedValueGenerator(seed)
    raw_rows = [
        rng.conversion(seq, LOAD_DAYS[6:]) for seq in rng.sample(range(300, 900), 400)
    ]
    raw_rows += [
        (1_000 + row[0], *row[1:4], "again.csv", *row[5:9], LOAD_DAYS[-1])
        for row in raw_rows
        if is_redelivered(row)
    ]
    match_updates = [
        (n, rng.customer(), rng.maybe(rng.customer()), rng.maybe(rng.day(), 0.9))
        for n in range(80)
    ]
    return {
        "conversions": [
            rng.conversion(seq, LOAD_DAYS[:12])
            for seq in rng.sample(range(-50, 550), 500)
        ],
        "raw_conversions": raw_rows,
        "customer_matches": rng.choices([rng.match() for _ in range(220)], k=260),
        "finished_days": list(
            enumerate([*rng.choices(LOAD_DAYS[:9], k=12), LOAD_DAYS[9]], start=1)
        ),
        "landing_lines": [
            (file_name, day, line_no, rng.line(file_name.endswith(".json")))
            for file_name in FILES[1:]
            for day in LOAD_DAYS[-3:]
            for line_no in range(1, rng.randrange(2, 30))
        ],
        "match_updates": rng.choices(match_updates, k=120),
        "customer_records": [rng.record(record_id) for record_id in range(200)],
        "reviewed_pairs": [
            (n, rng.randrange(210), rng.randrange(210), rng.maybe(rng.random() < 0.5))
            for n in range(-10, 150)
        ],
    }


def is_redelivered(row):
    return (row[4], row[9]) == ("web/a.csv", LOAD_DAYS[10])
