"""Input tables for tests. All data, including the malformed text, is synthetic."""

import math
import random
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltfare.config import Boosting, Settings
from voltfare.feeds import FEEDS
from voltfare.sources.schemas import INPUT_SCHEMAS

Tables = dict[str, list[tuple]]

NAN, INF = math.nan, math.inf
# A Saturday. The next night has a daylight-saving gap in the time zone of the test session.
START = datetime(2024, 3, 9)
# Enough trees to fit the simple cycle in the seasonal network.
SMALL_MODEL_SETTINGS = Settings(boosting=Boosting(trees=3))
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after ``START``."""
    return START + timedelta(hours=hours)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows and a flat DDL schema."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a flat DDL schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Tables, part: int = 0) -> str:
    """Atomically add one Parquet file to each table, so that a running stream never reads a partial file."""
    for name, rows in tables.items():
        temp_path = data_dir / f"{name}.parquet" / ".unfinished"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(INPUT_SCHEMAS[name], rows), temp_path)
        temp_path.rename(temp_path.with_name(f"part-{part}.parquet"))
    return str(data_dir)


def tick_clock_rows(hours: int, ticks_per_hour: int = 1) -> list[tuple]:
    """Build ``tick_clock`` rows starting at tick 0."""
    return [
        (tick, *at(tick / ticks_per_hour).timetuple()[:6])
        for tick in range(hours * ticks_per_hour)
    ]


def zone(
    grid: int,
    piles: int | None = 10,
    lon: float | None = 10.0,
    la: float | None = 50.0,
    varies: int = 0,
) -> tuple:
    """Build a ``zones`` row, using defaults for unspecified columns."""
    return grid, 1, piles, 0, piles, 1.0, lon, la, 0, varies


def export_line_rows(folder_id: int, files: dict[str, str]) -> list[tuple]:
    """Convert a folder's file contents to ``export_lines`` rows with non-contiguous line numbers."""
    return [
        (folder_id, name, 3 * line_number, line)
        for name, text in files.items()
        for line_number, line in enumerate(text.split("\n"), start=1)
    ]


def empty_network() -> Tables:
    """Return every input table with no rows."""
    return {name: [] for name in INPUT_SCHEMAS}


def seasonal_network(num_zones: int = 10, hours: int = 10 * 24) -> Tables:
    """Build a chain of adjacent zones whose utilization has a 12-hour cycle, so that consecutive hours differ."""
    rng, tables = random.Random(1), empty_network()
    tables["tick_clock"] = tick_clock_rows(hours)
    for grid in range(1, num_zones + 1):
        piles = 10 + 5 * (grid % 4)
        tables["zones"].append(zone(grid, piles, lon=10 + grid / 50))
        tables["stations"].append((grid, 50.001, 10 + grid / 50, 1, piles - 1, piles))
        tables["zone_adjacency"] += [(grid, grid + 1, 1.0), (grid + 1, grid, 1.0)]
        for tick in range(hours):
            occupancy = piles * (
                0.55 + 0.45 * math.sin(math.tau * tick / 12) + rng.gauss(0, 0.01)
            )
            arrival = at(tick + 1.01)
            tables["volume_readings"].append((grid, tick, 1, 7 * occupancy, arrival))
            tables["duration_readings"].append((grid, tick, 1, occupancy, arrival))
            tables["occupancy_readings"].append((grid, tick, occupancy, arrival))
            tables["price_readings"].append((grid, tick, 1.0, arrival))
    # Zone 0 is missing from the zones table and has only two readings, both for energy.
    tables["volume_readings"] += [(0, 5, 1, 3.0, at(6)), (0, 6, 1, 4.0, at(7))]
    tables["charge_sessions"] = [
        (f"s{n}", "A", f"{at(n)}", f"{at(n + 2)}", None, "5.5")
        for n in range(0, 160, 2)
    ]
    return tables


def district_files(grids: list[int], baseline: float, hours: int = 6) -> dict[str, str]:
    """Build the nine CSV files of a valid district: a chain of adjacent zones with readings near ``baseline``."""

    def to_csv(header: str, rows: Iterable[Iterable]) -> str:
        return "\n".join([header, *(",".join(map(str, row)) for row in rows)])

    columns = ",".join(map(str, grids))
    ticks = range(1, 2 * hours + 1)
    readings = to_csv(
        f"timestamp,{columns}",
        ([t, *(baseline + (t * grid) % 4 / 4 for grid in grids)] for t in ticks),
    )
    return {
        "information.csv": to_csv(
            "num,grid,count,fast_count,slow_count,area,lon,la,CBD,dynamic_pricing",
            ([grid, grid, 10, 2, 8, 1.5, 10 + grid / 100, 50, 0, 0] for grid in grids),
        ),
        "time.csv": to_csv(
            "year,month,day,hour,minute,second",
            (row[1:] for row in tick_clock_rows(hours, 2)),
        ),
        **{f"{feed.name}.csv": readings for feed in FEEDS},
        "stations.csv": to_csv(
            "latitude,longitude,fast,slow,count",
            ([50, 10 + grid / 99, 1, 2, 3] for grid in grids[1:]),
        ),
        "adj.csv": to_csv(
            f"node_id,{columns}",
            ([a, *(int(abs(a - b) <= 1) for b in grids)] for a in grids),
        ),
        "distance.csv": to_csv(
            f",{columns}", ([0, *(abs(a - b) for b in grids)] for a in grids)
        ),
    }


def edge_case_network() -> Tables:
    """Build random tables with nulls, non-finite numbers, duplicates, gaps, extreme IDs and malformed text."""
    rng, hours = random.Random(7), 54
    known_grids = [-(2**62), -3, 0, *range(1, 11), 2**40, 2**40 + 1, 2**62 + 5]
    grids = [*known_grids, 77, 2**50]

    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, NAN, INF, -INF, -value, 0.0])
            if rng.random() < 0.15
            else value
        )

    def sample_count() -> int | None:
        return (
            rng.choice([None, 0, -2, 2**31 - 1])
            if rng.random() < 0.2
            else rng.randint(4, 9)
        )

    def sample_flag() -> int | None:
        return rng.choice([0, 0, 1, 1, 1, 2, None])

    def sample_coords() -> list[float | None]:
        return [
            maybe_corrupt(rng.randint(1, 4) / 3),
            maybe_corrupt(rng.randint(1, 3) / 7),
        ]

    def sample_zone_pairs(values: list[float | None]) -> list[tuple]:
        return [
            (a, b, rng.choice(values))
            for a in grids
            for b in grids
            if 10 not in (a, b) and rng.random() < 0.3
        ]

    invalid_times = [
        (900, 2024, 2, 30, 0, 0, 0),
        (901, 2024, 3, 9, 24, 0, 0),
        (902, 2024, 3, 9, 1, 0, 60),
    ]
    tables = {
        "zones": [
            (
                g,
                rng.choice([g, None]),
                sample_count(),
                sample_count(),
                sample_count(),
                maybe_corrupt(2.5),
                *sample_coords(),
                sample_flag(),
                sample_flag(),
            )
            for g in known_grids
        ],
        "tick_clock": tick_clock_rows(hours, 2) + invalid_times,
        "stations": [
            (
                n,
                maybe_corrupt(rng.uniform(-1, 1)),
                maybe_corrupt(rng.uniform(-170, 3)),
                sample_count(),
                sample_count(),
                sample_count(),
            )
            for n in range(60)
        ],
        "zone_adjacency": sample_zone_pairs(
            [1.0, 1.0, 1.0, 2.5, -1.0, 0.0, None, NAN, INF]
        ),
        "zone_distances": sample_zone_pairs(
            [1.0, 1.0, 2.5, 4.0, -1.0, 0.0, None, NAN, INF]
        ),
        "charge_sessions": list(_edge_case_sessions(rng)),
        "export_lines": _edge_case_folders(),
    }
    for index, feed in enumerate(FEEDS):
        # Each feed omits a range of consecutive zones. Zone 9 has no readings, and zone 10 has no neighbours.
        active_grids = [
            g
            for g in grids
            if g not in (9, index + 1, index + 2, index + 3) and (g, index) != (10, 1)
        ]
        rows = []
        for grid in active_grids:
            for tick in (
                [5]
                if grid == 2**50
                else [*range(rng.randint(0, 9), 2 * hours), 900, 901, 902, 999]
            ):
                if (tick // 2 + grid) % 17 == 0 or rng.random() < 0.2:
                    continue
                for _ in range(rng.choice([1, 1, 1, 2])):
                    arrival = at(min(tick // 2, hours)) + timedelta(
                        minutes=rng.choice([61, 61, 61, 65, 66, 2000])
                    )
                    meter = [rng.randint(1, 2)] if feed.metered else []
                    rows.append(
                        (
                            grid,
                            tick,
                            *meter,
                            maybe_corrupt(rng.randint(1, 40) / 8),
                            arrival,
                        )
                    )
        tables[feed.table] = rng.sample(rows + rows[::25], len(rows + rows[::25]))
    return tables


def _edge_case_sessions(rng: random.Random) -> Iterator[tuple]:
    formats = ["%a, %d %b %Y %H:%M:%S GMT", " %Y-%m-%d %H:%M:%S ", "%Y-%m-%dT%H:%M:%SZ"]
    formats += ["%Y-%m-%dT%H:%M:%S+05:30", "%Y-%m-%d %H:%M:%S-00:45"]
    invalid_times = [
        None,
        "",
        "n/a",
        "2024-02-30 10:00:00",
        "2024-03-09",
        "Sat, 09 mar 2024 10:00:00 GMT",
    ]

    def format_time(timestamp: datetime) -> str | None:
        return (
            rng.choice(invalid_times)
            if rng.random() < 0.1
            else timestamp.strftime(rng.choice(formats))
        )

    for index in range(300):
        start = at(rng.uniform(0, 30) + rng.choice([0, -168]))
        end = start + timedelta(hours=rng.choice([-1, 0.5, 2.25, 70]))
        session_id = rng.choice([f"s{index}", f"s{index}", "s0", "", None])
        station = rng.choice(["A-1", "a-1", "A-1 ", "", None, "É", "B"])
        energy = rng.choice(
            [
                "7.5",
                " 3 ",
                "-2.25",
                "1e1",
                ".5",
                "5.",
                "7,5",
                "7 kWh",
                "7d",
                "NaN",
                "1e999",
                "",
                None,
            ]
        )
        yield from [
            (
                session_id,
                station,
                format_time(start),
                format_time(end),
                format_time(end),
                energy,
            )
        ] * rng.choice([1, 1, 1, 2])


def _edge_case_folders() -> list[tuple]:
    malformed_files = {
        "information.csv": "\ngrid , count,grid\n30,4,1\n 010 ,x\nzone,1\n20,2.5\n30,9\n40",
        "time.csv": (
            "second,minute,hour,day,month,year\n"
            "0,0,2,10,3,2024\n\n0, 30 ,2,10,3,2024,9\n0,0,0,30,2,2024\n0,0\n0,0,3,10,3,2024"
        ),
        "volume.csv": (
            "10,timestamp,note,20,010,99\n"
            "1.5,1,ok,NaN,8,1\n1.5,1,ok,NaN,8,1\n-2e0, 2 \n1,3,,1,1,1\n1,x,,1\n4,5,,,,,7\n1,6,,1"
        ),
        "duration.csv": "timestamp,20,timestamp\ntimestamp,20,timestamp\n1,#REF!,2\n0,1,1\n99999999999999999999,1,1",
        "occupancy.csv": "Timestamp,10\n1,5",
        "price.csv": "timestamp\n1",
        "stations.csv": "lat,longitude,fast,slow,count\n1,2,3,4,7",
        "adj.csv": "10,node_id,20,30,99\n1,10,0,-2,1\n5,10,5,5,5\n1,99,1,1,1\n1,x,1,1,1\n0.5,30,n/a",
        "distance.csv": "20,10,30,99\n7,1,2,3\n7,,-1\n7,x,4,5,6",
        "notes.txt": "ignored",
    }
    valid_files = district_files([1, 2, 3], 2.0)
    return [
        *export_line_rows(1, malformed_files),
        *export_line_rows(2, valid_files),
        *export_line_rows(
            2**40,
            {
                name: text
                for name, text in valid_files.items()
                if name not in ("time.csv", "adj.csv")
            },
        ),
        *export_line_rows(4, {**valid_files, "information.csv": "\n\n"}),
        *export_line_rows(5, {"notes.txt": "nothing else"}),
    ]
