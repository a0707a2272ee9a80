"""Input table schemas. Stored tables may have extra columns and any column order."""

from pyspark.sql.types import StructType

from voltfare.errors import InputError

INPUT_SCHEMAS = {
    "zones": (
        "grid bigint, num bigint, pile_count int, fast_count int, slow_count int, "
        "area double, lon double, la double, cbd int, dynamic_pricing int"
    ),
    "tick_clock": (
        "tick bigint, clock_year int, clock_month int, clock_day int, "
        "clock_hour int, clock_minute int, clock_second int"
    ),
    "volume_readings": "grid bigint, tick bigint, meter_no bigint, volume_kwh double, received_at timestamp_ntz",
    "duration_readings": "grid bigint, tick bigint, meter_no bigint, charging_hours double, received_at timestamp_ntz",
    "occupancy_readings": "grid bigint, tick bigint, busy_piles double, received_at timestamp_ntz",
    "price_readings": "grid bigint, tick bigint, price_multiplier double, received_at timestamp_ntz",
    "stations": "station_id bigint, latitude double, longitude double, fast int, slow int, pile_count int",
    "zone_adjacency": "node_id bigint, to_grid bigint, weight double",
    "zone_distances": "node_id bigint, to_grid bigint, distance_km double",
    "charge_sessions": (
        "session_id string, station_code string, connection_time string, "
        "disconnect_time string, done_charging_time string, kwh_delivered string"
    ),
    "export_lines": "folder_id bigint, file_name string, line_no bigint, line_text string",
}

# Source types that the Parquet reader converts losslessly to each declared type.
_COMPATIBLE_SOURCE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def validate_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise an ``InputError`` listing every expected column that is missing or has an incompatible type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_COMPATIBLE_SOURCE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise InputError(f"table {table_name}: {'; '.join(errors)}")
