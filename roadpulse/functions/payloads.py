"""Parsing and serialisation of the topics' JSON payloads: incoming measurements and outgoing forecasts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    substring_index,
    to_json,
)

from roadpulse.functions.numbers import finite_sql
from roadpulse.schemas import FORECAST_COLUMNS, PAYLOAD_SCHEMA

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

# Match the exact producer format, accepting only values known to be valid. Leap days fall back to the JSON parser.
_MONTH_AND_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_CANONICAL_PAYLOAD_PATTERN = (
    rf'\A\{{"timestamp": ?"[1-9]\d{{3}}-{_MONTH_AND_DAY}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?", ?'
    r'"node_id": ?"node_\d{1,18}", ?'
    r'"value": ?-?(?:0|[1-9]\d{0,20})(?:\.\d{1,20})?\}\z'
)


def is_canonical_payload(payload_col: str) -> Column:
    """Check whether `payload_col` holds a valid payload in canonical format, so fields can be extracted by position.

    Nearly all payloads are canonical, and this check plus extraction costs a third as much as JSON parsing.
    """
    return expr(f"coalesce({payload_col} rlike r'{_CANONICAL_PAYLOAD_PATTERN}', false)")


def extract_canonical_fields(payload_col: str) -> Column:
    """Extract the same struct as `extract_parsed_fields` from a payload that passes `is_canonical_payload`."""
    return expr(f"""struct(
            true as is_object,
            try_cast(substring_index(substring_index({payload_col}, '"', 4), '"', -1) || 'Z' as timestamp_ltz) as event_ts,
            try_cast(substring_index(substring_index({payload_col}, '_', -1), '"', 1) as bigint) as node_id,
            try_cast(substring_index(substring_index({payload_col}, ':', -1), '}}', 1) as double) as reading
        )""")


def parse_payload(payload_col: str) -> Column:
    """Parse arbitrary text in `payload_col` as the first element of a JSON array, followed by its hash as a sentinel.

    On its own, `from_json` ignores trailing content and cannot distinguish `{}` from malformed input. In the array,
    a struct is followed by the sentinel only if the text is exactly one complete object. The result is never null.
    """
    wrapped = expr(
        f"""'[' || {payload_col} || ',{{"value":' || hash({payload_col}) || '}}]'"""
    )
    parsed = from_json(
        wrapped, f"array<struct<{PAYLOAD_SCHEMA}>>", {"allowSingleQuotes": "false"}
    )
    return coalesce(parsed, array())


def extract_parsed_fields(payload_col: str, parsed_col: str) -> Column:
    """Build a struct of `is_object` and the three measurement fields from a payload and its `parse_payload` result.

    Invalid fields are null. `event_ts` must be a valid ISO timestamp, read as UTC unless it has an offset. `node_id`
    is the first run of ASCII digits and must fit in 64 bits. `reading` must be a finite, unquoted number.
    """
    body_sql = f"if(get({parsed_col}, 1).value = hash({payload_col}), get({parsed_col}, 0), null)"
    ts_sql = f"{body_sql}.timestamp"
    return expr(rf"""struct(
            {body_sql} is not null as is_object,
            try_cast(
                case when {ts_sql} rlike r'{_DATE_AND_TIME}\z' then {ts_sql} || 'Z'
                     when {ts_sql} rlike r'{_DATE_AND_TIME}{_OFFSET}\z' then {ts_sql} end
                as timestamp_ltz
            ) as event_ts,
            try_cast(regexp_extract({body_sql}.node_id, '[0-9]+', 0) as bigint) as node_id,
            {finite_sql(f"{body_sql}.value")} as reading
        )""")


def node_key(node_id: Column) -> Column:
    return concat(lit("node_"), node_id.cast("string"))


def build_measurement_payload(ts_text: Column, key: Column, reading: Column) -> Column:
    fields = struct(
        ts_text.alias("timestamp"), key.alias("node_id"), reading.alias("value")
    )
    return to_json(fields, {"ignoreNullFields": "false"})


def extract_measurement_fields(payload_col: str) -> dict[str, Column]:
    """Extract `ts_text` and `reading` by position from a payload produced by `build_measurement_payload`."""
    return {
        "ts_text": substring_index(substring_index(payload_col, '"', 4), '"', -1),
        "reading": substring_index(
            substring_index(payload_col, ":", -1), "}", 1
        ).try_cast("double"),
    }


def build_forecast_message() -> dict[str, Column]:
    """Build `msg_key` and `payload` for a 5-minute forecast. A null prediction is omitted from the payload."""
    return {
        "msg_key": col("node_id").cast("string"),
        "payload": to_json(
            struct(*FORECAST_COLUMNS), {"timeZone": "UTC", "ignoreNullFields": "true"}
        ),
    }
