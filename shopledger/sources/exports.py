"""Version rows in the shop's export format: one JSON object per row, with dates and timestamps as ISO strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from shopledger.functions.json_values import (
    is_blank,
    json_object_as_map,
    cast_json_value,
    with_json_fields,
    with_parsed_json,
)
from shopledger.functions.times import (
    parse_date,
    parse_stamp,
    stamp_text,
    truncate_to_second,
)
from shopledger.model import KEY_COLUMNS, VALIDITY_COLUMNS, VersionedTable

_PARSERS = {"date": parse_date, "timestamp_ntz": parse_stamp}


def parse_exports(exports: DataFrame, tables: Sequence[VersionedTable]) -> DataFrame:
    """Parse each export into a typed row with the columns of all ``tables``.

    Missing or invalid fields become null. A blank ``valid_from`` defaults to the export time,
    and a blank ``valid_until`` marks an open version. ``problem`` is null for valid rows,
    and otherwise one of ``unknown_table``, ``bad_json``, ``bad_key`` or ``bad_stamp``.
    """
    columns = KEY_COLUMNS | VALIDITY_COLUMNS
    for table in tables:
        columns |= table.attributes
    parsers = {
        name: _PARSERS[dtype] for name, dtype in columns.items() if dtype in _PARSERS
    }
    json_rows = with_parsed_json(exports, "payload", "row")
    parsed = (
        with_json_fields(json_rows, "row", {name: name for name in columns})
        .withColumns(
            {f"blank_{name}": is_blank(col(name)) for name in VALIDITY_COLUMNS}
        )
        .withColumns(
            {
                name: cast_json_value(
                    col(name), "string" if name in parsers else columns[name]
                )
                for name in columns
            }
        )
        .withColumns({name: parse(col(name)) for name, parse in parsers.items()})
    )

    def is_invalid_timestamp(column_name: str) -> Column:
        return col(column_name).isNull() & ~col(f"blank_{column_name}")

    is_object = col("id").isNotNull() | json_object_as_map(col("row")).isNotNull()
    rejection_reason = (
        when(~col("table_name").isin([table.name for table in tables]), "unknown_table")
        .when(~is_object, "bad_json")
        .when(col("id").isNull() | col("entity_id").isNull(), "bad_key")
        .when(
            is_invalid_timestamp("valid_from") | is_invalid_timestamp("valid_until"),
            "bad_stamp",
        )
    )
    default_start = when(
        is_object & col("blank_valid_from"), truncate_to_second(col("exported_at"))
    )
    validated = parsed.withColumns(
        {
            "problem": rejection_reason,
            "valid_from": coalesce("valid_from", default_start),
        }
    )
    return validated.select(*exports.columns, *columns, "problem")


def to_export_rows(table: VersionedTable, history: DataFrame) -> DataFrame:
    """Format the date and timestamp columns of ``history`` as strings."""
    formatters = {
        "date": lambda column: column.cast("string"),
        "timestamp_ntz": stamp_text,
    }
    return history.withColumns(
        {
            name: formatters[dtype](col(name))
            for name, dtype in table.columns.items()
            if dtype in formatters
        }
    )
