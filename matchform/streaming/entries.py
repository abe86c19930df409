"""Encode rows as strings that sort by timestamp and id.

A stateful function is called once per key, and converting a single column per call is much cheaper than converting
twenty. Encoding also protects ids and nulls from pandas type coercion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

TIME_CHARS, ID_CHARS = 26, 16
SORT_KEY_CHARS = TIME_CHARS + ID_CHARS

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def encode_entry(time_col: str, id_col: str, schema: StructType) -> Column:
    """Encode a row as a ``SORT_KEY_CHARS``-long sort key (time, then id) followed by the ``schema`` columns as JSON."""
    unsigned_id = f"hex({id_col} ^ shiftleft(1L, 63))"
    sort_key = F.expr(
        f"rpad(string({time_col}), {TIME_CHARS}, ' ') || lpad({unsigned_id}, {ID_CHARS}, '0')"
    )
    return F.concat(
        sort_key,
        F.to_json(
            F.struct(*schema.names).cast(_positional_schema(schema)),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        ),
    )


def decode_time(entry_col: Column | str) -> Column:
    """Extract the timestamp from an encoded entry."""
    return F.rtrim(F.left(entry_col, F.lit(TIME_CHARS))).cast("timestamp_ntz")


def decode_content(entry_col: Column | str, schema: StructType) -> Column:
    """Parse the JSON payload of an encoded entry into a struct."""
    payload = F.substr(entry_col, F.lit(SORT_KEY_CHARS + 1))
    return F.from_json(
        payload, _positional_schema(schema), _MICROSECOND_TIMESTAMP_OPTIONS
    ).cast(schema.toNullable())


def _positional_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(schema)]
    )
