"""Payload codecs as column expressions.

Integers travel as four bytes, signed two's complement, big-endian.  JSON
payloads are read by the rules of a strict object mapper: only the declared
fields, a missing primitive reads as its zero, a quoted integer is coerced,
and anything else that does not fit makes the record undecodable.  All of it
is built from Spark's own expressions, so decoding stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_BYTES = 4
_TWO_32 = 1 << 32
_TWO_31 = 1 << 31

# A zone-less ISO-8601 local date-time: date, 'T', hours and minutes, with
# optional seconds and 1 to 9 fraction digits.
ISO_LOCAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
# A date as ISO-8601: year, month and day.
ISO_LOCAL_DATE = r"^\d{4}-\d{2}-\d{2}$"
# An integer as a JSON number or as quoted text.
INTEGER_TEXT = r"^-?\d+$"
# A JSON number (quoted or not) for a floating-point field.
NUMBER_TEXT = r"^-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_length_ok(value: str | Column) -> Column:
    """True when the payload is null or exactly four bytes long."""
    v = _col(value)
    return v.isNull() | (F.octet_length(v) == INT32_BYTES)


def decode_int32(value: str | Column) -> Column:
    """Read four big-endian bytes as a signed 32-bit integer; null stays null.

    Payloads of another length give null; check them with
    :func:`int32_length_ok` first.
    """
    v = _col(value)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.octet_length(v) == INT32_BYTES, signed.cast("int"))


def encode_int32(metric: str | Column) -> Column:
    """Write an integer as four big-endian bytes, two's complement; null stays null."""
    m = _col(metric).cast("bigint")
    return F.unhex(F.lpad(F.hex(F.pmod(m, F.lit(_TWO_32))), 8, "0"))


def payload_text(value: str | Column) -> Column:
    """The payload bytes as UTF-8 text."""
    return _col(value).cast("string")


def _typed_field(raw: Column, data_type: T.DataType,
                 bare_number: Column) -> tuple[Column, Column]:
    """A field's raw JSON text as ``data_type``, and whether it fits that type.

    A missing or null field fits and reads as null.  Numbers may be quoted
    (the mapper coerces scalars from text) and must be in range.  For an integer
    field, a fraction is cut towards zero if the payload has a ``bare_number``, not
    quoted text.  Date-times must be ISO-8601.
    """
    trimmed = F.trim(raw)
    if isinstance(data_type, T.StringType):
        return raw, F.lit(True)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        number = trimmed.try_cast("decimal(38,10)")
        cut = F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)).try_cast(data_type)
        whole = trimmed.rlike(INTEGER_TEXT)
        value = F.when(whole, trimmed.try_cast(data_type)).otherwise(cut)
        fits = whole | (trimmed.rlike(NUMBER_TEXT) & bare_number)
        return value, raw.isNull() | (fits & value.isNotNull())
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        value = trimmed.try_cast(data_type)
        return value, raw.isNull() | (trimmed.rlike(NUMBER_TEXT) & value.isNotNull())
    if isinstance(data_type, T.BooleanType):
        low = F.lower(trimmed)
        return low == F.lit("true"), raw.isNull() | low.isin("true", "false")
    if isinstance(data_type, T.TimestampNTZType):
        value = trimmed.try_cast(data_type)
        return value, raw.isNull() | (trimmed.rlike(ISO_LOCAL_DATE_TIME) & value.isNotNull())
    if isinstance(data_type, T.DateType):
        value = trimmed.try_cast(data_type)
        return value, raw.isNull() | (trimmed.rlike(ISO_LOCAL_DATE) & value.isNotNull())
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        value = F.from_json(raw, data_type)
        return value, raw.isNull() | value.isNotNull()
    value = trimmed.try_cast(data_type)
    return value, raw.isNull() | value.isNotNull()


def _scalar_text(text: Column, name: str, raw: Column) -> Column:
    """False when a text field holds a JSON object or array, which a strict
    mapper does not turn into text.  Spark reads both as their JSON text, so
    for a value that starts like one, the payload shows whether it was quoted."""
    looks_nested = F.trim(raw).startswith("{") | F.trim(raw).startswith("[")
    return ~(F.coalesce(looks_nested, F.lit(False))
             & text.rlike(rf'"\Q{name}\E"\s*:\s*[\[{{]'))


def decode_json(value: str | Column, schema: T.StructType,
                defaults: dict[str, object] | None = None, record: str = "record",
                names: dict[str, str] | None = None) -> Column:
    """Decode a JSON payload into ``schema`` by a strict object mapper's rules.

    Returns a struct ``ok boolean, <record> <schema>``, its fields renamed by
    ``names``.  The payload must be one JSON object with no field outside
    ``schema``; each present field must fit its type; a missing or null field
    reads as its entry in ``defaults`` (the zero of a primitive), else null.  A
    null payload or the JSON literal ``null`` is decodable and gives a null record.
    Anything else (truncated text, an unknown field, a value of the wrong type)
    makes ``ok`` false.
    """
    text = payload_text(value)
    fields = ", ".join(f"`{f}` string" for f in schema.fieldNames()) + ", `_corrupt` string"
    parsed = F.from_json(text, fields, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    payload = F.struct(text.alias("text"), parsed.alias("fields"),
                       F.json_object_keys(text).alias("keys"))
    # The lambda binds the parsed payload to a name; written out, every use of a
    # field would parse the text again.
    return F.transform(F.array(payload), lambda p: _decoded(p, schema, defaults or {}, record,
                                                            names or {}))[0]


def _decoded(payload: Column, schema: T.StructType, defaults: dict[str, object], record: str,
             names: dict[str, str]) -> Column:
    text, keys = payload["text"], payload["keys"]
    allowed = F.array(*[F.lit(f) for f in schema.fieldNames()])
    decodable = (keys.isNotNull() & payload["fields"]["_corrupt"].isNull()
                 & (F.size(F.array_except(keys, allowed)) == 0))
    fields = []
    for field in schema.fields:
        raw = payload["fields"][field.name]
        bare_number = text.rlike(rf'"\Q{field.name}\E"\s*:\s*-?[0-9]')
        typed, fits = _typed_field(raw, field.dataType, bare_number)
        if isinstance(field.dataType, T.StringType):
            fits = fits & _scalar_text(text, field.name, raw)
        if field.name in defaults:
            typed = F.coalesce(typed, F.lit(defaults[field.name]).cast(field.dataType))
        fields.append(typed.alias(names.get(field.name, field.name)))
        decodable = decodable & fits
    is_null = text.isNull() | (F.trim(text) == F.lit("null"))
    return F.struct((is_null | F.coalesce(decodable, F.lit(False))).alias("ok"),
                    F.when(~is_null & decodable, F.struct(*fields)).alias(record))


# The alert payload; a missing change, up or price reads as 0, false, 0.0.
ALERT_JSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("change", T.IntegerType()),
    T.StructField("up", T.BooleanType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])
ALERT_DEFAULTS = {"change": 0, "up": False, "price": 0.0}

# The quantity payload; a missing quantity or timestamp reads as 0.
QUANTITY_JSON = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])
QUANTITY_DEFAULTS = {"quantity": 0, "timestamp": 0}


def decode_alert(value: str | Column) -> Column:
    """Decode a price-alert JSON payload.

    Returns a struct ``ok boolean, alert struct<name, change, up, price,
    alert_time>``.  ``ok`` is false for an undecodable payload.  A null
    payload or the JSON literal ``null`` is decodable and gives a null alert.
    """
    return decode_json(value, ALERT_JSON, ALERT_DEFAULTS, "alert", {"timestamp": "alert_time"})


def decode_quantity(value: str | Column) -> Column:
    """Decode a quantity-event JSON payload.

    Returns a struct ``ok boolean, event struct<product, quantity,
    payload_timestamp>``; numbers outside their type are undecodable.
    """
    return decode_json(value, QUANTITY_JSON, QUANTITY_DEFAULTS, "event",
                       {"timestamp": "payload_timestamp"})


def encode_json(record: Column) -> Column:
    """Encode a struct as UTF-8 JSON bytes; null fields are written as null.

    Zone-less times are written as ISO-8601 with their microseconds.
    """
    text = F.to_json(record, {"ignoreNullFields": "false",
                              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.encode(text, "UTF-8")


def encode_alert(name, change, up, price, alert_time) -> Column:
    """Encode alert fields as UTF-8 JSON bytes; null fields are written as null."""
    return encode_json(F.struct(_col(name).alias("name"), _col(change).alias("change"),
                                _col(up).alias("up"), _col(price).alias("price"),
                                _col(alert_time).alias("timestamp")))
