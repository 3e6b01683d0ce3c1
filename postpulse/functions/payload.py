"""Message payload codecs: decode, parse, serialize and small text helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schemas

# ISO-8601 date-time with a zone, as written by the serializer.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Timestamps are written with microseconds, so a parse gives back the instant.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                      "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

PREVIEW_LENGTH = 50
DELETED = "Deleted"


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text (null stays null)."""
    return value.cast("string")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Instant of an epoch in seconds, fractions kept to the microsecond."""
    return F.when(F.isnan(seconds) | (F.abs(seconds) > 1e13), F.lit(None).cast("timestamp")) \
        .otherwise(F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("long")))


def utc_day_of_epoch(seconds: Column) -> Column:
    """UTC calendar day of an epoch in seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return utc_day_of_epoch(F.unix_micros(ts) / F.lit(1_000_000))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3600))


# Variant types of a JSON number.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_created(created: Column) -> Column:
    """``created_utc`` from its JSON value held as a variant.

    A JSON number is an epoch in seconds (integer or fractional); a JSON
    string is ISO-8601 text with a zone. Anything else, including a quoted
    number, gives null.
    """
    kind = F.schema_of_variant(created)
    number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    epoch = F.when(number, F.try_variant_get(created, "$", "double"))
    text = F.when(kind == "STRING", F.try_variant_get(created, "$", "string"))
    iso = F.when(text.rlike(ISO_WITH_ZONE), text.try_cast("timestamp"))
    return F.coalesce(epoch_to_timestamp(epoch), iso)


_TEXT_FIELDS = {f.name for f in schemas.PAYLOAD.fields if isinstance(f.dataType, T.StringType)}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: This key follows the payload in the text that is parsed, so whatever is wrong with the payload hides it.
_END = "end of payload"


def _read_object(value: Column, fields: dict[str, str]) -> Column:
    """One strict parse of a payload: a struct of ``post``, with the given fields, and ``whole``.

    ``whole`` is true only when the payload is exactly one valid JSON value;
    ``post`` is null when that isn't an object.
    """
    inner = ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())
    text = F.concat(F.lit('{"post":'), decode_payload(value), F.lit(f',"{_END}":true}}'))
    return F.from_json(text, f"struct<`post`: struct<{inner}>, `{_END}`: boolean>", _STRICT_JSON)


def _object_of(parsed: Column) -> Column:
    return F.when(parsed[_END], parsed["post"])


def from_payload(value: Column, fields: Sequence[str], use: Callable[[Column], Column]) -> Column:
    """``use`` of the payload's object, with the given fields as variants; null when the payload is no JSON object.

    The payload is parsed once, however often ``use`` names the object. A field
    that is missing is null; one that holds a JSON null isn't.
    """
    parsed = F.array(_read_object(value, dict.fromkeys(fields, "variant")))
    return F.transform(F.transform(parsed, _object_of), use)[0]


def json_string(value: Column) -> Column:
    """Text of a variant that holds a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_integer(value: Column) -> Column:
    """A variant that holds a JSON integer of at most 32 bits; null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def with_payload(messages: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Add ``payload``: the fields of each message's JSON object, or null when its value is anything else.

    Text fields and ``created_utc`` are variants, which tell JSON types apart.
    With ``keep_nulls`` the numbers are too, so a JSON null differs from a
    missing key.
    """
    fields = {f.name: "int" if isinstance(f.dataType, T.IntegerType) and not keep_nulls else "variant" for f in schemas.PAYLOAD.fields}
    return (messages.withColumn("payload", _read_object(F.col("value"), fields))
            .withColumn("payload", _object_of(F.col("payload"))))


def post_fields(messages: DataFrame) -> list[Column]:
    """The canonical post fields of messages that :func:`with_payload` has read."""
    kinds = {f.name: f.dataType for f in messages.schema["payload"].dataType.fields}
    fields = []
    for name in schemas.POST_FIELDS:
        value = F.col(f"payload.{name}")
        if name == "created_utc":
            value = parse_created(value)
        elif name == "subreddit":
            value = F.coalesce(json_string(value), F.col("topic"))
        elif name in _TEXT_FIELDS:
            value = json_string(value)
        elif isinstance(kinds[name], T.VariantType):
            value = json_integer(value)
        fields.append(value.alias(name))
    return fields


def parse_posts(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Parse each envelope's payload into the canonical post fields.

    One ``from_json`` with a declared schema reads every field; keys match in
    exact case; integers outside the 32-bit range, quoted numbers and
    fractions give null for that field only; a payload that is not exactly one
    JSON object gives null fields. ``subreddit`` is the payload's when it is a
    string, else the topic.
    """
    read = with_payload(messages)
    return read.select(*keep, *post_fields(read))


def payload_title(value: Column) -> Column:
    """Title of a raw payload when it is a JSON string, else null."""
    return from_payload(value, ["title"], lambda post: json_string(post["title"]))


def extract_title(value: Column) -> Column:
    """Title text of a raw payload; one space when there is no usable title."""
    return F.coalesce(from_payload(value, ["title"], lambda post: post["title"].cast("string")), F.lit(" "))


def title_preview(title: Column, length: int = PREVIEW_LENGTH) -> Column:
    """First ``length`` code points, with no ellipsis and no trimming."""
    return F.substring(title, 1, length)


def fill_deleted(text: Column, empty_too: bool = False) -> Column:
    """``Deleted`` for a null (and optionally empty) value."""
    if empty_too:
        return F.coalesce(F.nullif(text, F.lit("")), F.lit(DELETED))
    return F.coalesce(text, F.lit(DELETED))


def serialize_posts(posts: DataFrame) -> Column:
    """One JSON object per row with every canonical field; nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in schemas.POST_FIELDS]), JSON_WRITE_OPTIONS)
