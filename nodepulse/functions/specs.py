"""Specification records: flat JSON objects, several per message.

Objects are found with one regular expression that treats complete JSON
strings as opaque, so braces or ``} {`` inside a group name never split a
record, and an unclosed object yields nothing.  Each object is parsed with a
fixed schema of seven optional strings; text that is not valid JSON is
dropped, not failed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodepulse.functions.lines import decode_utf8

# '{', then runs of characters other than braces and quotes or complete
# JSON strings (a backslash escapes the next character), then '}'.
OBJECT_PATTERN = r'(?s)\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}'

SPEC_FIELDS = [
    "servidor_nombre",
    "servidor_grupo",
    "nombre",
    "dia_inicio",
    "dia_fin",
    "hora_inicio",
    "hora_fin",
]

_CORRUPT = "_corrupt_record"

SPEC_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in SPEC_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)

# Strict JSON: reject single quotes and other lenient forms, keep malformed
# text in the corrupt-record column so it can be dropped.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

LOG_ORDER = ["broker_ts", "kafka_partition", "kafka_offset", "position"]


def split_spec_records(spec_messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per JSON object in a message: ``keep``, ``position`` (1-based), ``object_text``."""
    keep = keep or ["message_id"]
    objects = F.regexp_extract_all(decode_utf8(F.col("value")), F.lit(OBJECT_PATTERN), 0)
    return spec_messages.select(*keep, F.posexplode(objects).alias("_pos", "object_text")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "object_text"
    )


def parse_object(text: Column) -> Column:
    return F.from_json(text, SPEC_SCHEMA, JSON_OPTIONS)


def parse_spec_json(spec_messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid objects with the seven fields, NULL where a key is absent or null."""
    keep = keep or ["message_id"]
    objects = split_spec_records(spec_messages, keep)
    parsed = objects.select(*keep, "position", parse_object(F.col("object_text")).alias("_spec"))
    return parsed.where(F.col(f"_spec.{_CORRUPT}").isNull()).select(
        *keep, "position", *[F.col(f"_spec.{f}").alias(f) for f in SPEC_FIELDS]
    )


def spec_records(spec_messages: DataFrame) -> DataFrame:
    """Parsed objects with their position in the log (broker time, partition, offset, position)."""
    return parse_spec_json(spec_messages, keep=["message_id", "broker_ts", "kafka_partition", "kafka_offset"])


# JSON types by the SQL type of a variant; whatever else there is is a number.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def unexpected_fields(spec_messages: DataFrame) -> DataFrame:
    """Fields of the objects that the fixed schema leaves out, by name and JSON type.

    These are fields of another name, and the seven where their value is neither text nor
    null.  ``unrecognised`` counts the objects that are therefore neither a node nor a shift record.
    """
    objects = split_spec_records(spec_messages, ["broker_ts"])
    valid = F.col(f"_spec.{_CORRUPT}").isNull() & F.col("_object").isNotNull()
    objects = objects.select("broker_ts", parse_object(F.col("object_text")).alias("_spec"), F.try_parse_json("object_text").alias("_object")).where(valid)

    def is_text(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get("_object", f"$.{name}", "variant")) == "STRING", F.lit(False))

    objects = objects.select("broker_ts", "_object", (~(is_text("servidor_nombre") | is_text("nombre"))).alias("_unused"))
    fields = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("_object").outer()))
    kind = F.schema_of_variant("value")
    json_type = F.when(kind.startswith("ARRAY"), "array")
    for sql, name in JSON_TYPES.items():
        json_type = json_type.when(kind == sql, name)
    fields = fields.select(F.col("key").alias("field"), json_type.otherwise("number").alias("json_type"), "broker_ts", "_unused")
    expected = F.col("field").isin(SPEC_FIELDS) & F.col("json_type").isin("string", "null")
    return fields.where(~expected).groupBy("field", "json_type").agg(
        F.count("*").alias("objects"),
        F.count_if("_unused").alias("unrecognised"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
