"""JSON text to typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# The social-media message layout carried in each log record's value.
PLACE_SCHEMA = T.StructType(
    [
        T.StructField("coordinates", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("placeType", T.StringType()),
        T.StructField("fullName", T.StringType()),
        T.StructField("countryCode", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("hashTags", T.ArrayType(T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("userScreenName", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("createdAt", T.LongType()),
        T.StructField("retweetCount", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("favoriteCount", T.IntegerType()),
        T.StructField("user", T.StringType()),
        T.StructField("place", PLACE_SCHEMA),
    ]
)


def message_fields(*names: str) -> T.StructType:
    """The message schema cut down to ``names``.

    Parsing with fewer fields gives the same values for those fields (a field
    that does not fit its type never affects the others) and skips the work
    of converting the rest.
    """
    return T.StructType([MESSAGE_SCHEMA[n] for n in names])


def with_corrupt_column(schema: T.StructType, name: str = CORRUPT_COLUMN) -> T.StructType:
    """``schema`` plus a string column that receives the text of bad records."""
    if name in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(name, T.StringType())])


def parse_json(text: Column, schema: T.StructType, keep_corrupt: bool = False) -> Column:
    """Parse JSON text against ``schema``.

    Absent fields and fields outside the schema give nothing; a field whose
    value does not fit its type is null while the other fields keep their
    values. Text that is not one complete JSON object (cut short, not JSON,
    an array, two objects, text after the object) gives null for every field,
    even where Spark could read some fields; a null or empty value gives null.
    With ``keep_corrupt`` the struct gains a ``_corrupt_record`` field
    holding the text of any bad record.
    """
    parsed = F.from_json(
        text,
        with_corrupt_column(schema),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )
    complete = is_json_object(text)
    if keep_corrupt:
        empty = F.struct(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
            text.alias(CORRUPT_COLUMN),
        )
        return F.when(complete | parsed.isNull(), parsed).otherwise(empty)
    fields = F.struct(*[parsed.getField(f.name).alias(f.name) for f in schema.fields])
    return F.when(parsed.isNotNull() & complete, fields)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object and nothing else, else false (never null).

    Spark's parser stops after the first object. Put into an array, the text
    must be its only element, and the first of two with another one behind it.
    Quotation marks are double; Spark alone would take single ones too.
    """

    def elements(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))

    outside = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    quoted = text.contains("'") & outside.contains("'")
    return F.coalesce(text.rlike(r"^\s*\{") & (elements("]") == 1) & (elements(",0]") == 2) & ~quoted, F.lit(False))
