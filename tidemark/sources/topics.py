"""Decoding of keyed topic records (quote, news and insight messages).

A record's ``value`` is UTF-8 JSON. Decoding is tolerant: a value that is not
a JSON object gives all-NULL fields, a bad field gives NULL for that field
only, and unknown fields are ignored. Each decoded row keeps ``msg_id`` and
``publish_ts`` when the input has them, and a ``valid_json`` flag so that
callers can quarantine records instead of dropping them silently.

The same functions run on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.timestamps import parse_iso_instant

_CORRUPT = "_corrupt_record"
#: JSON has no strings in single quotes; Spark reads them unless told not to.
_STRICT = {"allowSingleQuotes": "false"}


def _wire_schema(schema: T.StructType) -> T.StructType:
    """The JSON schema of a record: timestamps are read as text, then parsed
    strictly; a corrupt-record column flags values that did not parse."""
    fields = [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
        for f in schema.fields
    ]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType())])


def value_text(value: Column | str = "value") -> Column:
    """The record value as text; NULL when the bytes are not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.is_valid_utf8(v.cast("string")), v.cast("string"))


def closes_at_end(text: Column) -> Column:
    """Whether a text that Spark could read as a JSON object is nothing but that object.

    Spark's reader stops at the object's closing brace. If the first closing
    brace ends the text, nothing can follow it. The others are read again as
    the first of two elements of an array; the second, a checksum of the text,
    is only found there if the text is exactly one value.
    """
    bare = F.regexp_replace(text, r"\s+$", "")
    check = F.crc32(text.cast("binary"))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")), "array<string>", _STRICT)
    alone = (F.size(both) == 2) & (F.get(both, F.lit(1)) == check.cast("string"))
    # Most texts have no white space to take off, which a plain look at the end tells.
    closed = F.when(F.instr(text, "}") == F.length(text), F.lit(True)).when(F.instr(bare, "}") == F.length(bare), F.lit(True))
    return closed.otherwise(F.coalesce(alone, F.lit(False)))


def decode_values(df: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Decode ``value`` with ``schema``; adds the schema's fields and ``valid_json``.

    Columns of ``df`` other than ``key`` and ``value`` are kept in front.
    """
    wire = _wire_schema(schema)
    text = value_text(value)
    parsed = F.from_json(F.col("_text"), wire, _STRICT | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    keep = [c for c in df.columns if c not in ("key", value)]
    staged = df.select(*keep, text.alias("_text")).select(
        *keep, "_text", parsed.alias("_d")
    )
    # A corrupt flag also marks objects with one bad field; only for those
    # rows is the text parsed a second time, as a plain map, to tell the two apart.
    is_object = (
        F.when(F.col("_d").isNull(), F.lit(False))
        .when(F.col(f"_d.{_CORRUPT}").isNull(), F.lit(True))
        .otherwise(F.from_json(F.col("_text"), "map<string,string>", _STRICT).isNotNull())
    )
    is_object = F.when(is_object, closes_at_end(F.col("_text"))).otherwise(F.lit(False))
    staged = staged.select(*keep, "_text", "_d", is_object.alias("valid_json"))
    out = []
    for f in schema.fields:
        raw = F.col(f"_d.{f.name}")
        if isinstance(f.dataType, T.TimestampType):
            raw = parse_iso_instant(raw)
        elif isinstance(f.dataType, T.DoubleType):
            raw = _number_not_string(raw, f.name)
        elif isinstance(f.dataType, T.StringType):
            raw = _string_not_other(raw, f.name)
        out.append(F.when(F.col("valid_json"), raw).alias(f.name))
    decoded = staged.select(*keep, *out, "valid_json")
    # Later filters on decoded fields (NULL tickers, join keys) would be pushed
    # below the projection and parse every value twice; a generator keeps
    # them above it.
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def _is_string(name: str) -> Column:
    """Whether the object's field is a JSON string. Bare NaN and Infinity, which
    only numbers can be, are taken out for the parser that knows types."""
    plain = F.regexp_replace("_text", r":\s*-?(NaN|Infinity|INF)\b", ":0")
    node = F.variant_get(F.try_parse_json(plain), f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(node) == F.lit("STRING"), F.lit(False))


def _number_not_string(value: Column, name: str) -> Column:
    """Spark's JSON reader turns the strings "NaN" and "Infinity" into doubles;
    a number given as a string is NULL here. Only non-finite values, which
    are rare, pay for the check on the field's type."""
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(special, F.when(~_is_string(name), value)).otherwise(value)


def _string_not_other(value: Column, name: str) -> Column:
    """Spark's JSON reader gives numbers, booleans, arrays and objects as text
    where a string is wanted; they are NULL here. Only values that begin like
    one of those pay for the check on the field's type."""
    other = value.rlike(r"^([-+0-9{\[]|NaN|Inf|INF|true$|false$)")
    return F.when(other, F.when(_is_string(name), value)).otherwise(value)


def _chosen(schema: T.StructType, fields: tuple[str, ...]) -> T.StructType:
    return T.StructType([schema[name] for name in fields]) if fields else schema


def decode_quotes(messages: DataFrame, *fields: str) -> DataFrame:
    """Quote records: ticker, timestamp, OHLC, 64-bit volume, momentum_pct, or only ``fields``."""
    return decode_values(messages, _chosen(schemas.QUOTE, fields))


def decode_news(messages: DataFrame, *fields: str) -> DataFrame:
    """News records: ticker, timestamp, headline, summary, publisher, link, or only ``fields``."""
    return decode_values(messages, _chosen(schemas.NEWS, fields))


def decode_insights(records: DataFrame) -> DataFrame:
    """Insight records as written by :func:`tidemark.sources.sinks.encode_insights`."""
    return decode_values(records, schemas.INSIGHT)


def quarantine_reason(decoded: DataFrame) -> Column:
    """Why a decoded record cannot be placed in any window, or NULL if it can.

    The first reason that applies: ``not_json``, ``no_ticker`` (NULL or
    empty), ``bad_timestamp``. NULL or NaN prices and blank headlines pass;
    the aggregations handle them.
    """
    return (
        F.when(~F.col("valid_json"), F.lit("not_json"))
        .when(F.col("ticker").isNull() | (F.col("ticker") == F.lit("")), F.lit("no_ticker"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
    )


def split_quarantine(messages: DataFrame, decoder) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into (passing decoded rows, failing raw rows with reason).

    The failing side keeps ``key`` and ``value`` bytes so the records can be
    written to a quarantine table and replayed after a fix. Together the two
    sides cover the input exactly once.
    """
    decoded = decoder(messages.withColumn("_raw_key", F.col("key")).withColumn("_raw_value", F.col("value")))
    reason = quarantine_reason(decoded)
    tagged = decoded.withColumn("reason", reason)
    passing = tagged.filter(F.col("reason").isNull()).drop("reason", "_raw_key", "_raw_value")
    failing = tagged.filter(F.col("reason").isNotNull()).select(
        "msg_id",
        "publish_ts",
        "reason",
        F.col("_raw_key").alias("key"),
        F.col("_raw_value").alias("value"),
    )
    return passing, failing


#: The fields that decide whether a record can be placed in a window.
PLACED_BY = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("timestamp", T.TimestampType())])


def rejected(messages: DataFrame) -> DataFrame:
    """msg_id, publish_ts, key, value, reason of the records that no window takes.

    The reasons are those of :func:`quarantine_reason`. The record's bytes are
    kept, so it can be sent again after a fix.
    """
    kept = messages.select("msg_id", "publish_ts", F.col("key").alias("_key"), F.col("value").alias("_value"), "value")
    decoded = decode_values(kept, PLACED_BY)
    failing = decoded.withColumn("reason", quarantine_reason(decoded)).filter(F.col("reason").isNotNull())
    return failing.select("msg_id", "publish_ts", F.col("_key").alias("key"), F.col("_value").alias("value"), "reason")
