"""Column expressions that decode log payloads and read typed fields from JSON.

All of them are built-in Spark expressions (no Python UDFs), so they run inside
whole-stage code generation next to the scan.  JSON is parsed once into a
VARIANT and fields are read from it by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a text that is one JSON object looks like from outside.
_BRACED = r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
# The last instant a timestamp can hold: 9999-12-31 23:59:59 UTC, in epoch seconds.
MAX_EPOCH_SECONDS = 253402300799
# JSON number kinds as named by schema_of_variant.
_NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def key_value_map(key_str: Column | str, text: Column | str) -> Column:
    """A one-entry map ``{key: text}``, or null when the key is null."""
    k, t = _c(key_str), _c(text)
    return F.when(k.isNotNull(), F.create_map(k, t))


def parse_object(text: Column | str) -> Column:
    """Parse text into a VARIANT when it is exactly one JSON object; null otherwise.

    Spark's parser stops after the first complete value and ignores what follows.
    So the text is parsed as the first element of an array whose second element is
    the text's own hash: the hash is found there only if nothing but one value
    stands before it.
    """
    # The lambda names the parsed value, so that it is parsed once and used twice.
    return F.transform(
        F.array(_sealed(_c(text))), lambda v: F.when(_is_whole(v, _c(text)), F.variant_get(v, "$[0]", "variant"))
    )[0]


def _sealed(text: Column) -> Column:
    """The array of what is parsed from a text in braces and the text's hash."""
    array = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
    return F.when(text.rlike(_BRACED), F.try_parse_json(array))


def _is_whole(sealed: Column, text: Column) -> Column:
    return F.try_variant_get(sealed, "$[1]", "long") == F.xxhash64(text)


def _with_parsed(df: DataFrame, text: str) -> DataFrame:
    """Add ``_v``, an array whose first element is the object that ``text`` holds; null for other texts.

    Its fields are read in place (``$[0].name``), as copying the object out costs more than reading them.
    """
    sealed = df.withColumn("_v", _sealed(F.col(text)))
    return sealed.withColumn("_v", F.when(_is_whole(F.col("_v"), F.col(text)), F.col("_v")))


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` produced a value."""
    return parsed.isNotNull()


def _field_kind(parsed: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


def json_int(parsed: Column, path: str) -> Column:
    """An int field: a JSON integer, a number truncated toward zero, or a string
    holding a base-10 integer, within the int range; null for anything else
    (booleans, null, objects, arrays, other strings, out of range)."""
    as_int = F.try_variant_get(parsed, path, "int")
    # Only integers and strings read like one, so the kind is looked up for the few other values.
    reads_as_integer = F.try_variant_get(parsed, path, "string").rlike(r"\A[+-]?[0-9]+\z")
    kind = _field_kind(parsed, path)
    return F.when(reads_as_integer, as_int).when(kind.isin(_NUMBER_TYPES) | kind.startswith("DECIMAL"), as_int)


def json_string(parsed: Column, path: str) -> Column:
    """A string field, only when it is a JSON string; null otherwise."""
    # Of all JSON values only strings convert to bytes.
    return F.try_variant_get(parsed, path, "binary").cast("string")


def parse_epoch(raw: Column | str, unit: str = "s") -> Column:
    """Timestamp from text such as ``/Date(1411000000)/`` or ``/Date(1411000000-0700)/``.

    Takes the digits right after the last ``(`` that is followed by a digit, as
    whole ``unit`` (``"s"`` by default, or ``"ms"``) since the epoch; a zone
    suffix is ignored.  Null without such digits or past year 9999.
    """
    if unit not in ("s", "ms"):
        raise ValueError("unit must be 's' or 'ms'")
    return _instant(_epoch_number(_c(raw)), unit)


def _epoch_number(raw: Column) -> Column:
    return F.regexp_extract(raw, r"(?s)^.*\(([0-9]+)", 1).try_cast("long")


def _instant(n: Column, unit: str = "s") -> Column:
    if unit == "ms":
        return F.when(n <= F.lit(MAX_EPOCH_SECONDS * 1000 + 999), F.timestamp_millis(n))
    return F.when(n <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(n))


def event_type(text: Column | str) -> Column:
    """Top-level ``eventType`` when the text is a JSON object and it is a string."""
    return json_string(parse_object(text), "$.eventType")


def user_id(text: Column | str, field: str = "userId") -> Column:
    """Top-level integer user id (case-sensitive name), -1 when unreadable."""
    return F.coalesce(json_int(parse_object(text), f"$.{field}"), F.lit(-1))


# Fields of an API event, in the order they are read.
API_FIELDS = [
    ("user_id", "$.userId", "int"),
    ("app_session_id", "$.appSessionId", "string"),
    ("event_id", "$.eventId", "int"),
    ("event_type", "$.eventType", "string"),
    ("raw_time", "$.timestamp", "string"),
]


def api_event_columns(text: Column | str, cascade: bool = True) -> list[Column]:
    """Columns user_id, app_session_id, event_id, event_type, event_time.

    Fields are read in order; with ``cascade`` the first missing or ill-typed
    field leaves itself and every later one at its default (-1 for ints, null
    otherwise).  Without it, every field is read on its own.
    """
    parsed = parse_object(text)
    ok = F.lit(True)
    out = []
    for name, path, kind in API_FIELDS:
        value = json_int(parsed, path) if kind == "int" else json_string(parsed, path)
        good = value.isNotNull()
        ok = (ok & good) if cascade else good
        if kind == "int":
            out.append(F.when(ok, value).otherwise(F.lit(-1)).alias(name))
        elif name == "raw_time":
            out.append(parse_epoch(F.when(ok, value)).alias("event_time"))
        else:
            out.append(F.when(ok, value).alias(name))
    return out


def page_view_columns(text: Column | str) -> list[Column]:
    """Columns time, userid, pagename, readable of a page-view payload.

    ``readable`` needs a JSON object with an integer ``time`` and a string
    ``pagename``.  ``userid`` is the integer ``userid`` as text, or 'anonymous'.
    """
    parsed = parse_object(text)
    t = json_int(parsed, "$.time")
    page = json_string(parsed, "$.pagename")
    uid = json_int(parsed, "$.userid")
    return [
        t.cast("long").alias("time"),
        F.coalesce(uid.cast("string"), F.lit("anonymous")).alias("userid"),
        page.alias("pagename"),
        (t.isNotNull() & page.isNotNull()).alias("readable"),
    ]


def computed_once(columns: list[Column]) -> Column:
    """Emit ``columns`` through a one-row generator.

    A filter on generated columns cannot be pushed below the generator, so a
    later ``where`` on an extracted field tests the stored value instead of
    re-running the whole extraction inside the filter.
    """
    return F.inline(F.array(F.struct(*columns)))


def with_api_event(df: DataFrame, text: str, cascade: bool = True, object_flag: str | None = None) -> DataFrame:
    """Add user_id, app_session_id, event_id, event_type, event_time from ``text``.

    Same rules as ``api_event_columns``, staged so each payload is parsed once:
    one projection parses the text, the next reads each field from the parsed
    value, the last applies the cascade.  Each stage references its input more
    than once, so the optimizer keeps them apart instead of re-parsing per use.
    ``object_flag`` names an optional boolean column: the text is a JSON object.
    """
    parsed = _with_parsed(df, text)
    flag = [F.col("_v").isNotNull().alias(object_flag)] if object_flag else []

    def field(name: str, path: str, kind: str) -> Column:
        value = (json_int if kind == "int" else json_string)(F.col("_v"), path.replace("$", "$[0]"))
        return (_epoch_number(value) if name == "raw_time" else value).alias(f"_f_{name}")

    fields = parsed.select("*", *flag, *[field(*f) for f in API_FIELDS]).drop("_v")
    ok = F.lit(True)
    out = []
    for name, _, kind in API_FIELDS:
        value = F.col(f"_f_{name}")
        ok = (ok & value.isNotNull()) if cascade else value.isNotNull()
        if kind == "int":
            out.append(F.when(ok, value).otherwise(F.lit(-1)).alias(name))
        elif name == "raw_time":
            out.append(_instant(F.when(ok, value)).alias("event_time"))
        else:
            out.append(F.when(ok, value).alias(name))
    keep = [c for c in fields.columns if not c.startswith("_f_")]
    return fields.select(*keep, computed_once(out))


def with_event_type(df: DataFrame, text: str, name: str = "event_type") -> DataFrame:
    """Add the top-level string ``eventType`` of ``text``, parsing it once."""
    parsed = _with_parsed(df, text)
    out = parsed.select("*", computed_once([json_string(F.col("_v"), "$[0].eventType").alias(name)]))
    return out.drop("_v")


def with_page_view(df: DataFrame, text: str) -> DataFrame:
    """Add time, userid, pagename and readable of a page-view payload, parsing once."""
    parsed = _with_parsed(df, text)
    fields = parsed.select(
        "*",
        json_int(F.col("_v"), "$[0].time").alias("_t"),
        json_string(F.col("_v"), "$[0].pagename").alias("_p"),
        json_int(F.col("_v"), "$[0].userid").alias("_u"),
    ).drop("_v")
    return fields.select(
        *[c for c in fields.columns if c not in ("_t", "_p", "_u")],
        computed_once([
            F.col("_t").cast("long").alias("time"),
            F.coalesce(F.col("_u").cast("string"), F.lit("anonymous")).alias("userid"),
            F.col("_p").alias("pagename"),
            (F.col("_t").isNotNull() & F.col("_p").isNotNull()).alias("readable"),
        ]),
    )


def with_user_id(df: DataFrame, text: str, name: str = "userid", field: str = "userId") -> DataFrame:
    """Add the top-level integer user id of ``text`` (-1 when unreadable), parsing it once."""
    parsed = _with_parsed(df, text)
    uid = F.coalesce(json_int(F.col("_v"), f"$[0].{field}"), F.lit(-1))
    return parsed.select("*", computed_once([uid.alias(name)])).drop("_v")
