"""Read quarantined messages whose damage can be undone.

* ``array``  - several messages sent as one JSON array; each object in it is a message,
* ``quotes`` - an object whose strings stand in single quotes,
* ``cut``    - text that breaks off inside an object; the fields before the break are whole,
* ``number`` - an object with an unreadable number, which then counts as absent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.operators.decode import COORDINATES, MESSAGE_TYPE, decoded_struct, is_object_text, parse_message

STRICT_BUT_QUOTES = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

_PLAIN, _ESCAPE = r'[^"\\\x00-\x1f]*', r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = rf'"{_PLAIN}(?:{_ESCAPE}{_PLAIN})*'
_WHOLE = r"-?(?:0|[1-9][0-9]*)"
TOKEN = re.compile(
    rf'[ \t\r\n]*(?:(?P<string>{_STRING}")|(?P<number>{_WHOLE}(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?(?![0-9.eE+-]))'
    r"|(?P<word>true|false|null)|(?P<mark>[\[\]{},:]))")
TORN_TOKEN = re.compile(
    rf'[ \t\r\n]*(?:(?P<string>{_STRING}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?)'
    rf"|(?P<other>-|{_WHOLE}(?:\.[0-9]*|(?:\.[0-9]+)?[eE][-+]?[0-9]*)?|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?))?\Z")
VALUE = {"string", "number", "word", "{", "["}


def complete_fields(text: str | None) -> str | None:
    """The object that is left of a text broken off inside it: its whole top-level fields.

    Null when the text is anything but the beginning of a JSON object.  A number at the very
    end may have lost digits, so it is not whole.
    """
    if text is None:
        return None
    inside, expected, key, at, end = [], {"{"}, False, 0, 0
    while at < len(text):
        token = TOKEN.match(text, at)
        if token is None or token["number"] and token.end() == len(text):
            torn = TORN_TOKEN.match(text, at)
            begun = torn and ("string" if torn["string"] else "word" if torn["other"] else None)
            if torn is None or begun and begun not in expected:
                return None
            break
        symbol = token["mark"] or token.lastgroup
        if symbol not in expected:
            return None
        at = token.end()
        if symbol in ("{", "["):
            inside.append(symbol)
            expected, key = ({"string", "}"}, True) if symbol == "{" else (VALUE | {"]"}, False)
        elif symbol == ",":
            expected, key = ({"string"}, True) if inside[-1] == "{" else (VALUE, False)
        elif symbol == ":":
            expected = VALUE
        elif key and symbol == "string":
            expected, key = {":"}, False
        else:  # a value ends here
            if symbol in ("}", "]"):
                inside.pop()
            if not inside:
                return None
            expected, key = {",", "}" if inside[-1] == "{" else "]"}, False
            if len(inside) == 1:
                end = at
    if not inside:
        return None
    return (text[:end] if end else "{") + "}"


def recover_malformed(quarantined: DataFrame) -> DataFrame:
    """The RSVPs in quarantined messages (coordinates, value, reason), one row per message found.

    ``item`` is a message's place in its array, else 0, and ``repair`` what was undone.  The
    other fields follow ``decode_rsvps``.  Messages without a response in text give no row.
    Repeats of a record count once.  Only cut texts pass through Python.
    """
    value, reason = F.col("value"), F.col("reason")
    rows = quarantined.select(*COORDINATES, "value", "reason").dropDuplicates(COORDINATES)
    object_text = lambda v: F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.to_json(v))
    wrapped = F.concat(F.lit("["), value, F.lit("]"))
    requoted = F.from_json(F.when((reason == "syntax") & is_object_text(value), wrapped), "array<variant>", STRICT_BUT_QUOTES)
    rows = rows.withColumn("_requoted", F.when(F.size(requoted) == 1, object_text(F.get(requoted, F.lit(0)))))
    cut = F.udf(complete_fields, "string", useArrow=True)
    rows = rows.withColumn("_cut", cut(F.when((reason == "syntax") & F.col("_requoted").isNull(), value)))

    found = lambda item, repair, text: F.struct(
        item.cast("int").alias("item"), F.lit(repair).alias("repair"), text.alias("text"))
    elements = F.try_variant_get(parse_message(F.when(reason == "not_object", value)), "$", "array<variant>")
    messages = (
        F.when(reason == "not_object", F.transform(elements, lambda e, k: found(k, "array", object_text(e))))
        .when(reason == "bad_number", F.array(found(F.lit(0), "number", value)))
        .when(F.col("_requoted").isNotNull(), F.array(found(F.lit(0), "quotes", F.col("_requoted"))))
        .when(F.col("_cut").isNotNull(), F.array(found(F.lit(0), "cut", F.col("_cut")))))
    keys = [*COORDINATES, "item", "repair"]
    parsed = rows.select(*COORDINATES, F.inline(messages)).select(*keys, parse_message(F.col("text")).alias("_variant"))
    read = parsed.select(
        *keys, F.schema_of_variant(F.try_variant_get("_variant", "$.response", "variant")).alias("_type"),
        F.try_variant_get("_variant", "$", MESSAGE_TYPE).alias("_msg"))
    fields = read.filter(F.col("_type") == "STRING").select(
        *keys, decoded_struct(F.col("_msg"), F.lit(None)).alias("_rsvp"))
    return fields.select(*keys, *[f"_rsvp.{c}" for c in (
        "response", "rsvp_id", "mtime", "guests", "event_name", "topic_names")])
