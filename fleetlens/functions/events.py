"""Expressions over extended-event payloads.

A payload is one ``<event>`` element: attributes ``name`` and ``timestamp``,
then ``<data name=...><value>..</value></data>`` and
``<action name=...><value>..</value></action>`` children.  It is parsed once
with ``from_xml`` (JVM side) into a struct and every field is read from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payloads are parsed inside an outer element, so that comments around the
# event and a second root show up instead of ending the parse.
_OUTER = "event-payload"
PAYLOAD_SCHEMA = (
    "event array<struct<_name:string, _timestamp:string, "
    "data:array<struct<_name:string, value:string>>, "
    "action:array<struct<_name:string, value:string>>>>, "
    "_corrupt_record string"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Values keep their blanks exactly as logged.
    "ignoreSurroundingSpaces": "false",
}
_DECLARATION = r"^<\?xml\s[^>]*\?>"
# Blanks, comments and processing instructions may surround the root element.
_AROUND = r"\s*+(?:(?:<!--.*?-->|<\?.*?\?>)\s*+)*+"
_EVENT_FIRST = rf"(?s)^{_AROUND}<event[\s/>]"
_EVENT_LAST = rf"(?s)(?:</event\s*>|^{_AROUND}<event[^<]*/>){_AROUND}$"


def parse_payload(payload: Column) -> Column:
    """Struct of the parsed payload: its ``event`` elements, and the text if
    it is not well-formed."""
    body = F.regexp_replace(payload, _DECLARATION, "")
    return F.from_xml(F.concat(F.lit(f"<{_OUTER}>"), body, F.lit(f"</{_OUTER}>")), PAYLOAD_SCHEMA, _XML_OPTIONS)


def is_well_formed(payload: Column, parsed: Column) -> Column:
    """True for a well-formed document whose one root is an ``<event>``."""
    one_event = parsed["_corrupt_record"].isNull() & (F.size(parsed["event"]) == 1)
    return F.coalesce(one_event & payload.rlike(_EVENT_FIRST) & payload.rlike(_EVENT_LAST), F.lit(False))


def first_value(elements: Column, name: str) -> Column:
    """Value text of the first element whose name attribute equals ``name``."""
    return F.get(F.filter(elements, lambda e: e["_name"] == F.lit(name)), 0)["value"]


def event_time_millis(timestamp_text: Column) -> Column:
    """The ISO event time rounded to milliseconds (half up)."""
    micros = F.unix_micros(F.try_to_timestamp(timestamp_text))
    return F.timestamp_millis(F.floor((micros + F.lit(500)) / F.lit(1000)).cast("long"))


def bit_value(text: Column) -> Column:
    """Three-valued flag from free text, after cutting it to five characters.

    'true'/'false' in any case, integers (non-zero is true) and blank
    (false) are understood; anything else is null.
    """
    t = F.trim(F.substring(text, 1, 5))
    low = F.lower(t)
    return (F.when(text.isNull(), F.lit(None).cast("boolean"))
            .when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .when(t == "", F.lit(False))
            .when(t.rlike(r"^[+-]?[0-9]+$"), t.cast("long") != 0)
            .otherwise(F.lit(None).cast("boolean")))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * 3600)
