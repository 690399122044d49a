"""Intake batches delivered by mail: message selection, body and attachment decoding, CSV records.

A mailbox table holds one row per message with its labels, headers and parts; part data is
URL-safe base64 of UTF-8. Everything here is a column expression over that table: messages
are selected with higher-order functions on the header array, decoded with ``unbase64``,
split into lines with ``posexplode`` and into fields with a quote-aware ``split``. Fields are
bound to the header row by name (the first column of that name), so a reordered export
still reads correctly.
No Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTAKE_SENDER = "Intake Desk <intake@scans.example.test>"
SCAN_SUBJECT_PREFIX = "Scan results"

# A comma outside double quotes: followed by an even number of quote characters.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def first_header(name: str) -> Column:
    """Value of the first header called ``name``; null when the message has none."""
    return F.get(F.filter("headers", lambda h: h["name"] == F.lit(name)), 0)["value"]


def decode_part(data: Column) -> Column:
    """URL-safe base64 text to a UTF-8 string (the alphabet is mapped to standard base64 first).

    Padding may be missing; text that is not base64 gives null, and bytes that are not
    UTF-8 (an image, say) become replacement characters, so one damaged part yields no
    usable records instead of failing the job.
    """
    raw = F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64"))
    return F.make_valid_utf8(raw.cast("string"))


def body_text(html: Column) -> Column:
    """An HTML mail body reduced to its text lines.

    The wrapping ``<div>`` tags go, ``&quot;`` and ``&#39;`` are unescaped and ``<br>``
    becomes a line break; any other markup is kept as text.
    """
    text = html
    for tag in ('<div dir="ltr">', "<div>", "</div>"):
        text = F.replace(text, F.lit(tag), F.lit(""))
    text = F.replace(text, F.lit("&quot;"), F.lit('"'))
    text = F.replace(text, F.lit("&#39;"), F.lit("'"))
    return F.replace(text, F.lit("<br>"), F.lit("\n"))


def csv_fields(line: Column) -> Column:
    """One CSV record to an array of field values: quote-aware split, quotes and doubled quotes undone."""
    raw = F.split(line, _FIELD_SEPARATOR, -1)

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(raw, unquote)


def csv_records(docs: DataFrame, text_col: str, line_break: str, keep: list[str]) -> DataFrame:
    """Records of a headed CSV held in ``text_col``, one row per non-empty line after the header.

    Adds ``line_no`` (records counted from 1), ``header`` (the header's field names) and
    ``fields`` (the record's field values); :func:`field_text` reads a field by name. The header is split off inside each row before the lines are exploded, so the whole
    step is a narrow transformation with no shuffle.
    """
    lines = F.split(F.col(text_col), line_break, -1)
    body = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))), lambda x: x != "")
    exploded = docs.select(
        *keep,
        csv_fields(F.get(lines, 0)).alias("_header"),
        F.posexplode(body).alias("_pos", "_line"),
    )
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_header").alias("header"),
        csv_fields(F.col("_line")).alias("fields"),
    )


def unread_intake_messages(mailbox: DataFrame, sender: str = INTAKE_SENDER) -> DataFrame:
    """Unread inbox messages whose first From header is ``sender``."""
    labels = F.col("labels")
    return mailbox.where(
        F.array_contains(labels, "INBOX")
        & F.array_contains(labels, "UNREAD")
        & (first_header("From") == F.lit(sender))
    )


def scan_result_messages(mailbox: DataFrame, prefix: str = SCAN_SUBJECT_PREFIX) -> DataFrame:
    """Messages whose first Subject header starts with ``prefix``."""
    return mailbox.where(first_header("Subject").startswith(prefix))


def body_records(mailbox: DataFrame, sender: str = INTAKE_SENDER) -> DataFrame:
    """CSV records of the HTML body (part 1) of each unread intake message."""
    msgs = unread_intake_messages(mailbox, sender).select(
        "message_id", "store_id", body_text(decode_part(F.get("parts", 1)["data"])).alias("_text")
    )
    return csv_records(msgs, "_text", "\n", ["message_id", "store_id"])


def attachment_records(mailbox: DataFrame, prefix: str = SCAN_SUBJECT_PREFIX) -> DataFrame:
    """CSV records of the first named attachment of each scan-results message (CRLF lines)."""
    named = F.filter("parts", lambda p: F.coalesce(p["filename"], F.lit("")) != "")
    msgs = (
        scan_result_messages(mailbox, prefix)
        .select("message_id", "store_id", F.get(named, 0).alias("_part"))
        .where(F.col("_part").isNotNull())
        .select("message_id", "store_id", decode_part(F.col("_part")["data"]).alias("_text"))
    )
    return csv_records(msgs, "_text", "\r\n", ["message_id", "store_id"])


def field_text(name: str) -> Column:
    """The text of the named CSV column of a record; null when the header lacks it."""
    return F.get(F.col("fields"), (F.array_position(F.col("header"), F.lit(name)) - 1).cast("int"))


def field_number(name: str, dtype: str) -> Column:
    """A numeric CSV field; empty or non-numeric text gives null."""
    text = F.regexp_replace(field_text(name), r"^\s+|\s+$", "")
    if dtype in ("bigint", "int"):
        return text.try_cast("decimal(38,10)").try_cast(dtype)
    return text.try_cast(dtype)
