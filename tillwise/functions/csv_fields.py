"""Native column expressions for decoding, splitting and strictly parsing CSV records.

Spark's CSV reader does not report which field caused a record to fail, and it accepts values such as ``NaN`` or
``1,5`` as prices. Quarantining records requires both a rejection reason and strict validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    decode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# Windows-1252 matches Latin-1 except for bytes 0x80 to 0x9F, five of which are unassigned and left unchanged.
_LATIN_1_CHARS = "".join(chr(byte) for byte in range(0x80, 0xA0))
_WINDOWS_1252_CHARS = "".join(
    char.encode("latin-1").decode("cp1252", "ignore") or char for char in _LATIN_1_CHARS
)

# Quoting can only begin at the start of a field. Possessive quantifiers prevent stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'

# Supported timestamp formats: M/d/yyyy H:mm and yyyy-MM-dd HH:mm:ss.
_SLASH_TIMESTAMP_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d{2})\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def decode_windows_1252(raw_bytes: Column) -> Column:
    """Decode bytes as Windows-1252, a charset that Spark only supports with a legacy setting."""
    text = decode(raw_bytes, "ISO-8859-1")
    # translate() is slow, so check for 0xC2 first: it is the UTF-8 lead byte of every affected character.
    may_need_translation = contains(text.cast("binary"), lit(b"\xc2"))
    return when(
        may_need_translation, translate(text, _LATIN_1_CHARS, _WINDOWS_1252_CHARS)
    ).otherwise(text)


def split_record(record: Column) -> Column:
    """Split a CSV record into unquoted fields; return null if a quote is unterminated."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )


def parse_quantity(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer; return null if invalid."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def parse_invoice_time(text: Column) -> Column:
    """Parse either supported timestamp format as ``timestamp_ntz``; return null if invalid."""
    iso_text = when(
        text.rlike(_SLASH_TIMESTAMP_PATTERN),
        regexp_replace(text, _SLASH_TIMESTAMP_PATTERN, "$3-$1-$2 $4"),
    ).when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
    return iso_text.try_cast("timestamp_ntz")


def parse_price(text: Column) -> Column:
    """Parse an optionally signed plain decimal with up to 15 integer and 3 fractional digits; return null if invalid."""
    return when(
        text.rlike(r"\A[+-]?\d{1,15}(?:\.\d{1,3})?\z"), text.try_cast("decimal(18,3)")
    )


def parse_customer_id(text: Column) -> Column:
    """Parse an ID of up to 18 digits, allowing the ``.0`` suffix from spreadsheet exports; return null if invalid."""
    return when(
        text.rlike(r"\A\d{1,18}(?:\.0)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
