r"""The wire format of the trip topics.

A payload is a line plus its line feed, double-encoded as a JSON string: ``a,1`` is serialized as
``"\"a,1\\n\""``. Nearly all lines need no escaping, so encoding and decoding use a fast path that
adds or strips a fixed prefix and suffix, and fall back to full JSON handling for the rest.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAYLOAD_PREFIX = r'"\"'
_PAYLOAD_SUFFIX = r'\\n\""'

# Characters that need no JSON escaping: printable ASCII except the double quote and backslash.
_SAFE_CHAR_PATTERN = r"[ !#-\[\]-~]"

# Spark's JSON parser accepts single quotes and trailing text, so the syntax is validated first.
# Possessive quantifiers keep long payloads from overflowing the regex engine's stack.
_JSON_STRING_PATTERN = r'\A[ \t\r\n]*+"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"[ \t\r\n]*+\z'

# Two-character JSON escape sequences.
_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}


def encode_line(line: Column) -> Column:
    """Encode a line, given without its line terminator, as an ASCII-only payload."""
    double_escaped = F.regexp_replace(_escape_json(line), r'["\\]', r"\\$0")
    body = F.when(_is_json_safe_ascii(line), line).otherwise(double_escaped)
    return F.concat(F.lit(_PAYLOAD_PREFIX), body, F.lit(_PAYLOAD_SUFFIX))


def decode_payload(payload: Column) -> Column:
    """Decode a payload to a line, stripping one trailing LF or CRLF; return null if malformed."""
    text = payload.cast("string")
    raw_bytes = payload.cast("binary")
    body_length = F.octet_length(raw_bytes) - len(_PAYLOAD_PREFIX + _PAYLOAD_SUFFIX)
    body = F.substring(raw_bytes, len(_PAYLOAD_PREFIX) + 1, body_length).cast("string")
    is_framed = text.startswith(_PAYLOAD_PREFIX) & text.endswith(_PAYLOAD_SUFFIX)
    unescaped = F.regexp_replace(
        _parse_json_string(_parse_json_string(text)), r"\r?\n\z", ""
    )
    return F.when(is_framed & _is_json_safe_ascii(body), body).when(
        F.is_valid_utf8(text), unescaped
    )


def _is_json_safe_ascii(text: Column) -> Column:
    return ~text.contains("\\") & ~text.contains('"') & text.rlike(r"\A[ -~]*\z")


def _parse_json_string(text: Column) -> Column:
    return F.when(text.rlike(_JSON_STRING_PATTERN), F.get_json_object(text, "$"))


def _escape_json(text: Column) -> Column:
    """JSON-escape text by segment: a safe ASCII run, a non-ASCII run, or one other character."""
    escape_map = F.create_map(*map(F.lit, chain.from_iterable(_ESCAPES.items())))

    def escape_segment(segment: Column) -> Column:
        utf16_hex = F.lower(F.hex(F.encode(segment, "UTF-16BE")))
        return F.coalesce(
            F.when(_is_json_safe_ascii(segment), segment),
            F.try_element_at(escape_map, segment),
            F.regexp_replace(utf16_hex, ".{4}", r"\\u$0"),
        )

    segments = F.regexp_extract_all(
        text, F.lit(rf"(?s){_SAFE_CHAR_PATTERN}+|[^\x00-~]+|."), 0
    )
    return F.array_join(F.transform(segments, escape_segment), "")
