import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelane.functions.wire import decode_payload, encode_line
from tests import awkward, plain
from tests.builders import make_single_column_df, make_payload

TEXTS_STRATEGY = st.text() | st.text('"\\n\r\n\t,a\x7f\u00e9\U0001f695')
# Byte fragments for generating borderline valid and invalid wire-format payloads.
PAYLOAD_FRAGMENTS = [
    b'"',
    b'\\"',
    b"\\\\",
    b"\\\\n",
    b"\\\\r",
    b"\\u0041",
    b"a",
    b" ",
    b"\n",
    b"\xff",
    b"'",
]
FUZZED_PAYLOADS_STRATEGY = st.builds(
    lambda *parts: b"".join(parts),
    st.sampled_from([b'"\\"', b' "\\n\\"', b'"', b""]),
    st.lists(st.sampled_from(PAYLOAD_FRAGMENTS), max_size=4).map(b"".join),
    st.sampled_from([b'\\\\n\\""', b'\\""', b'\\" "\n', b'"']),
)


def decode_payloads(spark, payloads):
    df = make_single_column_df(spark, "value", payloads, pa.binary())
    return [row[0] for row in df.select(decode_payload(F.col("value"))).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(TEXTS_STRATEGY, min_size=30))
@example(["", "a,1", "\x00\b\f\x1f\x7f\u2028", "\u00e9" * 50_000, 'x"' * 50_000])
def test_encode_line_matches_double_json_encoding(spark, lines):
    encoded_df = make_single_column_df(spark, "line", lines).select(
        encode_line(F.col("line"))
    )
    assert [row[0].encode() for row in encoded_df.collect()] == [
        make_payload(line) for line in lines
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(TEXTS_STRATEGY.filter(lambda text: not text.endswith("\r")), min_size=30)
)
@example(["", "it's", "null", "back\\n", "\n", "\U0001f695" * 50_000, "\\" * 50_000])
def test_decode_payload_returns_original_line(spark, lines):
    assert decode_payloads(spark, [make_payload(line) for line in lines]) == lines


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(FUZZED_PAYLOADS_STRATEGY, min_size=100))
@example(awkward.MALFORMED_PAYLOADS)
@example([b"'\"a\"'", b"\"'a'\"", b'"\\"a\\"" "b"', b'"\\"a\\" 1"', b'["\\"a\\""]'])
@example(
    ['"\\"\u00e9\\\\r\\\\n\\""'.encode(), b'"\\"\xc3\\\\n\\""', b'"\\"\t\\\\n\\""']
)
def test_decode_payload_matches_strict_json_parsing(spark, payloads):
    assert decode_payloads(spark, payloads) == [
        plain.decode(payload) for payload in payloads
    ]
