import json
import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, isnull, struct

from fillhouse.functions import clock, hexwords
from fillhouse.functions import loose_json as J
from fillhouse.functions.amounts import ratios_equal
from tests.rows import BASE_EPOCH_SECONDS


def evaluate(spark, inputs, data_type, expression) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def assert_json_conversion(spark, convert, expected: dict) -> None:
    assert evaluate(spark, expected, "string", convert(J.parse(col("x")))) == expected


def test_abi_words_decode_without_precision_loss(spark):
    rng = random.Random(1)
    boundaries = [
        base + offset
        for base in [2**n for n in range(257)] + [10**n for n in range(78)]
        for offset in (-1, 0)
    ]
    numbers = [n for n in boundaries if n < 2**256] + [
        rng.getrandbits(rng.randint(1, 256)) for _ in range(5_000)
    ]
    words_df = spark.createDataFrame(
        [(n.to_bytes(32),) for n in numbers] + [(None,)], "word binary"
    )

    decoded_df = hexwords.with_decimal_string(words_df, "word", "text").select(
        "text", hexwords.word_to_amount("word")
    )

    assert decoded_df.collect() == [
        (str(n), n if n < 10**38 else None) for n in numbers
    ] + [(None, None)]


def test_hex_prefix_is_optional_and_stripped_once(spark):
    expected = {
        "0xAb": "0xab",
        "0XAB": "0xab",
        "ab": "0xab",
        "0x0xab": "0x0xab",
        "": "0x",
        None: None,
    }
    assert (
        evaluate(spark, expected, "string", hexwords.to_prefixed_hex("x")) == expected
    )


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    expected = {
        BASE_EPOCH_SECONDS: (datetime(2026, 3, 2), date(2026, 3, 2), date(2026, 3, 2)),
        BASE_EPOCH_SECONDS
        - 1: (datetime(2026, 3, 1, 23, 59, 59), date(2026, 3, 1), date(2026, 2, 23)),
        -1: (
            datetime(1969, 12, 31, 23, 59, 59),
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
        2**63 - 1: (None, None, None),
    }
    time_struct = struct(clock.utc_time("x"), clock.utc_day("x"), clock.utc_week("x"))
    assert evaluate(spark, expected, "bigint", time_struct) == expected


def test_iso_timestamps_default_to_utc(spark):
    expected = {
        "2026-03-02": BASE_EPOCH_SECONDS,
        "2026-03-02T00:00:05": BASE_EPOCH_SECONDS + 5,
        "2026-03-02T00:00:05.250Z": BASE_EPOCH_SECONDS + 5,
        "2026-03-02T02:00:00+02:00": BASE_EPOCH_SECONDS,
        "soon": None,
        "": None,
    }
    assert (
        evaluate(spark, expected, "string", clock.iso_to_epoch_seconds("x")) == expected
    )


def test_ratios_are_compared_exactly(spark):
    big = 10**37 + 11
    cases = [
        (1, 3, 2, 6),
        (big, 3 * big, 7, 21),
        (big, 3 * big + 1, 7, 21),
        (big, big + 1, big + 1, big + 2),
    ]
    schema = ", ".join(f"{name} decimal(38,0)" for name in "abcd")
    df = spark.createDataFrame([tuple(map(Decimal, case)) for case in cases], schema)

    assert df.select(ratios_equal(*map(col, "abcd"))).collect() == [
        (a * d == b * c,) for a, b, c, d in cases
    ]


def test_parse_requires_exactly_one_complete_json_value(spark):
    # Synthetic malformed JSON documents.
    malformed = [
        "",
        " ",
        "{",
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '1,"end"]',
        "{'a':1}",
        "[NaN]",
        '"a',
        '"a\\',
    ]
    assert_json_conversion(
        spark,
        isnull,
        dict.fromkeys(malformed, True)
        | {' {"a": 1}\n': False, "[]": False, '"end"': False},
    )


def test_parse_preserves_json_types(spark):
    expected = {
        "null": "null",
        "true": "boolean",
        "-1e3": "number",
        "[ ]": "list",
        "{ }": "object",
    }
    assert_json_conversion(
        spark, J.type_name, expected | {json.dumps(text): "text" for text in expected}
    )


def test_json_round_trip_preserves_values(spark):
    rng = random.Random(2)
    fragments = [
        '"',
        "\\",
        " ",
        '" ',
        "\\u0022",
        "u005c",
        "\n",
        "é",
        "😀",
        "[",
        "]",
        "a",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(500)
    ] + ['"\\' * 20_000]
    assert_json_conversion(
        spark,
        J.as_text,
        {json.dumps(text, ensure_ascii=rng.random() < 0.5): text for text in texts},
    )

    documents = [
        json.dumps(value)
        for text in texts
        for value in (text, {text: [text, 2**255, None, 0.5]})
    ]
    round_tripped = evaluate(spark, documents, "string", J.to_json(J.parse(col("x"))))
    assert all(
        json.loads(after) == json.loads(before)
        for before, after in round_tripped.items()
    )


def test_long_strings_and_numbers_parse_without_truncation(spark):
    long_text = '"\\' * 100_000
    assert_json_conversion(
        spark,
        J.as_label,
        {json.dumps(long_text): long_text, str(10**1_200): str(10**1_200)},
    )


def test_boolean_coercion(spark):
    truthy = [
        "true",
        '"true"',
        '" YES\\t"',
        '"1"',
        "2",
        "-0.5",
        "1e-9",
        "[0]",
        '{"a": null}',
    ]
    falsy = [
        "false",
        '"2"',
        '" "',
        '"no"',
        '"1.0"',
        "0",
        "-0",
        "0.00",
        "-0.0",
        "0e5",
        "[ ]",
        "{\n}",
    ]
    assert_json_conversion(
        spark,
        J.as_flag,
        dict.fromkeys(truthy, True)
        | dict.fromkeys(falsy, False)
        | {"null": None, '""': None},
    )


def test_numeric_coercion(spark):
    valid = {
        "5": 5.0,
        "1E-2": 0.01,
        '" +.5e1 "': 5.0,
        '"-3."': -3.0,
        "true": 1.0,
        "false": 0.0,
    }
    invalid = [
        '""',
        '" "',
        '"1d"',
        '"nan"',
        '"Infinity"',
        '"0x1p3"',
        '"1,5"',
        '"true"',
        "[1]",
        "{}",
        "null",
    ]
    assert_json_conversion(spark, J.as_number, valid | dict.fromkeys(invalid))
