"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion wh".split(),
    "de": "sch ein ung ich keit ber ü ß ge tz pf au".split(),
    "es": "ción ñ os ado que ll rr í ja ez ue mente".split(),
}

# Names that the operators use for their own output or intermediate columns.
CLASHING_NAMES = """
    key document row score lang_pred held_out found size node component survivor count spans length split rank
    sequence_id offset n_words failure_bits kept host wrapper word block part side prompt n_tokens item position
""".split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# Null, empty and very long texts, a duplicate row, a null id and an id shared by two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "12345 ... 678"),
    (9005, "ÉCOLE École x y 😀 日本語 a\x00b\x1cc"),
    (9006, generate_text(9006, 30_000)),
    (9007, "z" * 50_000),
    (9008, generate_text(9008, 30)),
    (9008, generate_text(9008, 30)),
    (9009, generate_text(1, 12, "de")),
    (9009, generate_text(2, 14, "es")),
    (None, generate_text(9010, 25)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def make_df(spark, schema: dict[str, pa.DataType], rows) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns that expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in schema
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from rows of `doc_id`, `text` and optionally `lang`."""
    return make_df(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}, rows
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
