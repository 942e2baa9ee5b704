from itertools import pairwise

import pyarrow as pa
import pytest

from fillhouse.llm import decontamination
from fillhouse.llm.decontamination import drop_contaminated, flag_contamination
from fillhouse.llm.templates import tokenize
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, make_df

# Synthetic benchmark questions.
QUESTION = (
    "{a} walks {x} {unit} to the market, where {b} is waiting with a heavy basket. {b} then carries it {y} {unit} "
    "further than the {x2} {unit} that {a2} walked. How far does the basket travel?"
)
ORIGINAL = dict(a="Alice", a2="Alice", b="Bob", x=3, x2=3, y=2, unit="km")
RENAMED = dict(
    a="Priya", a2="Priya", b="Tomás", x="1,200.5", x2="1,200.5", y="seven", unit="yards"
)
PASSAGE = generate_text(1, 40)
ITEMS = [
    (1, QUESTION.format(**ORIGINAL)),
    (3, PASSAGE),
    (2, PASSAGE),
    (4, "Name the largest moon of Saturn."),
    (5, "Yes or no?"),
    (6, " ".join(map(str, range(20)))),
    (None, generate_text(2, 20)),
    (8, None),
    (9, ""),
]


def make_benchmark_df(spark, items=ITEMS):
    return make_df(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


CASES = {
    "as written": (QUESTION.format(**ORIGINAL), (True, 1, 0)),
    "other case and punctuation": (
        QUESTION.format(**ORIGINAL).upper().replace(" ", " |\n"),
        (True, 1, 0),
    ),
    "lower case": (QUESTION.format(**ORIGINAL).lower().replace(".", ""), (True, 1, 0)),
    "other names, numbers and units": (QUESTION.format(**RENAMED), (True, 1, 10)),
    "a unit in the singular": (
        QUESTION.format(**RENAMED).replace("seven yards", "one yard"),
        (True, 1, 10),
    ),
    "one name becomes two": (
        QUESTION.format(**RENAMED | dict(a2="Wanda")),
        (False, None, None),
    ),
    "one number becomes two": (
        QUESTION.format(**RENAMED | dict(x2=9)),
        (False, None, None),
    ),
    "two names become one": (
        QUESTION.format(**RENAMED | dict(b="Priya")),
        (False, None, None),
    ),
    "a slip after a long unchanged stretch": (
        QUESTION.format(**ORIGINAL | dict(a2="Alica")),
        (True, 1, 0),
    ),
    "thirteen words of a repeated item": (
        " ".join(PASSAGE.split()[5:18]),
        (True, 2, 0),
    ),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), (False, None, None)),
    "two stretches": (
        " ".join(PASSAGE.split()[:8] + ["and"] + PASSAGE.split()[20:28]),
        (True, 2, 0),
    ),
    "a short item whole": ("name the largest moon of saturn", (True, 4, 0)),
    "too short to tell": ("Yes or no?", (False, None, None)),
    "the same numbers": (" ".join(map(str, range(20))), (True, 6, 0)),
    "just other numbers": (" ".join(map(str, range(50, 90))), (False, None, None)),
    "an item without an id": (generate_text(2, 20), (True, None, 0)),
    "the end of a long text": (f"{generate_text(7, 30_000)} {PASSAGE}", (True, 2, 0)),
    "two items equally": (f"{PASSAGE} {QUESTION.format(**ORIGINAL)}", (True, 1, 0)),
}
ROWS = [
    (n, f"{generate_text(100 + n, 9)} {text} {generate_text(200 + n, 9)}")
    for n, (text, _) in enumerate(CASES.values())
]


@pytest.fixture(scope="module")
def flags(spark):
    flagged_df = flag_contamination(
        documents(spark, ROWS + EDGE_CASE_ROWS), make_benchmark_df(spark)
    )
    return values(flagged_df, "doc_id", "contaminated", "item_id", "changed_slots")


@pytest.mark.parametrize("number, case", list(enumerate(CASES)))
def test_contamination_flags_match_expected(flags, number, case):
    assert flags[number] == (number, *CASES[case][1])


def test_edge_case_rows_are_not_flagged(flags):
    assert flags[len(CASES) :] == [
        (doc_id, False, None, None) for doc_id, _ in EDGE_CASE_ROWS
    ]


def test_rows_with_duplicate_ids_are_checked_independently(spark):
    docs_df = documents(
        spark,
        [
            (1, PASSAGE),
            (1, PASSAGE),
            (1, "clean"),
            (None, PASSAGE),
            (None, "also"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))

    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (None, "also"),
    ]


def test_common_phrase_yields_no_candidate_pairs_but_counts_towards_coverage(
    spark, monkeypatch
):
    phrase = "which of the following statements best describes the main idea of"
    original_judge = decontamination._judge
    match_counts = []

    def judge_spy(matches, rule):
        match_counts.append(matches.count())
        return original_judge(matches, rule)

    monkeypatch.setattr(decontamination, "_judge", judge_spy)
    items = [(n, f"{phrase} {generate_text(n, 9, 'de')}") for n in range(100)]
    rows = [
        (n, f"{generate_text(n, 9)} {phrase} {generate_text(n + 500, 9, 'es')}")
        for n in range(200)
    ]
    rows.append((200, f"{phrase} something else {generate_text(7, 9, 'de')}"))
    flagged_df = flag_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )

    assert values(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "coverage"
    ) == [(200, 7, 1.0)]
    assert match_counts == [4 + 2]


def test_template_match_allows_different_pronouns_and_number_spellings(spark):
    # Synthetic benchmark question.
    template = "{} has {} jars with {} plums each and {} gives {} of them to {} uncle. How many does {} have left?"
    rows = [
        (1, template.format("Lucy", 4, 10, "she", 4, "her", "she")),
        (2, template.format("Omar", "Twenty-five", "forty two", "he", 25, "his", "he")),
        (3, template.format("Mark", "three", "twelve", "he", 3, "his", "he")),
        (
            4,
            template.format(
                "Lucy", "twenty-five", 10, "she", "twenty-six", "her", "she"
            ),
        ),
    ]
    item = template.format("Mark", 3, 12, "he", 3, "his", "he")
    flagged_df = flag_contamination(
        documents(spark, rows), make_benchmark_df(spark, [(1, item)])
    )

    assert values(flagged_df, "doc_id", "coverage", "changed_slots") == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 0),
        (4, 0, None),
    ]


def test_compound_numbers_do_not_cross_text_boundaries():
    tokens = tokenize(
        pa.array(
            ["", "Ninety-nine of twenty", "", "one or thirty ten, sixty one", "forty"]
        )
    )
    decoded_tokens = tokens.vocabulary.take(tokens.codes).to_pylist()

    texts = [
        " ".join(decoded_tokens[start:end]) for start, end in pairwise(tokens.bounds)
    ]
    assert texts == ["", "99 of twenty", "", "one or thirty ten 61", "forty"]


def test_empty_tables(spark):
    assert (
        flag_contamination(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert values(
        flag_contamination(documents(spark, ROWS[:1]), make_benchmark_df(spark, [])),
        "contaminated",
    ) == [False]
