"""Tests for decontamination, using synthetic benchmark items injected into documents."""

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.decontamination import LeakRules, drop_contaminated, find_leaks

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4}. If {5} goes home again, how many more {4}"
    " does {6} walk than {1}?"
)
QUESTION = QUESTION_TEMPLATE.format("Ann", "Omar", 3, 2, "miles", "Ann", "Ann")
PASSAGE = generate_text("passage", 40)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, "why do glaciers look blue?"),
    (4, "12 + 30 = 42"),
    (5, None),
    (6, ""),
]
# Each case pairs a text with its expected leak, (item_id, reparameterised), or None if it is clean.
CASES = [
    (QUESTION, (1, False)),
    (QUESTION.upper(), (1, False)),
    (QUESTION.lower().replace(" ", " \n"), (1, False)),
    (
        QUESTION_TEMPLATE.format("Zoë", "Bo", "twelve", "7.5", "km", "Zoë", "Zoë"),
        (1, True),
    ),
    (QUESTION_TEMPLATE.format("Zoë", "Bo", 9, 4, "km", "Lee", "Kim"), None),
    (QUESTION_TEMPLATE.format("Bo", "Bo", 9, 4, "km", "Bo", "Bo"), None),
    ("Ann walks 3 miles a day, and Omar takes the bus to school.", None),
    (PASSAGE, (2, False)),
    (" ".join(PASSAGE.split()[10:23]), (2, False)),
    (" ".join(PASSAGE.split()[10:22]), None),
    (
        " ".join([*PASSAGE.split()[:10], "inserted", *PASSAGE.split()[10:20]]),
        (2, False),
    ),
    ("Why do glaciers look blue", (3, False)),
    ("1 + 1 = 2", None),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    case_rows = [
        (n, f"{generate_text(n)} so {text} so {generate_text(-n)}")
        for n, (text, _) in enumerate(CASES)
    ]
    return with_conflicting_columns(
        make_documents_df(spark, case_rows + make_edge_case_rows())
    )


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_detects_items_with_consistent_slot_substitutions(
    docs, benchmark, broadcast_windows
):
    result = find_leaks(
        docs, benchmark, LeakRules(broadcast_windows=broadcast_windows)
    ).collect()
    assert len(result) == len(CASES) + len(make_edge_case_rows())
    assert all(row.contaminated == bool(row.leaks) for row in result)
    actual = [
        (r.doc_id, (leak.item_id, leak.reparameterised))
        for r in result
        for leak in r.leaks
    ]
    assert sorted(actual) == [
        (doc_id, leak) for doc_id, (_, leak) in enumerate(CASES) if leak
    ]


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_detects_exact_matches_regardless_of_slot_count(spark, broadcast_windows):
    items = [
        "Find the median of 12, 45, 7, 88, 23, 56, 91, 34, 67, 19, 72, 5, 41, 60.",
        "What is 348 * 27 + 15?",
        "Who directed Star Wars Episode Five?",
        "12 + 30 = 42",
        "why do glaciers look blue?",
    ]
    case_transforms = (str, str.lower, str.upper, str.title)
    matches = [
        (transform(item), [(n, 1.0, False)])
        for n, item in enumerate(items)
        for transform in case_transforms
    ]
    non_matches = [
        ("What is 11 * 12 + 13?", []),
        ("Who directed Blue Moon Part Two?", []),
    ]
    texts, expected = zip(*matches, *non_matches)
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n)} {text} {generate_text(-n)}")
            for n, text in enumerate(texts)
        ],
    )
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    result = find_leaks(docs, benchmark, LeakRules(broadcast_windows=broadcast_windows))
    assert [row.leaks for row in result.orderBy("doc_id").collect()] == list(expected)


def test_drops_only_contaminated_rows_even_with_null_or_duplicate_ids(spark, benchmark):
    contaminated_rows = [
        (None, PASSAGE),
        (-6, f"{generate_text('long', 40_000)} {QUESTION}"),
        *[(1, PASSAGE)] * 2,
    ]
    clean_df, mixed_df = (
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows() + extra_rows)
        )
        for extra_rows in ([], contaminated_rows)
    )
    assert collect_sorted_rows(
        drop_contaminated(mixed_df, benchmark)
    ) == collect_sorted_rows(clean_df)


def test_empty_benchmark_flags_no_documents(docs, benchmark):
    assert set(
        collect_sorted_rows(find_leaks(docs, benchmark.limit(0)), "contaminated")
    ) == {(False,)}
