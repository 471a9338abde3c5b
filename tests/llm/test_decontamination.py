"""Tests for detecting verbatim and rewritten benchmark items in documents. All questions are synthetic."""

import re

import pytest

from holdfast.llm import jobs
from holdfast.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    mark_contaminated,
)
from holdfast.llm.tables import read_table
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

TEMPLATE = "{} walks {} {} to the market and {} walks {} {} further. How many {} does {} walk before meeting {}?"
QUESTION = TEMPLATE.format(
    "Alice", 3, "km", "Bob", 5, "km", "kilometres", "Bob", "Alice"
)
SUBSTITUTED_QUESTION = TEMPLATE.format(
    "Mary Ann", "12.5", "miles", "Tom", "one", "mile", "miles", "Tom", "Mary Ann"
)
OTHER_SUBSTITUTED_QUESTION = TEMPLATE.format(
    "Tom", "1,200", "feet", "Eve", 7, "feet", "feet", "Eve", "Tom"
)
INCONSISTENT_QUESTION = TEMPLATE.format(
    "Carol", 4, "miles", "Dave", 9, "hours", "liters", "Erin", "Frank"
)
PASSAGE = prose("passage", 40)
SHORT = "which river runs past the oldest of these mills"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (None, SHORT),
    (3, None),
    (4, ""),
    (5, "one"),
    (6, "1 2 3 4 " * 5),
]

EXPECTED_LEAKS = {
    QUESTION: [(1, True)],
    QUESTION.upper(): [(1, True)],
    SUBSTITUTED_QUESTION: [(1, False)],
    SUBSTITUTED_QUESTION.replace("the market", "the old market"): [(1, False)],
    f"{SUBSTITUTED_QUESTION}\n{OTHER_SUBSTITUTED_QUESTION}": [(1, False), (1, False)],
    f"{PASSAGE} {SHORT}": [(None, True), (2, True)],
    " ".join(PASSAGE.split()[9:22]): [(2, True)],
    " ".join(PASSAGE.split()[9:19]): [],
    INCONSISTENT_QUESTION: [],
    "9 8 7 6 " * 5: [],
}


@pytest.fixture(scope="module")
def planted(spark):
    expected = {
        f"{prose(seed)} {text} {prose(-seed)}": leaks
        for seed, (text, leaks) in enumerate(EXPECTED_LEAKS.items())
    }
    docs = with_conflicting_columns(
        documents(spark, with_edge_case_rows([*expected, *map(prose, range(50))]))
    )
    return (
        docs,
        create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string"),
        expected,
    )


def test_marks_only_verbatim_and_rewritten_items(planted):
    docs, benchmark_df, expected = planted
    marked_df = mark_contaminated(docs, benchmark_df)
    assert to_multiset(marked_df, "doc_id", "text") == to_multiset(
        docs, "doc_id", "text"
    )
    for row in marked_df.collect():
        assert [(leak.item_id, leak.verbatim) for leak in row.leaks] == expected.get(
            row.text, []
        )
        assert row.contaminated == bool(row.leaks)
        if row.doc_id == 2:
            assert (
                row.text[row.leaks[0].start : row.leaks[0].end],
                row.leaks[0].share,
            ) == (SUBSTITUTED_QUESTION[:-1], 1.0)
    assert_columns_preserved(marked_df)


def test_drops_contaminated_documents_with_broadcast_disabled(planted, as_if_huge):
    docs, benchmark_df, expected = planted
    clean_rows = {
        row: count
        for row, count in to_multiset(docs).items()
        if not expected.get(row[1])
    }
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == clean_rows
    assert to_multiset(drop_contaminated(docs, benchmark_df.limit(0))) == to_multiset(
        docs
    )


def leaks_by_document(spark, texts, items, rules=ContaminationRules()):
    benchmark_df = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    marked_df = mark_contaminated(
        documents(spark, enumerate(texts)), benchmark_df, rules
    )
    return [row.leaks for row in sorted(marked_df.collect())]


def test_short_items_require_full_match(spark):
    items = [
        "Who first climbed the Grey Needle?",
        "Which metal melts at exactly 29 degrees?",
        "What is it for?",
    ]
    snippets = [
        *items,
        "who first climbed the grey",
        "Which metal melts at exactly 30 degrees?",
    ]
    texts = [
        *(f"{prose(seed)} {text} {prose(-seed)}" for seed, text in enumerate(snippets)),
        items[0].upper(),
    ]
    actual = leaks_by_document(spark, texts, items)
    assert [[leak.item_id for leak in leaks] for leaks in actual] == [
        [0],
        [1],
        [],
        [],
        [1],
        [0],
    ]
    assert (texts[1][actual[1][0].start : actual[1][0].end], actual[1][0].share) == (
        items[1][:-1],
        1.0,
    )


def test_shared_instruction_is_reported_for_every_item(spark):
    instruction = prose("instruction", 25)
    items = [
        f"{instruction} {prose(f'question {number}', 20 + number)}"
        for number in range(40)
    ]
    items += [
        TEMPLATE.format("Ann", number, "km", "Bob", 99, "km", "km", "Bob", "Ann")
        for number in range(15)
    ]
    snippets = [
        instruction,
        items[7],
        items[9].removeprefix(instruction),
        SUBSTITUTED_QUESTION,
        items[50],
        INCONSISTENT_QUESTION,
        "",
    ]
    texts = [
        f"{prose(seed)} {text} {prose(-seed)}" for seed, text in enumerate(snippets)
    ]
    actual = leaks_by_document(spark, texts, items)
    all_pairs_leaks = leaks_by_document(
        spark, texts, items, ContaminationRules(max_holders=len(items))
    )
    instruction_ids = set(range(40))
    template_ids = set(range(40, 55))
    assert [{leak.item_id for leak in leaks} for leaks in actual[:4]] == [
        instruction_ids,
        instruction_ids,
        {9},
        template_ids,
    ]
    assert [
        [leak.item_id for leak in actual[doc_id] if leak.share == 1 and leak.verbatim]
        for doc_id in (1, 4)
    ] == [[7], [50]]
    assert len({leak.item_id for leak in all_pairs_leaks[0]}) == 40
    assert actual == all_pairs_leaks


def test_grouped_item_search_marks_and_drops_same_documents(spark, as_if_huge):
    suffixes = [
        " and then {} and {} go home to see {} and {}",
        " while {} or {} stay behind to help {} or {}",
    ]
    items = [QUESTION + suffix.format(*["Alice"] * 4) for suffix in suffixes]
    inconsistent_suffixes = [
        suffix.format("Ida", "Joe", "Kim", "Lee") for suffix in suffixes
    ]
    texts = [
        SUBSTITUTED_QUESTION,
        SUBSTITUTED_QUESTION + inconsistent_suffixes[0],
        INCONSISTENT_QUESTION,
        *items,
    ]
    actual = leaks_by_document(spark, texts, items, ContaminationRules(max_holders=1))
    assert [{leak.item_id for leak in leaks} for leaks in actual] == [
        {0, 1},
        {1},
        set(),
        {0, 1},
        {0, 1},
    ]
    assert actual == leaks_by_document(spark, texts, items)
    benchmark_df = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    clean_df = drop_contaminated(
        documents(spark, enumerate(texts)),
        benchmark_df,
        ContaminationRules(max_holders=1),
    )
    assert [row.text for row in clean_df.collect()] == [INCONSISTENT_QUESTION]


def test_slot_heavy_windows_match_when_item_has_enough_literal_words(spark):
    race_template = (
        "{} drives {} {} in {} hours and {} drives {} {} in {} hours. Who is faster?"
    )
    relay_template = "{} ran {} km, {} swam {} km, {} rode {} km, {} rowed {} km."
    median_template = "What is the median of {}?"
    items = [
        race_template.format("Tom", 60, "miles", 2, "Ann", 45, "miles", 3),
        relay_template.format("Tom", 1, "Ann", 2, "Bob", 3, "Liz", 4),
        median_template.format(list(range(20))),
    ]
    matching = [
        race_template.format("Eve", 80, "km", 4, "Bob", 70, "km", 5),
        relay_template.format("Eve", 5, "Joe", 6, "Sam", 7, "Kim", 8),
    ]
    non_matching = [
        f"a table of {list(range(30, 70))}",
        race_template.format("Eve", 4, "km", 4, "Eve", 4, "feet", 4),
    ]
    texts = [
        f"{prose(seed)}; {text} {prose(-seed)}"
        for seed, text in enumerate(matching + non_matching)
    ]
    actual = [
        [(leak.item_id, leak.share) for leak in leaks]
        for leaks in leaks_by_document(spark, texts, items)
    ]
    assert actual == [[(0, 1.0)], [(1, 1.0)], [], []]


def test_detects_rewritten_item_with_repeated_clauses(spark):
    template = "{} has {} red apples. " * 3 + "How many red apples do they have in all"
    rewritten = template.format("Eve", 4, "Joe", 6, "Sam", 9)
    snippets = [
        rewritten,
        rewritten.replace("Sam", "And then Sam"),
        f"{rewritten}? {rewritten}",
        template.format(*["Eve", 4] * 3),
    ]
    texts = [
        f"{prose(seed)}; {text}? {prose(-seed)}" for seed, text in enumerate(snippets)
    ]
    actual = leaks_by_document(
        spark, texts, [template.format("Tom", 3, "Ann", 5, "Bob", 7)]
    )
    spans = [
        [(text[leak.start : leak.end], leak.share) for leak in leaks]
        for text, leaks in zip(texts, actual)
    ]
    assert spans == [
        [(rewritten, 1.0)],
        [(snippets[1], 1.0)],
        [(rewritten, 1.0)] * 2,
        [],
    ]


def test_number_sequences_are_aligned_in_order(spark):
    item, *texts = (
        f"What is the median of {list(series)}?"
        for series in (range(20), range(30, 50), [7] * 20)
    )
    assert [
        [leak.share for leak in leaks]
        for leaks in leaks_by_document(spark, texts, [item])
    ] == [[1.0], []]


def test_detects_templates_shorter_than_window_after_masking_names(spark):
    template = "Did {} write to {} about {}?"
    items = [
        template.format("Mary Ann Lee", "John Paul Hill", "Mary Ann Lee"),
        "Who first climbed the Grey Needle?",
        "What is the Great Grey Needle?",
    ]
    snippets = [
        template.format("Eve", "Tom", "Eve"),
        template.format("Eve", "Tom", "Kim"),
    ]
    snippets += ["Who first climbed the Horn?", "What is the Horn?"]
    texts = [
        f"{prose(seed)} {text} {prose(-seed)}" for seed, text in enumerate(snippets)
    ]
    actual = [
        [(leak.item_id, leak.share) for leak in leaks]
        for leaks in leaks_by_document(spark, texts, items)
    ]
    assert actual == [[(0, 1.0)], [], [(1, 1.0)], []]


def test_job_matches_brute_force_13_gram_search(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_table(spark, medium_dir, "benchmark").collect()
        )
    )
    docs = read_table(spark, medium_dir, "documents").collect()
    expected = {
        row.doc_id: bool(extract_ngrams(row.text) & benchmark_ngrams) for row in docs
    }
    assert (
        dict(
            jobs.benchmark_leaks(spark, medium_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
