"""Tests for detecting verbatim and reparameterised benchmark items without false positives. Items are synthetic."""

import random
import re
import unicodedata
from itertools import product

import pytest

from pricewatch.llm import decontamination, queries
from pricewatch.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_leaked_passages,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, read_stored_rows

ITEMS_SCHEMA = "item_id long, text string"
TEMPLATE = (
    "{0} walks to the market and buys {2} {3} of flour. Later {1} borrows some of the flour from {0} for a cake,"
    " and then {1} returns half of the {2} {3} to {0}. How much flour is left in the bag?"
)
QUESTION = TEMPLATE.format("Alice", "Bob", "12", "kg")
SHORT_TEXT = "name the tallest mountain on earth"
NUMERIC_TEXT = "17 4 99 23 5 81 6 42 7 13 58 2"
CHINESE_TEXT = "小明有五个苹果他又买了三个现在一共有多少"
INSTRUCTION = "read the following question with care and then answer it in as few words as you can"
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_TEXT),
    (3, "what is it"),
    (4, None),
    (None, NUMERIC_TEXT),
    (6, CHINESE_TEXT),
]


def test_sample_documents_match_13_gram_overlap_reference(spark, data_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_stored_rows(data_dir, "benchmark")
    }
    docs = {
        row["doc_id"]: extract_ngrams(row["text"])
        for row in read_stored_rows(data_dir, "documents")
    }
    leaks = {
        i: sorted(item for item in items if not items[item].isdisjoint(ngrams))
        for i, ngrams in docs.items()
    }
    assert any(leaks.values())
    report = queries.benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert_same_rows(
        report, [(i, bool(item_ids), item_ids) for i, item_ids in leaks.items()]
    )


def test_detects_reparameterised_items_only_with_consistent_slots(spark, no_broadcast):
    inconsistent_text = (
        "Carol walks to the market and buys 3 pounds of flour. Later Dave borrows some of the flour from Erin for a"
        " cake, and then Frank returns half of the 9 grams to Grace. Why much flour is left in the bag?"
    )
    cases = {
        f"Some words before. {QUESTION} And after.": (True, False),
        QUESTION.upper().replace(" ", " |\n"): (True, False),
        QUESTION[40:150]: (True, False),
        TEMPLATE.format("Zoë", "Émile", "3.5", "pounds"): (True, True),
        TEMPLATE.format("Mary Ann", "Bob", "seven", "cups"): (True, True),
        f"Quiz: {SHORT_TEXT.title()}!": (True, False),
        f"x {NUMERIC_TEXT} y": (True, False),
        f"问题{CHINESE_TEXT}个": (True, False),
        inconsistent_text: (False, False),
        "Alice walks to the market and buys 12 eggs": (False, False),
        "what is it": (True, False),
        "Question one: What is it? Nobody knows.": (True, False),
        "I wonder what is it that you want": (False, False),
        "name the tallest mountain on mars": (False, False),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14": (False, False),
        # These two would match an item only if adjacent documents were concatenated.
        "name the tallest": (False, False),
        "mountain on earth": (False, False),
    }
    report = flag_contamination(
        documents(spark, list(cases)).coalesce(1), frame(spark, ITEMS_SCHEMA, BENCHMARK)
    )
    assert (
        dict(
            zip(
                cases,
                [
                    (row.contaminated, row.reparameterised)
                    for row in sorted(report.collect())
                ],
            )
        )
        == cases
    )


def test_detects_substituted_values_with_different_word_counts(spark):
    template = "{0} sells {2} eggs to {1} and then {1} gives {3} eggs to {0} so that {0} has how many more than {1}?"
    short_values = ("Ann", "Tom", "9", "4")
    long_values = ("Mary Jo Lee", "Jean-Luc", "twenty-five", "one hundred")
    for item_values, doc_values in [
        (short_values, long_values),
        (long_values, short_values),
    ]:
        benchmark = frame(spark, ITEMS_SCHEMA, [(1, template.format(*item_values))])
        report = flag_contamination(
            documents(spark, [template.format(*doc_values)]), benchmark
        )
        assert_same_rows(report, [(0, True, [1], 1.0, True)])


def test_long_slot_counts_as_one_matched_word(spark):
    benchmark = frame(
        spark,
        ITEMS_SCHEMA,
        [
            (
                1,
                f"find the median of {NUMERIC_TEXT} and then write it down in your own words",
            )
        ],
    )
    assert find_leaked_passages(
        documents(spark, ["we had 3 and then write it down in your diary"]), benchmark
    ).isEmpty()


def test_normalizes_ligatures_fullwidth_digits_and_combining_accents(spark):
    item = "the final café fills 12 fine crêpes with a flat purée of figs"
    variant = (
        unicodedata.normalize("NFD", item).replace("fi", "ﬁ").replace("12", "１２")
    )
    report = flag_contamination(
        documents(spark, [variant]), frame(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert_same_rows(report, [(0, True, [1], 1.0, False)])


@pytest.mark.parametrize(
    "phrase", ["which of the following is the best way to", INSTRUCTION]
)
def test_boilerplate_phrase_does_not_cause_join_explosion(spark, monkeypatch, phrase):
    rng = random.Random(3)
    original_passages = decontamination._passages
    matched_doc_ids = set()
    texts = [" ".join([phrase, *generate_words(rng, 20)]) for _ in range(400)]

    def passages_spy(matches, matching):
        matched_doc_ids.update(
            row.doc_id for row in matches.select("doc_id").distinct().collect()
        )
        return original_passages(matches, matching)

    monkeypatch.setattr(decontamination, "_passages", passages_spy)
    passages = find_leaked_passages(
        documents(spark, texts[199:]),
        frame(spark, ITEMS_SCHEMA, enumerate(texts[:200])),
    )
    assert_same_rows(passages.select("doc_id", "item_id"), [(0, 199)])
    assert matched_doc_ids == {0}


def test_spans_and_slots_are_tracked_per_passage(spark):
    text = f"a b c {QUESTION} {TEMPLATE.format('Tom', 'Sue', '8', 'grams')}"
    length = len(QUESTION.split())
    passages = find_leaked_passages(
        documents(spark, [text]), frame(spark, ITEMS_SCHEMA, BENCHMARK)
    ).drop("doc_id", "text_hash")
    assert_same_rows(
        passages,
        [
            (1, 1, 3, 3 + length, 1.0, True),
            (1, 1, 3 + length, 3 + 2 * length, 1.0, False),
        ],
    )


def test_drop_contaminated_preserves_columns_and_clean_and_edge_case_rows(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (50, "clean"),
        (50, "clean"),
    ]
    rows = [
        *clean_rows,
        (None, QUESTION),
        (50, QUESTION),
        (51, EDGE_CASE_TEXTS[-1] + QUESTION),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, rows), "text_hash", "item_id", "source", "row_hash"
    )
    decontaminated = drop_contaminated(docs, frame(spark, ITEMS_SCHEMA, BENCHMARK))
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), clean_rows)


def test_detects_slot_heavy_question_but_ignores_number_list(spark, caplog):
    template = "{} runs {} {unit} in {} minutes. {} runs {} {unit} in {} minutes. Who is faster?"
    numbers = ", ".join(map(str, range(100, 130)))
    items = [
        template.format("Ann", 5, 30, "Bob", 8, 40, unit="km"),
        f"find the median of these: {numbers}",
        "?!",
    ]
    texts = [
        template.format("Joe", 3, 25, "Kim", 7, 55, unit="miles"),
        ", ".join(map(str, range(200, 700))),
    ]
    passages = find_leaked_passages(
        documents(spark, texts), frame(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert_same_rows(passages.select("doc_id", "item_id", "verbatim"), [(0, 0, False)])
    assert "1 benchmark items have no word" in caplog.text


def test_groups_items_by_template_and_detects_items_with_shared_fragments(spark):
    rng = random.Random(4)
    fragments = [
        [" ".join(generate_words(rng, 12)) for _ in range(10)] for _ in range(2)
    ]
    items = [TEMPLATE.format("Alice", "Bob", number, "kg") for number in range(100)]
    items += [
        f"{INSTRUCTION} {first} and now {second}"
        for first, second in product(*fragments)
    ]
    texts = [
        TEMPLATE.format("Tom", "Sue", 555, "grams"),
        items[157],
        f"{INSTRUCTION} is all that it says",
    ]
    passages = find_leaked_passages(
        documents(spark, texts), frame(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert_same_rows(
        passages.select("doc_id", "item_id", "n_items"), [(0, 0, 100), (1, 157, 1)]
    )


def test_generated_questions_match_regex_reference(spark):
    rng = random.Random(5)
    slot_values = {
        "name": ["Ann", "Bob", "Mary Jo", "Kim", "Zed", "Lia"],
        "amount": [
            f"{number} {unit}"
            for number in ("7", "2.5", "twenty one", "900")
            for unit in ("kg", "miles")
        ],
    }
    templates = [
        [
            part
            for word in generate_words(rng, 8)
            for part in (word, rng.choice([*slot_values]))
        ]
        for _ in range(60)
    ]

    def fill_template(template: list[str]) -> str:
        bindings = {slot: rng.choice(options) for slot, options in slot_values.items()}
        return " ".join(bindings.get(part, part) for part in template)

    def build_pattern(template: list[str]) -> str:
        return " ".join(
            f"(?:{'|'.join(slot_values[part])})" if part in slot_values else part
            for part in template
        )

    passages = [fill_template(template) for template in templates * 3] + [
        fill_template(template[:6]) for template in templates
    ]
    passages += [
        fill_template(rng.sample(template, len(template))) for template in templates
    ]
    texts = [
        " ".join([*generate_words(rng, 30), passage, *generate_words(rng, 30)])
        for passage in passages
    ]
    patterns = [re.compile(build_pattern(template)) for template in templates]
    expected = [
        (n, [i for i, pattern in enumerate(patterns) if pattern.search(text)])
        for n, text in enumerate(texts)
    ]
    report = flag_contamination(
        documents(spark, texts),
        frame(spark, ITEMS_SCHEMA, enumerate(map(fill_template, templates))),
    )
    assert sum(bool(item_ids) for _, item_ids in expected) == 180
    assert_same_rows(report.select("doc_id", "item_ids"), expected)


def test_empty_tables(spark):
    assert (
        flag_contamination(
            frame(spark, DOCS_SCHEMA, []), frame(spark, ITEMS_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
