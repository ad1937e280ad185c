"""Tests that synonyms and promotional words are learned from labeled pairs and generalize to held-out pairs."""

from collections import Counter

from pricewatch.models.wording import (
    EMPTY_VOCABULARY,
    TitleVocabulary,
    learn_vocabulary,
)
from pricewatch.queries import learning
from tests.support import evaluate, frame

CHECKS_SCHEMA = "title_a string, title_b string, same_good boolean"


def test_learns_vocabulary_from_synthetic_pairs(spark):
    products = ["Fone Alfa", "Tela Beta", "Caixa Gama", "Mesa Delta"]
    rows = [
        (f"{product} Preto", f"{product} Preto Imperdível XK100", True)
        for product in products
    ]
    rows += [(f"{product} Black", f"{product} Preto", True) for product in products]
    rows += [(f"{product} Azul", f"{product} Preto", False) for product in products]
    # Duplicates of a single pair, pairs with conflicting labels, and incomplete rows must not affect the vocabulary.
    rows += [
        ("Fone Alfa Raro", "Fone Alfa", True),
        ("fone  alfa", "FONE ALFA RARO", True),
    ] * 20
    rows += [
        (product, f"{product} Mini", label)
        for product in products
        for label in (True, False, None)
    ]
    rows += [(f"{product} Solto", None, True) for product in products]
    labeled_pairs_df = frame(spark, CHECKS_SCHEMA, rows)
    assert learn_vocabulary(labeled_pairs_df) == TitleVocabulary(
        {"black": "preto"}, ("imperdivel",)
    )
    assert learn_vocabulary(labeled_pairs_df, max_words=1) == TitleVocabulary(
        {"black": "preto"}, ()
    )
    assert learn_vocabulary(labeled_pairs_df.limit(0)) == EMPTY_VOCABULARY


def test_plain_words_returns_normalized_tokens(spark):
    vocabulary = TitleVocabulary({"black": "preto"}, ("novo",))
    titles = ["NOVO Relógio 64 GB Black preto", ""]
    assert evaluate(spark, vocabulary.plain_words, titles) == [
        ["64gb", "preto", "relogio"],
        [],
    ]


def test_returns_no_rows_without_labeled_pairs(spark, empty_dir):
    assert learning.learned_title_matches(spark, empty_dir).collect() == []


def test_learned_vocabulary_precision_and_recall_on_held_out_pairs(spark, data_dir):
    rows = learning.learned_title_matches(spark, data_dir).collect()
    confusion_matrix = Counter(
        (row.same_good, row.matched) for row in rows if row.held_out
    )
    assert 0.25 < confusion_matrix.total() / len(rows) < 0.42
    assert confusion_matrix[True, True] > 0.9 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
    assert confusion_matrix[True, True] > 0.8 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
