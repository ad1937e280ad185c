"""Stop words and synonyms for normalising product titles.

Both can be learned from title pairs manually labelled as the same product. A word that nearly always appears in only
one title of a pair is a stop word, unless the other title consistently has a specific replacement, its synonym.
"""

import unicodedata
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from pricewatch.functions.text import word_set
from pricewatch.runtime.scratch import materialize, scratch_scope

# Canonical Portuguese colour names mapped to their synonyms.
COLOUR_NAMES = {
    "preto": ("preta", "black"),
    "branco": ("branca", "white"),
    "azul": ("blue",),
    "verde": ("green",),
    "vermelho": ("vermelha", "red"),
    "amarelo": ("amarela", "yellow"),
    "cinza": ("gray", "grey"),
    "grafite": ("graphite",),
    "violeta": ("violet",),
    "roxo": ("roxa", "purple"),
    "rosa": ("pink",),
    "lilas": ("lilac",),
    "prata": ("silver",),
    "dourado": ("dourada", "gold"),
    "cobre": ("copper",),
    "ambar": ("amber",),
}

# Promotional words and labels added by stores, and specs that only some titles mention.
MARKETING_STOP_WORDS = (
    "novo",
    "oferta",
    "promocao",
    "original",
    "lacrado",
    "nacional",
    "vitrine",
    "com",
    "nota",
    "ref",
)
SECONDARY_SPECS_PATTERN = r"""\d+ ?gb ram\b|\b\d chips?\b|(?:tela )?\d+(?:,\d+)?["”]"""

_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
# A title with more unmatched words than this is too ambiguous to supply synonym candidates.
_MAX_REPLACED_WORDS = 12


class TitleVocabulary(NamedTuple):
    """A mapping of ``synonyms`` to canonical words, and the stop words (``ignored``)."""

    synonyms: Mapping[str, str]
    ignored: tuple[str, ...]

    def plain_words(self, title: Column) -> Column:
        """Tokenise a title into sorted, distinct canonical words, removing accents, secondary specs and stop words."""
        unaccented = "".join(
            unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED
        )
        normalised = regexp_replace(
            translate(lower(title), _ACCENTED, unaccented), SECONDARY_SPECS_PATTERN, " "
        )
        words = word_set(regexp_replace(normalised, r"(?<=\d) (?=[gt]b\b)", ""))
        synonym_map = map_from_arrays(
            _string_array_literal(self.synonyms),
            _string_array_literal(self.synonyms.values()),
        )
        canonical_words = transform(
            words, lambda word: coalesce(synonym_map[word], word)
        )
        return sort_array(
            array_except(canonical_words, _string_array_literal(self.ignored))
        )


DEFAULT_VOCABULARY = TitleVocabulary(
    {
        synonym: colour
        for colour, synonyms in COLOUR_NAMES.items()
        for synonym in synonyms
    },
    MARKETING_STOP_WORDS,
)
EMPTY_VOCABULARY = TitleVocabulary({}, ())


def learn_vocabulary(
    labelled_pairs: DataFrame,
    min_pairs: int = 3,
    min_share: float = 0.75,
    max_words: int = 2000,
) -> TitleVocabulary:
    """Learn synonyms and stop words from rows of ``title_a``, ``title_b`` and the label ``same_good``.

    Pairs are deduplicated regardless of title order and kept if most of their labels are positive; null titles and
    labels are ignored. A word is unmatched in a pair if only one title contains it, and must be unmatched in at least
    ``min_pairs`` pairs to be learned. It is a synonym of a more frequent word that is unmatched in the other title in
    at least ``min_share`` of those pairs. Otherwise, it is a stop word if it is unmatched in that share of all pairs
    containing it. Words with a digit are never learned. Only the ``max_words`` most often unmatched are collected.
    """
    words_a, words_b = (
        EMPTY_VOCABULARY.plain_words(col(f"title_{side}")) for side in "ab"
    )
    tokenised = labelled_pairs.dropna(subset=["title_a", "title_b"]).select(
        sort_array(array(words_a, words_b)), "same_good"
    )
    match_rates = (
        tokenised.toDF("titles", "yes")
        .groupBy("titles")
        .agg(avg(col("yes").cast("int")).alias("yes"))
    )
    with scratch_scope():
        positive_pairs = materialize(match_rates.filter("yes > 0.5"))
        directed_pairs = positive_pairs.selectExpr(
            "stack(2, titles[0], titles[1], titles[1], titles[0]) AS (words, opposite)"
        )
        occurrences = directed_pairs.select(
            explode("words").alias("word"), "words", "opposite"
        ).filter(~col("word").rlike(r"\d"))
        is_unmatched = ~array_contains("opposite", col("word"))
        # A word in both titles occurs once per direction, so halve its count.
        pair_count = (count_if(is_unmatched) + count_if(~is_unmatched) / 2).alias(
            "pairs"
        )
        word_stats = materialize(
            occurrences.groupBy("word").agg(
                count_if(is_unmatched).alias("alone"), pair_count
            )
        )

        replacements = array_except("opposite", "words")
        unmatched = occurrences.filter(
            is_unmatched & (size(replacements) <= _MAX_REPLACED_WORDS)
        )
        replacement_counts = (
            unmatched.select("word", explode(replacements).alias("usual"))
            .groupBy("word", "usual")
            .count()
        )
        candidates = replacement_counts.join(
            word_stats.select("word", "pairs").toDF("usual", "usual_pairs"), "usual"
        )
        best_candidates = candidates.groupBy("word").agg(
            F.max(struct("count", "usual_pairs", "usual")).alias("rival")
        )
        has_synonym = coalesce(
            col("rival.count") >= min_share * col("alone"), lit(False)
        )
        is_rarer = expr("(pairs, word) < (rival.usual_pairs, rival.usual)")
        learned = word_stats.filter(col("alone") >= min_pairs).join(
            best_candidates, "word", "left"
        )
        learned = learned.filter(
            when(has_synonym, is_rarer).otherwise(
                col("alone") >= min_share * col("pairs")
            )
        )
        top_words = learned.orderBy(desc("alone"), "word").limit(max_words)
        word_map = dict(
            sorted(
                top_words.select(
                    "word", when(has_synonym, col("rival.usual"))
                ).collect()
            )
        )

    def resolve_synonym(word: str) -> str:
        return resolve_synonym(word_map[word]) if word_map.get(word) else word

    synonyms = {word: resolve_synonym(word) for word in word_map if word_map[word]}
    return TitleVocabulary(
        synonyms,
        tuple(word for word in word_map if word not in {*synonyms, *synonyms.values()}),
    )


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")
