"""An interpretable text quality classifier based on RuleFit (Friedman and Popescu, "Predictive Learning via
Rule Ensembles", 2008).

Shallow boosted trees are trained on features of labelled texts. Every tree path becomes a conjunctive rule,
and a lasso logistic regression selects a small subset. The rules are then compiled into a single column
expression, so scoring a corpus needs no Python UDF and no shuffle.

Labelled data rarely includes word salad, so synthetic negatives are made by shuffling the words of some positives.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    avg,
    broadcast,
    btrim,
    col,
    exp,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from pricewatch.llm.common import let, sanitize_text

ORDER_STATISTICS = ("stray_capital_rate", "doubled_word_rate")
STATISTICS = (
    "characters",
    "word_length",
    "line_length",
    "letter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "distinct_line_share",
    "closed_line_share",
    *ORDER_STATISTICS,
)

_PUNCTUATION = ".,;:?!'\"()-’“”、。"
_SENTENCE_ENDS = '.?!"”。'
_WORDS_PER_CHUNK = 200
_SENTENCE_BREAK = r"[.?!]\s++"
# With fewer sentence breaks, shuffled text can be indistinguishable from well-formed text.
_MIN_SENTENCE_BREAKS = 4
_LEARNING_RATE = 0.3
_MIN_SAMPLES_LEAF = 3


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float


class Rule(NamedTuple):
    """Adds ``weight`` to the log odds of a text that meets all ``conditions``."""

    conditions: tuple[Condition, ...]
    weight: float

    def __str__(self) -> str:
        terms = (
            f"{name} {'>' if is_above else '<='} {threshold:.4g}"
            for name, is_above, threshold in self.conditions
        )
        return f"{self.weight:+.2f} if {' and '.join(terms)}"


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...] = ()

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full text is good quality. Null text is scored as empty."""

        def compute_log_odds(features: Column) -> Column:
            terms = [
                when(_meets_conditions(features, conditions), weight).otherwise(0.0)
                for conditions, weight in self.rules
            ]
            return aggregate(
                array(lit(0.0), *terms),
                lit(self.intercept),
                lambda acc, term: acc + term,
            )

        used_features = sorted(
            {
                condition.statistic
                for rule in self.rules
                for condition in rule.conditions
            }
        )
        return 1 / (
            1 + exp(-let(text_statistics(text, used_features), compute_log_odds))
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``, preserving duplicates and all columns."""
        return docs.filter(self.score() >= threshold)


def text_statistics(text: str | Column, names: Sequence[str] = STATISTICS) -> Column:
    """Return a struct of the named ``STATISTICS`` for the full text. All are language-agnostic and 0 for empty text."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def parse_text(text: Column) -> Column:
        lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
        return struct(
            length(text).alias("characters"),
            regexp_count(text, lit(r"\p{Lu}")).alias("capitals"),
            _words(text).alias("words"),
            array_remove(lines, "").alias("lines"),
            regexp_replace(text, r"[\p{L}\p{M}\s]+", "").alias("marks"),
            _count_misplaced_capitals(text).alias("strays"),
        )

    def compute_features(parsed: Column) -> Column:
        n_chars, words, lines, non_letters = (
            parsed[name] for name in ("characters", "words", "lines", "marks")
        )
        n_digits = regexp_count(non_letters, lit(r"\p{N}"))
        n_digits_and_symbols = length(translate(non_letters, _PUNCTUATION, ""))
        terminated_lines = F.filter(
            lines, lambda line: substring(line, -1, 1).isin(*_SENTENCE_ENDS)
        )
        # Count duplicate words only within a chunk; otherwise any long text would look repetitive.
        word_chunk_hashes = transform(
            words, lambda word, pos: xxhash64(word, floor(pos / _WORDS_PER_CHUNK))
        )
        features = {
            "characters": n_chars.cast("double"),
            "word_length": safe_divide(n_chars, size(words)),
            "line_length": safe_divide(n_chars, size(lines)),
            "letter_share": safe_divide(n_chars - length(non_letters), n_chars),
            "upper_share": safe_divide(parsed["capitals"], n_chars),
            "digit_share": safe_divide(n_digits, n_chars),
            "punctuation_share": safe_divide(
                length(non_letters) - n_digits_and_symbols, n_chars
            ),
            "symbol_share": safe_divide(n_digits_and_symbols - n_digits, n_chars),
            "short_word_share": safe_divide(
                size(F.filter(words, lambda word: length(word) <= 3)), size(words)
            ),
            "distinct_word_share": safe_divide(
                size(array_distinct(word_chunk_hashes)), size(words)
            ),
            "distinct_line_share": safe_divide(
                size(array_distinct(lines)), size(lines)
            ),
            "closed_line_share": safe_divide(size(terminated_lines), size(lines)),
            **_order_statistics(words, parsed["strays"]),
        }
        return struct(*(features[name].alias(name) for name in names))

    return let(let(sanitize_text(text), parse_text), compute_features)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 1e-3,
    augment_fraction: float = 0.125,
) -> RuleEnsemble:
    """Train a rule ensemble on ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    At most ``max_examples`` labelled documents are sampled by a hash of their id; only their features are
    collected to the driver. Other label values and null ids are ignored, and multiple labels for a document are
    averaged. With no examples, every text scores 0.5. ``l1_penalty`` is the lasso weight relative to the mean loss.

    About ``augment_fraction`` of the positive examples with several sentences also get a word-shuffled negative copy.
    The copy differs only in its ``ORDER_STATISTICS``, so no rule can identify it by its layout.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    # Downsample first so the limit collects fewer rows from each partition.
    sample_key = F.abs(xxhash64("doc_id") / float(2**63))
    sampled = (
        doc_labels.filter(sample_key * doc_labels.count() <= 2 * max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    train_df = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    augment = (col("label") == 1) & (
        pmod(xxhash64("doc_id", lit("twin")), 1024) < 1024 * augment_fraction
    )
    augment &= (
        regexp_count(sanitize_text(), lit(_SENTENCE_BREAK)) >= _MIN_SENTENCE_BREAKS
    )
    shuffled = when(augment, _shuffled_order_statistics(sanitize_text()))
    feature_struct = struct(
        text_statistics("text").alias("own"), shuffled.alias("twin")
    )
    train_df = train_df.select("doc_id", "label", feature_struct.alias("statistics"))
    examples = sorted(
        train_df.groupBy("doc_id", "label").agg(F.max("statistics")).collect()
    )
    if not examples:
        return RuleEnsemble(0.0)

    negatives = [
        (0.0, original[: -len(shuffled)] + shuffled)
        for _, _, (original, shuffled) in examples
        if shuffled
    ]
    target, feature_rows = zip(
        *[(label, original) for _, label, (original, _) in examples], *negatives
    )
    target = np.array(target)
    features = dict(zip(STATISTICS, np.array(feature_rows).T.copy()))
    paths = sorted(
        set(_boosted_paths(features, target, n_trees, max_depth)),
        key=lambda path: (len(path), path),
    )
    # Deduplicate rules that cover the same examples, keeping the shortest.
    distinct = list(
        {
            _meets_conditions(features, path).tobytes(): path
            for path in reversed(paths)
        }.values()
    )[::-1]
    coverage = np.array(
        [_meets_conditions(features, path) for path in distinct], bool
    ).reshape(len(distinct), len(target))
    intercept, *weights = _fit_lasso_logistic(coverage, target, l1_penalty).tolist()
    rules = [Rule(path, weight) for path, weight in zip(distinct, weights) if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _words(text: Column) -> Column:
    return array_remove(split(text, r"\s+"), "")


def _count_misplaced_capitals(text: Column) -> Column:
    """Return a struct with a text's counts of sentence ``breaks`` and misplaced ``capitals``.

    A mid-sentence capital counts as misplaced only when paired with a sentence that starts in lowercase. This avoids
    false positives for all-lowercase text and for languages that capitalise every noun.
    """

    def compute_counts(initials: Column) -> Column:
        lowercase_starts = regexp_count(array_join(initials, ""), lit(r"\p{Ll}"))
        mid_sentence_capitals = regexp_count(text, lit(r" \p{Lu}(?<=[\p{Ll},] .)"))
        n_misplaced = when(
            lowercase_starts > 0, least(lowercase_starts, mid_sentence_capitals)
        ).otherwise(0)
        return struct(size(initials).alias("breaks"), n_misplaced.alias("capitals"))

    return let(
        regexp_extract_all(text, lit(rf"{_SENTENCE_BREAK}(?=(.?))"), 1), compute_counts
    )


def _order_statistics(words: Column, counts: Column) -> dict[str, Column]:
    """Compute the ``ORDER_STATISTICS``: misplaced capitals and consecutive duplicate words per sentence."""
    n_doubled = size(F.filter(words, lambda word, pos: word == get(words, pos + 1)))
    n_sentences = greatest(counts["breaks"], lit(_MIN_SENTENCE_BREAKS))
    return {
        name: count / n_sentences
        for name, count in zip(ORDER_STATISTICS, (counts["capitals"], n_doubled))
    }


def _shuffled_order_statistics(text: Column) -> Column:
    """Return a struct of the ``ORDER_STATISTICS`` after a deterministic pseudorandom shuffle of the text's words."""

    def compute_features(words: Column) -> Column:
        def build_struct(counts: Column) -> Column:
            return struct(
                *(
                    value.alias(name)
                    for name, value in _order_statistics(words, counts).items()
                )
            )

        return let(let(array_join(words, " "), _count_misplaced_capitals), build_struct)

    keyed_words = transform(
        _words(text), lambda word, pos: struct(xxhash64(word, pos), word.alias("word"))
    )
    return let(sort_array(keyed_words)["word"], compute_features)


def _meets_conditions(features, conditions: tuple[Condition, ...]):
    """Return whether all conditions hold. ``features`` can be a struct column or a dict of arrays."""
    checks = (
        features[name] > cutoff if is_above else features[name] <= cutoff
        for name, is_above, cutoff in conditions
    )
    return reduce(operator.and_, checks)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _boosted_paths(
    features: dict[str, np.ndarray], target: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[tuple[Condition, ...]]:
    """Fit gradient-boosted trees and yield the path to each node. Each tree samples half the features for diversity."""
    rng = np.random.default_rng(0)
    orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.zeros(len(target))
    for _ in range(n_trees):
        probs, names = _sigmoid(log_odds), rng.permutation(STATISTICS)[::2].tolist()
        residual, nodes = target - probs, [((), np.ones(len(target), bool))]
        for path, mask in nodes:
            splits = (
                _best_split(
                    name, features[name], orders[name][mask[orders[name]]], residual
                )
                for name in names
            )
            gain, name, threshold = (
                max(splits) if len(path) < max_depth else (0.0, "", 0.0)
            )
            if gain < 1e-6:
                hessian = (probs * (1 - probs))[mask].sum() + 1
                log_odds[mask] += _LEARNING_RATE * residual[mask].sum() / hessian
                continue
            for is_above in (False, True):
                child_path = tuple(
                    sorted([*path, Condition(name, is_above, threshold)])
                )
                nodes.append((child_path, _meets_conditions(features, child_path)))
                yield child_path


def _best_split(
    name: str, values: np.ndarray, order: np.ndarray, residual: np.ndarray
) -> tuple[float, str, float]:
    """Return (squared error reduction, feature name, threshold) for the best split of the examples in ``order``."""
    if len(order) < 2 * _MIN_SAMPLES_LEAF:
        return 0.0, name, 0.0
    values = values[order]
    n_left = np.arange(1, len(order))
    n_right = len(order) - n_left
    left_sums = np.cumsum(residual[order] - residual[order].mean())[:-1]
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(n_left, n_right) >= _MIN_SAMPLES_LEAF
    )
    gains = is_valid * left_sums**2 * (1 / n_left + 1 / n_right)
    best_index = gains.argmax()
    return (
        float(gains[best_index]),
        name,
        float(values[best_index] + values[best_index + 1]) / 2,
    )


def _fit_lasso_logistic(
    coverage: np.ndarray, target: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit the intercept and one weight per row of ``coverage``, using Newton steps solved by coordinate descent."""
    patterns, pattern_ids = np.unique(
        np.packbits(coverage.T, axis=1), axis=0, return_inverse=True
    )
    design = np.column_stack(
        [np.ones(len(patterns)), np.unpackbits(patterns, axis=1, count=len(coverage))]
    )
    pattern_freq = np.bincount(pattern_ids) / len(target)
    positive_freq = np.bincount(pattern_ids, target) / len(target)
    penalties, weights = np.array([0.0] + [l1_penalty] * len(coverage)), np.zeros(
        design.shape[1]
    )

    def objective(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            pattern_freq @ np.logaddexp(0, log_odds)
            - positive_freq @ log_odds
            + penalties @ np.abs(weights)
        )

    for _ in range(50):
        probs, proposal = _sigmoid(design @ weights), weights.copy()
        hessian = (design.T * (pattern_freq * (probs * (1 - probs) + 1e-6))) @ design
        gradient = design.T @ (pattern_freq * probs - positive_freq)
        for index in list(range(len(weights))) * 10:
            rho = hessian[index, index] * proposal[index] - gradient[index]
            new_weight = (
                np.sign(rho)
                * max(abs(rho) - penalties[index], 0)
                / hessian[index, index]
            )
            gradient += hessian[index] * (new_weight - proposal[index])
            proposal[index] = new_weight
        best_weights = min(
            (weights + (proposal - weights) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if objective(weights) - objective(best_weights) < 1e-6:
            break
        weights = best_weights
    return weights
