"""Detect license notices in text with a positional index of rare words, using only built-in column functions.

A first pass computes the document frequency of each word in the notices. Each notice is then indexed by its
rarest words (anchors) and their offsets. Every occurrence of an anchor in a text implies a start position for
the notice. A position on which all of a notice's anchors agree is a candidate, and it is accepted if the notice's
key phrases match there. Matching happens within each row, so texts are never shuffled.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    concat,
    explode,
    flatten,
    floor,
    from_json,
    greatest,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from pricewatch.llm.common import let, sanitize_text

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ANCHORS = 3
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX_TYPE = "map<string, array<struct<notice: int, rank: int, offset: int>>>"
_NOTICES_TYPE = """array<struct<label: string, length: int, phrases: array<struct<offset: int, words: array<string>>>,
    terms: array<struct<word: string, weight: double>>>>"""


class Notice(NamedTuple):
    """A license label and one wording of its notice. Braces mark the key phrases required for a match."""

    label: str
    wording: str


# The most common short references to three licenses.
NAMING_PHRASES = (
    Notice("mit", "{under the MIT License}"),
    Notice("apache-2", "{Apache License, Version 2}"),
    Notice("cc-by-nc", "{CC BY-NC}"),
)

# Additional SPDX identifiers and their labels, the most common dual license, and short names such as 'GPLv3'.
SPDX_TAGS = {
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
}
DUAL_LICENSES = ("{MIT OR Apache-2.0}", "{Apache-2.0 OR MIT}")
SHORT_GNU_NAMES = (
    ("gpl", "2"),
    ("gpl", "3"),
    ("lgpl", "2.1"),
    ("lgpl", "3"),
    ("agpl", "3"),
)

# Default notices: the above, plus other standard wordings that name or grant common licenses.
NOTICES = (
    *NAMING_PHRASES,
    Notice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to {deal in the Software without restriction}",
    ),
    Notice("mit", "{SPDX-License-Identifier: MIT}"),
    Notice("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Notice("apache-2", "under the {Apache License 2.0}"),
    *(
        Notice(f"{label}-{version}", wording)
        for label, name, versions in [
            ("gpl", "GNU General Public License", ["2", "3"]),
            ("lgpl", "GNU Lesser General Public License", ["2.1", "3"]),
            ("agpl", "GNU Affero General Public License", ["3"]),
        ]
        for version in versions
        for wording in [
            f"licensed under the {{{name}, version {version}}}",
            f"under the terms of the {{{name}}} as published by the Free Software Foundation, either"
            f" {{version {version}}} of the License",
            f"{{SPDX-License-Identifier: {label}-{version}}}",
        ]
    ),
    Notice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted}"
        " provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee is hereby granted}",
    ),
    Notice("mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    Notice("cc-by", "licensed under {CC BY 4.0}"),
    Notice("cc-by", "{Creative Commons Attribution 4.0} International License"),
    Notice("cc-by-sa", "licensed under {CC BY-SA}"),
    Notice("cc-by-sa", "{Creative Commons Attribution-ShareAlike} License"),
    Notice("cc-by-nd", "licensed under {CC BY-ND}"),
    Notice("cc-by-nc", "{Creative Commons Attribution-NonCommercial} License"),
    Notice("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Notice("mit", "{MIT License Copyright} (c)"),
    *(
        Notice(label, wording)
        for label in ("mit", "apache-2")
        for wording in DUAL_LICENSES
    ),
    *(
        Notice(label, f"{{SPDX-License-Identifier: {tag}}}")
        for tag, label in SPDX_TAGS.items()
    ),
    *(
        Notice("cc-by", f"licensed under {{CC BY {version}}}")
        for version in ("2.0", "2.5", "3.0")
    ),
    *(
        Notice(f"{name}-{version}", f"licensed under the {{{name}v{version}}}")
        for name, version in SHORT_GNU_NAMES
    ),
    Notice("all-rights-reserved", "Copyright. {All rights reserved}"),
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    slack: int = 4,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add or replace ``license_scan``: a struct of the text's ``n_words`` and its ``matches``, sorted by position.

    A match has ``start`` (the 0-based word offset of its first key phrase), the ``notice`` index, the ``label``
    and a ``score``: the IDF-weighted fraction of the notice's words found nearby. Later key phrases may be up to
    ``slack`` words from their expected position. IDF affects scores, but never what matches. Pass an ``idf`` from
    ``compute_idf`` that covers all the notices' words to skip the first pass.

    Only A-Z are lowercased. Null or empty texts have no words and no matches, and texts are never truncated.
    All rows and columns are preserved, and empty input returns an empty result.
    """
    parsed = [_parse_notice(notice.wording) for notice in notices]
    idf = idf or compute_idf(
        docs, sorted({word for words, _ in parsed for word in words})
    )
    anchor_index, notice_table = {}, []
    for notice_id, (notice, (words, phrases)) in enumerate(zip(notices, parsed)):
        first_offset, first_phrase = phrases[0]
        rarest_offsets = sorted(
            range(len(first_phrase)), key=lambda offset: -idf[first_phrase[offset]]
        )
        for rank, offset in enumerate((rarest_offsets * _ANCHORS)[:_ANCHORS]):
            anchor_index.setdefault(first_phrase[offset], []).append(
                {"notice": notice_id, "rank": rank, "offset": first_offset + offset}
            )
        notice_table.append(
            {
                "label": notice.label,
                "length": len(words),
                "phrases": [
                    {"offset": offset, "words": phrase} for offset, phrase in phrases
                ],
                "terms": [
                    {"word": word, "weight": idf[word]} for word in sorted(set(words))
                ],
            }
        )

    def scan(words: Column) -> Column:
        candidates = _candidates(words, anchor_index, len(notices))
        matches = _verified(
            words,
            candidates,
            from_json(lit(json.dumps(notice_table)), _NOTICES_TYPE),
            slack,
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            sort_array(matches).alias("matches"),
        )

    # Wrap the scan in a generator (explode) so it is evaluated once, however many filters and columns reference it.
    return docs.withColumn("license_scan", explode(array(let(text_words(), scan))))


def text_words(text: str | Column = "text") -> Column:
    """Tokenize text into words, lowercasing A-Z."""
    lowered = translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD), 0)


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each vocabulary word's smoothed inverse document frequency. Collects one count per word to the driver."""
    matched_words = array_distinct(
        F.filter(text_words(), lambda word: word.isin(*vocabulary))
    )
    # Words are never empty, so '' is a sentinel that counts the documents in the same pass.
    doc_words = docs.select(explode(array_append(matched_words, "")).alias("word"))
    counts = dict(doc_words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _parse_notice(wording: str) -> tuple[list[str], list[tuple[int, list[str]]]]:
    """Return a notice's words, and the offset and words of each key phrase."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", wording.translate(_LOWER_CASE))):
        part_words = re.findall(WORD, part)
        if i % 2 and part_words:
            phrases.append((len(words), part_words))
        words += part_words
    if not phrases:
        raise ValueError(f"No key phrase is marked in {wording!r}")
    return words, phrases


def _candidates(
    words: Column, anchor_index: dict[str, list[dict]], n_notices: int
) -> Column:
    """Return each ``notice`` and ``start`` position on which all of that notice's anchors agree."""
    postings = from_json(lit(json.dumps(anchor_index)), _INDEX_TYPE)
    anchor_positions = F.filter(
        transform(
            words, lambda word, position: when(word.isin(*anchor_index), position)
        ),
        isnotnull,
    )

    # Pack the start and notice into one integer, because numeric arrays intersect in linear time.
    def encode_candidates(positions: Column, rank: int) -> Column:
        def encode_postings(position: Column) -> Column:
            rank_postings = F.filter(
                postings[words[position]], lambda posting: posting["rank"] == rank
            )
            return transform(
                rank_postings,
                lambda posting: (position.cast("long") - posting["offset"]) * n_notices
                + posting["notice"],
            )

        return flatten(transform(positions, encode_postings))

    def intersect_candidates(positions: Column) -> Column:
        common = encode_candidates(positions, 0)
        for rank in range(1, _ANCHORS):
            common = array_intersect(common, encode_candidates(positions, rank))
        return common

    def decode_candidate(encoded: Column) -> Column:
        notice_id = pmod(encoded, n_notices)
        start = floor(encoded / n_notices)
        return struct(
            notice_id.cast("int").alias("notice"), start.cast("int").alias("start")
        )

    return transform(let(anchor_positions, intersect_candidates), decode_candidate)


def _verified(
    words: Column, candidates: Column, notice_table: Column, slack: int
) -> Column:
    """Keep and score candidates whose first key phrase is at its exact offset and the rest within ``slack`` words."""

    def slice_window(start: Column, length: Column, margin: Column | int) -> Column:
        window_start = greatest(start - margin, lit(0))
        return F.slice(
            words,
            window_start + 1,
            greatest(start + length + margin - window_start, lit(0)),
        )

    def join_padded(tokens: Column) -> Column:
        return concat(lit(" "), array_join(tokens, " "), lit(" "))

    def has_key_phrases(candidate: Column) -> Column:
        def is_missing(phrase: Column, phrase_index: Column) -> Column:
            margin = when(phrase_index == 0, 0).otherwise(slack)
            window = slice_window(
                candidate["start"] + phrase["offset"], size(phrase["words"]), margin
            )
            return ~join_padded(window).contains(join_padded(phrase["words"]))

        return (
            size(F.filter(notice_table[candidate["notice"]]["phrases"], is_missing))
            == 0
        )

    def sum_weights(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda total, term: total + term["weight"])

    def build_match(candidate: Column) -> Column:
        notice = notice_table[candidate["notice"]]
        matched_terms = let(
            slice_window(candidate["start"], notice["length"], slack),
            lambda window: F.filter(
                notice["terms"], lambda term: array_contains(window, term["word"])
            ),
        )
        return struct(
            (candidate["start"] + notice["phrases"][0]["offset"])
            .cast("long")
            .alias("start"),
            candidate["notice"].alias("notice"),
            notice["label"].alias("label"),
            (sum_weights(matched_terms) / sum_weights(notice["terms"])).alias("score"),
        )

    return transform(F.filter(candidates, has_key_phrases), build_match)
