"""Entity resolution: match differently worded offers to the same product using only their titles.

Titles are tokenized and normalized: accents, marketing terms and secondary features are removed, and colour names
are canonicalized. Two titles are similar if they share most tokens, including the rarest name token, have no
conflicting brands, and agree on every specification token: model number, storage, colour and edition.

A product is a connected component of similar titles with the same part number, or with none. A component without
a part number is merged into a numbered one only if that match is unambiguous, so a product never has conflicting
part numbers. The watchlist is used only for evaluation, as are labelled pairs not used to learn the vocabulary.
"""

import logging
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
)

from pricewatch.functions.stores import canonical_store, url_host
from pricewatch.functions.text import ALPHANUMERIC, any_of, clean_whitespace
from pricewatch.functions.titles import product_code
from pricewatch.models.wording import (
    DEFAULT_VOCABULARY,
    TitleVocabulary,
    learn_vocabulary,
)
from pricewatch.operators.components import connected_components, build_edges_by_key
from pricewatch.operators.medians import median_prices
from pricewatch.operators.similarity import find_similar_sets
from pricewatch.operators.skew import skew_join
from pricewatch.operators.star import filter_priced
from pricewatch.runtime.scratch import materialize, scratch_scope
from pricewatch.runtime.session import run_concurrently
from pricewatch.runtime.sizes import with_join_hint
from pricewatch.vocabulary import BRANDS

log = logging.getLogger(__name__)

# Tokens that distinguish editions of a model, plus "para" ("for"), which marks an accessory.
EDITIONS = ("pro", "max", "lite", "plus", "ultra", "mini", "slim", "para")

_PART_NUMBER_LENGTH = 5
_MEASUREMENT_PATTERN = r"\A\d+(?:[gt]b|mah|[mg]?hz|btus?|w|p)\z"


def match_titles(
    observations: DataFrame,
    min_similarity: Fraction = Fraction(1, 2),
    wording: TitleVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Cluster titles and return each ``product_code`` with its ``title`` and ``good_id`` (the cluster's min ``row_id``)."""
    with scratch_scope() as persist:
        titles = materialize(_extract_title_features(observations, wording))
        non_empty_titles = titles.filter((size("words") > 0) | (size("parts") > 0))
        # Link titles with identical tokens to the one with the lowest id, and compare only that representative.
        exact_edges = build_edges_by_key(non_empty_titles, "id", "words", "parts")
        token_sets = materialize(
            non_empty_titles.groupBy("words", "parts").agg(F.min("id").alias("id"))
        )
        similarity_edges = _build_similarity_edges(
            token_sets,
            min_similarity,
            (*dict.fromkeys(wording.synonyms.values()), *EDITIONS),
        )
        clusters = connected_components(exact_edges.union(similarity_edges)).toDF(
            "id", "good_id"
        )
        good_id = coalesce("good_id", "id").alias("good_id")
        return persist(
            titles.join(clusters, "id", "left").select("product_code", "title", good_id)
        )


def score_labelled_pairs(
    labelled_pairs: DataFrame, wording: TitleVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the label (``same_good``) and the prediction (``matched``) for each manually reviewed title pair.

    Logs precision and recall over the pairs with a non-null label.
    """
    titles = labelled_pairs.select(
        "check_id", posexplode(array("title_a", "title_b")).alias("side", "produto")
    ).dropna()
    clusters = match_titles(
        titles.withColumn("row_id", xxhash64("produto")), wording=wording
    )
    keyed_titles = titles.withColumn("product_code", product_code(col("produto")))
    same_cluster = ((count("*") == 2) & ~_has_multiple_values("good_id")).alias(
        "matched"
    )
    predictions = (
        skew_join(keyed_titles, clusters, ["product_code"], row_id="check_id")
        .groupBy("check_id")
        .agg(same_cluster)
    )
    labels = labelled_pairs.select("check_id", "same_good")
    scored = materialize(
        labels.join(predictions, "check_id", "left").fillna({"matched": False})
    )
    is_same = col("same_good")
    is_matched = col("matched")
    metrics = scored.agg(
        avg(when(is_matched, is_same.cast("int"))),
        avg(when(is_same, is_matched.cast("int"))),
    )
    log.info(
        "On the checked pairs of titles, precision is %s and recall %s",
        *metrics.first(),
    )
    return scored


def score_held_out_pairs(labelled_pairs: DataFrame) -> DataFrame:
    """Run ``score_labelled_pairs`` with a vocabulary learned from two thirds of the pairs. The rest are ``held_out``.

    The split hashes the normalized titles, so duplicate pairs, even swapped or reformatted, cannot leak across it.
    """
    codes = [product_code(col(f"title_{side}")) for side in "ab"]
    split_pairs = labelled_pairs.withColumn(
        "held_out", xxhash64(least(*codes), greatest(*codes)) % 3 == 0
    )
    vocabulary = learn_vocabulary(split_pairs.filter("NOT held_out"))
    log.info("Learned the synonyms %s, and to ignore %s", *vocabulary)
    return score_labelled_pairs(labelled_pairs, vocabulary).join(
        split_pairs.select("check_id", "held_out"), "check_id"
    )


def watchlist_recall(clusters: DataFrame, links: DataFrame) -> tuple[int, float | None]:
    """Return the number of title pairs linked by a shared watchlist URL, and the fraction that were matched.

    Blank titles and placeholder URLs without a host, such as 'http pendente', are ignored.
    """
    valid_links = links.filter((url_host(col("url")) != "") & (col("produto") != ""))
    watched = valid_links.select(
        "url", product_code(col("produto")).alias("product_code")
    ).distinct()
    clustered_links = skew_join(watched, clusters, ["product_code"], row_id="url")
    clustered_links = materialize(
        clustered_links.select("url", struct("product_code", "good_id").alias("title"))
    )
    edges = (
        build_edges_by_key(clustered_links, "title", "url")
        .filter(col("title") != col("hub"))
        .distinct()
    )
    return tuple(
        edges.agg(
            count("*"), avg((col("title.good_id") == col("hub.good_id")).cast("int"))
        ).first()
    )


def compare_matched_product_prices(
    observations: DataFrame, links: DataFrame
) -> DataFrame:
    """Compare prices of matched products that are sold under multiple titles and in multiple stores.

    Returns one row per product, title and store, with the number of observed ``prices``, their median, and its
    ``ratio_to_cheapest`` among the product's rows. Logs recall against the watchlist ``links``.
    """
    offers = materialize(
        observations.select(
            "row_id",
            "produto",
            product_code(col("produto")).alias("product_code"),
            canonical_store(col("fornecedor_name")).alias("fornecedor"),
            "price",
        )
    )
    clusters = materialize(match_titles(offers))
    medians = median_prices(filter_priced(offers), "product_code", "fornecedor")
    matched_prices, recall = run_concurrently(
        observations.sparkSession,
        lambda: materialize(
            skew_join(medians, clusters, ["product_code"], row_id="fornecedor")
        ),
        lambda: watchlist_recall(clusters, links),
    )
    log.info(
        "Of %d pairs of titles that share a watched link, the share matched is %s",
        *recall,
    )

    price = col("median_price").cast("double")
    min_prices = (
        matched_prices.groupBy("good_id")
        .agg(
            F.min(price).alias("cheapest"),
            (
                _has_multiple_values("product_code")
                & _has_multiple_values("fornecedor")
            ).alias("comparable"),
        )
        .filter("comparable")
    )
    return skew_join(
        matched_prices, min_prices, ["good_id"], row_id="product_code"
    ).select(
        "good_id",
        "product_code",
        "title",
        "fornecedor",
        "prices",
        price.alias("median_price"),
        (price / col("cheapest")).alias("ratio_to_cheapest"),
    )


def _extract_title_features(
    observations: DataFrame, wording: TitleVocabulary
) -> DataFrame:
    """Return each product code's ``id``, first ``title``, part numbers (``parts``) and remaining tokens (``words``)."""
    raw_titles = observations.groupBy("produto").agg(F.min("row_id").alias("id"))
    titles = raw_titles.groupBy(product_code(col("produto")).alias("product_code")).agg(
        F.min("id").alias("id"),
        clean_whitespace(min_by("produto", "id")).alias("title"),
    )
    titles = materialize(titles.withColumn("words", wording.plain_words(col("title"))))
    part_tokens = skew_join(
        titles.select("id", explode("words").alias("word")),
        _extract_part_numbers(titles),
        ["word"],
        row_id="id",
    )
    with_parts = titles.join(
        part_tokens.groupBy("id").agg(sort_array(collect_list("word")).alias("parts")),
        "id",
        "left",
    )
    part_numbers = coalesce("parts", array().cast("array<string>"))
    return with_parts.withColumns(
        {"parts": part_numbers, "words": array_except("words", part_numbers)}
    )


def _extract_part_numbers(titles: DataFrame) -> DataFrame:
    """Return long tokens that contain a digit, or that appear uppercase in mixed-case titles and never in title case."""
    long_tokens = regexp_extract_all(
        "title", lit(f"[{ALPHANUMERIC}]{{{_PART_NUMBER_LENGTH},}}"), 0
    )
    is_mixed_case = (upper("title") != col("title")).alias("mixed")
    occurrences = titles.select(explode(long_tokens).alias("spelling"), is_mixed_case)
    raw_token = col("spelling")
    token = col("word")
    casing_flags = occurrences.groupBy(lower(raw_token).alias("word")).agg(
        bool_or(col("mixed") & (raw_token == upper(raw_token))).alias("in_capitals"),
        bool_or(raw_token.rlike(r"\A\p{Lu}\p{Ll}")).alias("as_name"),
    )
    is_code = token.rlike(r"\d") | (col("in_capitals") & ~col("as_name"))
    return casing_flags.filter(
        is_code & ~token.rlike(_MEASUREMENT_PATTERN) & ~_is_one_of(token, BRANDS)
    ).select("word")


def _build_similarity_edges(
    token_sets: DataFrame, min_similarity: Fraction, spec_terms: tuple[str, ...]
) -> DataFrame:
    """Link similar titles into components, and each component without a part number to its sole numbered match."""

    def get_spec_tokens(tokens: Column) -> Column:
        return F.filter(
            tokens, lambda token: token.rlike(r"\d") | _is_one_of(token, spec_terms)
        )

    pairs = find_similar_sets(token_sets, min_similarity, block=get_spec_tokens)
    part_numbers = with_join_hint(token_sets.select("id", "parts"))
    for side in "ab":
        pairs = pairs.join(
            part_numbers.toDF(f"id_{side}", f"parts_{side}"), f"id_{side}"
        )

    def shares_rarest_token(tokens_col: str, other_tokens_col: str) -> Column:
        """Check whether a title's rarest non-specification token, usually its model name, occurs in the other title."""
        return array_contains(
            other_tokens_col,
            get(array_except(tokens_col, get_spec_tokens(col(tokens_col))), 0),
        )

    brands = [
        F.filter(f"words_{side}", lambda token: _is_one_of(token, BRANDS))
        for side in "ab"
    ]
    brands_compatible = size(array_union(*brands)) == greatest(*map(size, brands))
    similar_pairs = pairs.filter(
        brands_compatible
        & (
            shares_rarest_token("words_a", "words_b")
            | shares_rarest_token("words_b", "words_a")
        )
    )
    similar_pairs = materialize(
        similar_pairs.select("id_a", "id_b", "parts_a", "parts_b")
    )
    components = connected_components(
        similar_pairs.filter("parts_a = parts_b").select("id_a", "id_b")
    )

    symmetric_pairs = similar_pairs.union(
        similar_pairs.select("id_b", "id_a", "parts_b", "parts_a")
    )
    candidate_edges = symmetric_pairs.filter("size(parts_a) = 0 AND size(parts_b) > 0")
    for id_col in ("id_a", "id_b"):
        with_root = candidate_edges.join(
            components.toDF(id_col, "root"), id_col, "left"
        )
        candidate_edges = with_root.withColumn(id_col, coalesce("root", id_col)).drop(
            "root"
        )
    unambiguous_edges = (
        candidate_edges.groupBy("id_a")
        .agg(when(~_has_multiple_values("id_b"), F.min("id_b")).alias("id_b"))
        .dropna()
    )
    return components.union(unambiguous_edges)


def _is_one_of(token: Column, terms: tuple[str, ...]) -> Column:
    return token.rlike(rf"(?i)\A(?:{any_of(terms)})\z")


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)
