"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a grouped prefix join (Bouros, Ge and
Mamoulis, "Spatio-Textual Similarity Joins", 2012).

With shingles sorted by ascending document frequency, two similar sets must share a shingle in their prefixes.
Documents are grouped by set size and prefix, so the filters run once per pair of groups. Only the pairs that pass
are expanded into document pairs and verified against the full sets.

Four lossless optimizations reduce the cost:

- A prefilter drops documents that have too many unique shingles to be similar to any other.
- Identical sets are deduplicated.
- Members are first verified against their group's leader, and leaders against the hub of each prefix shingle.
  While many pairs remain unresolved, each leader is then compared with a sample of its candidates. These passes
  are linear and connect most of any dense cluster. The full join runs last and skips only pairs that are already
  connected, so no edge between components is lost and no dense cluster is expanded into all its pairs.
- If that join still yields many pairs, a bitmap filter (about one bit per shingle) prunes most before sets are shuffled.

Shingles are compared by 64-bit hashes.
"""

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pricewatch.llm.arrays import (
    slice_by_bytes,
    hash_values,
    list_array,
    lengths_to_offsets,
    window_hashes,
)
from pricewatch.llm.common import lean_scope
from pricewatch.operators.bloom import bloom_anti_join, bloom_semi_join
from pricewatch.operators.components import connected_components, build_edges_by_key
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize

# The prefilter's sampling rate, as a multiple of the fraction of a document's shingles that a match may lack.
_SCREEN_MARGIN = Fraction(7, 4)
# The full join runs once unresolved pairs per posting drop to this limit, or sampling passes stop halving them.
_MAX_DIRECT_CANDIDATES = 8


class SimilarPairs(NamedTuple):
    """``pairs``: ``id``, a higher ``other_id`` and their ``similarity``. Each set is represented by its lowest id.

    ``copies``: each ``id`` whose set occurs more than once, with the ``original`` that represents it in ``pairs``.
    """

    pairs: DataFrame
    copies: DataFrame


class _UnresolvedCandidates(NamedTuple):
    """Records with their component ``root``, and the postings of shingles that span multiple components."""

    records: DataFrame
    postings: DataFrame
    pairs_per_posting: float


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A document's set is its distinct n-grams of
    ``shingle_words`` words, or a single shingle if it has fewer words. Two documents are connected if the Jaccard
    similarity of their sets is at least ``threshold``. Null texts and texts without words match nothing.

    Rows with the same id count as one document, represented by the largest set. Rows with a null id match nothing
    and get a null component. Other columns are ignored. Texts are never truncated, and empty input returns an
    empty result.
    """
    similarity = _to_fraction(threshold)
    with lean_scope(docs.sparkSession) as keep:
        doc_stats = _prefilter_documents(docs, shingle_words, similarity)
        records = _build_candidate_records(docs, doc_stats, shingle_words, similarity)

        def merge_components(known_edges: DataFrame, pairs: DataFrame) -> DataFrame:
            return connected_components(
                known_edges.union(
                    _verified(pairs, records, similarity).drop("similarity")
                )
            )

        roots = merge_components(
            _get_exact_duplicates(doc_stats), _leader_pairs(records, similarity)
        )
        unresolved, previous_ratio, partners = (
            _find_unresolved_candidates(records, roots, similarity),
            math.inf,
            _MAX_DIRECT_CANDIDATES,
        )
        while partners < unresolved.pairs_per_posting <= previous_ratio / 2:
            roots = merge_components(
                roots,
                _meetings(unresolved, similarity, partners).select(
                    "leader", "other_leader"
                ),
            )
            unresolved, previous_ratio, partners = (
                _find_unresolved_candidates(records, roots, similarity),
                unresolved.pairs_per_posting,
                2 * partners,
            )
        remaining_pairs = _expand_group_pairs(
            _meetings(unresolved, similarity), unresolved.records, ["group", "root"]
        )
        if unresolved.pairs_per_posting > _MAX_DIRECT_CANDIDATES:
            remaining_pairs = _with_close_bitmaps(remaining_pairs, records, similarity)
        roots = merge_components(roots, remaining_pairs).toDF("doc_id", "root")
        component = coalesce("root", "doc_id").alias("component_id")
        rows_with_id = doc_stats.join(roots, "doc_id", "left").select(
            "doc_id", "n_shingles", component
        )
        rows_without_id = docs.filter(col("doc_id").isNull()).select(
            "doc_id", _shingles(shingle_words)["size"], "doc_id"
        )
        return keep(rows_with_id.union(rows_without_id))


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return every similar pair of distinct sets, for when ``near_duplicate_components`` is not detailed enough.

    Cost scales with the number of pairs, which is quadratic in the size of a dense cluster.
    """
    similarity = _to_fraction(threshold)
    with lean_scope(docs.sparkSession) as keep:
        doc_stats = _prefilter_documents(docs, shingle_words, similarity)
        records = _build_candidate_records(docs, doc_stats, shingle_words, similarity)
        postings = materialize(_build_prefix_postings(_group_records(records), "group"))
        group_pairs = skew_join(
            postings,
            _add_other_prefix(postings, "shingle"),
            ["shingle"],
            row_id="group",
        ).filter(_passes_length_and_position_filters(similarity))
        pairs = _expand_group_pairs(
            group_pairs.filter(col("group") <= col("other_group")), records, ["group"]
        )
        return SimilarPairs(
            keep(_verified(pairs, records, similarity)),
            keep(_get_exact_duplicates(doc_stats)),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row for the lowest ``doc_id`` in each component, plus all rows with a null id.

    Only rows that may be dropped, because their id is duplicated or is not the lowest, are shuffled.
    """
    components = near_duplicate_components(docs, shingle_words, threshold)
    non_root_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    rows_with_id = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    duplicate_ids = materialize(
        non_root_ids.union(
            rows_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
        )
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        length("row.text").desc(), desc("row.text")
    )
    root_rows = bloom_semi_join(rows_with_id, duplicate_ids).join(
        non_root_ids, "doc_id", "left_anti"
    )
    deduplicated = (
        root_rows.withColumn("place", row_number().over(longest_first))
        .filter("place = 1")
        .drop("place")
    )
    return (
        bloom_anti_join(rows_with_id, duplicate_ids)
        .union(deduplicated)
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _shingles(width: int, sample_rate: Fraction = Fraction(1)) -> Column:
    """Return a shingle set's ``size``, ``digest`` and the ``hashes`` in the lowest ``sample_rate`` of the hash range."""
    max_hash = np.uint64(int(min(sample_rate, 1) * (2**64 - 1)))

    @arrow_udf("size long, digest binary, hashes array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sizes, digests, sets = [], [], []
        for chunk in slice_by_bytes(texts):
            tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts[chunk]))
            is_word = pc.binary_length(tokens.values).to_numpy() > 0
            words = tokens.values.cast(pa.binary()).dictionary_encode()
            hashes = hash_values(words.dictionary.to_numpy(zero_copy_only=False))[
                words.indices.to_numpy()[is_word]
            ]
            offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
            windows = window_hashes(hashes, width)
            for start, end in pairwise(offsets):
                if end - start >= width:
                    shingles = np.sort(windows[start : end - width + 1])
                    shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
                else:
                    shingles = window_hashes(hashes[start:end], max(1, end - start))
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                sets.append(shingles[shingles <= max_hash])
        sampled_hashes = list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(digests), sampled_hashes],
            ["size", "digest", "hashes"],
        )

    return compute_shingles(coalesce("text", lit("")))


def _meets_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check whether ``part`` is at least ``min_ratio`` of ``total``, using exact integer arithmetic."""
    return (
        part.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


def _has_required_overlap(overlap: Column, similarity: Fraction) -> Column:
    """Check whether sets of ``size`` and ``other_size`` sharing ``overlap`` shingles meet the Jaccard threshold."""
    return _meets_ratio(overlap, col("size") + col("other_size") - overlap, similarity)


def _prefilter_documents(
    docs: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``digest``, the ``original`` of a duplicated set, and ``may_link``.

    A shingle unique to one document cannot be in any intersection. Counting document frequencies over a fixed
    hash range finds enough unique shingles to prune most documents at a third of the shuffle cost. The remaining
    documents go on to the join, excluding exact duplicates.
    """
    with lean_scope(docs.sparkSession) as keep:
        sample = _shingles(width, (1 - similarity) * _SCREEN_MARGIN).alias("set")
        samples = materialize(
            docs.dropna(subset="doc_id")
            .select("doc_id", sample)
            .select("doc_id", "set.*")
        )
        by_shingle = samples.select(
            "doc_id", explode("hashes").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        ).filter("holders = 1")
        largest_set = F.max(struct(col("size").alias("n_shingles"), "digest")).alias(
            "set"
        )
        sets = samples.groupBy("doc_id").agg(largest_set, count("*").alias("rows"))
        sets_with_counts = sets.join(
            unique_shingles.groupBy("doc_id").agg(count("*").alias("private")),
            "doc_id",
            "left",
        )
        size, unique_shingles = col("set.n_shingles"), when(
            col("rows") == 1, zeroifnull("private")
        ).otherwise(0)
        may_link = (size > 0) & _meets_ratio(size - unique_shingles, size, similarity)
        doc_stats = materialize(
            sets_with_counts.select("doc_id", "set.*", may_link.alias("may_link"))
        )

        duplicates = build_edges_by_key(
            doc_stats.filter("may_link"), "doc_id", "digest"
        ).toDF("doc_id", "original")
        is_canonical = coalesce("original", "doc_id") == col("doc_id")
        return keep(
            doc_stats.join(duplicates, "doc_id", "left").withColumn(
                "may_link", col("may_link") & is_canonical
            )
        )


def _get_exact_duplicates(doc_stats: DataFrame) -> DataFrame:
    return doc_stats.select(col("doc_id").alias("id"), "original").dropna()


def _build_candidate_records(
    docs: DataFrame, doc_stats: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Build one record per distinct set that may have a near duplicate.

    A record has ``id``, ``size``, ``shared``, ``prefix`` and ``group``. ``shared`` lists the shingles that also
    occur in other sets, rarest first. Unique shingles sort before them but cannot match anything, so they only
    shorten ``prefix``. Near duplicates that differ in unique shingles therefore fall into the same group.
    """
    with lean_scope(docs.sparkSession) as keep:
        candidates = (
            doc_stats.filter("may_link")
            .select("doc_id", "digest", "n_shingles")
            .toDF("id", "digest", "size")
        )
        texts = bloom_semi_join(
            docs.select("doc_id", "text").toDF("id", "text"), candidates.select("id")
        ).join(candidates, "id")
        # A duplicated id may have several texts, so match on the digest of its representative set.
        shingled = texts.withColumn("set", _shingles(width))
        sets = materialize(
            shingled.select(
                "id", expr("IF(set.digest = digest, set.hashes, NULL)").alias("hashes")
            )
        )

        doc_shingles = sets.select("id", explode("hashes").alias("shingle"))
        doc_frequencies = (
            doc_shingles.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        rarest_first = array_distinct(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"]
        )
        records = (
            skew_join(doc_shingles, doc_frequencies, ["shingle"], row_id="id")
            .groupBy("id")
            .agg(rarest_first.alias("shared"))
        )
        min_overlap = ceil(col("size") * similarity.numerator / similarity.denominator)
        slack = (F.size("shared") - min_overlap).cast("int")
        records = records.join(candidates.drop("digest"), "id").filter(slack >= 0)
        records = records.withColumns(
            {"n_shared": F.size("shared"), "prefix": F.slice("shared", 1, slack + 1)}
        )
        return keep(records.withColumn("group", xxhash64("size", "prefix")))


def _build_prefix_postings(groups: DataFrame, *columns: str) -> DataFrame:
    """Return one row per group and prefix ``shingle``. ``rest`` counts the set's shingles from that position on."""
    exploded = groups.select(
        *columns, "size", "n_shared", posexplode("prefix").alias("place", "shingle")
    )
    return exploded.select(
        "shingle", *columns, "size", (col("n_shared") - col("place")).alias("rest")
    )


def _group_records(records: DataFrame, *keys: str) -> DataFrame:
    groups = records.groupBy("group", "size", "prefix", "n_shared", *keys)
    return groups.agg(F.min("id").alias("leader"), count("*").alias("members"))


def _passes_length_and_position_filters(similarity: Fraction) -> Column:
    """Check that both sets have enough shingles, from their first common one onward, to reach the required overlap."""
    return _has_required_overlap(least("rest", "other_rest"), similarity)


def _add_other_prefix(df: DataFrame, *kept: str) -> DataFrame:
    return df.toDF(*(name if name in kept else f"other_{name}" for name in df.columns))


def _leader_pairs(records: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each member with its group's leader, and each leader with the hub of each of its prefix shingles."""
    groups = materialize(_group_records(records))
    postings = _build_prefix_postings(groups, "leader")
    hub_sort_key = struct(
        (col("rest") / col("size")).alias("reach"), "leader", "size", "rest"
    )
    hubs = (
        postings.groupBy("shingle")
        .agg(F.max(hub_sort_key).alias("hub"))
        .select("shingle", "hub.*")
        .drop("reach")
    )
    hub_pairs = skew_join(
        postings, _add_other_prefix(hubs, "shingle"), ["shingle"], row_id="leader"
    ).filter(_passes_length_and_position_filters(similarity))
    members = skew_join(
        records.select("id", "group"),
        groups.select("group", "leader"),
        ["group"],
        row_id="id",
    )
    return members.select("id", "leader").union(
        hub_pairs.select("leader", "other_leader")
    )


def _find_unresolved_candidates(
    records: DataFrame, roots: DataFrame, similarity: Fraction
) -> _UnresolvedCandidates:
    """Find unresolved postings, each with its shingle's number of ``groups`` and largest (``major``) component.

    A posting ``is_early`` if enough shingles remain to match a set of equal size. Every similar pair joins on at least one.
    """
    records_with_root = records.join(roots.toDF("id", "root"), "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    postings = _build_prefix_postings(
        materialize(_group_records(records_with_root, "root")),
        "group",
        "root",
        "leader",
        "members",
    )
    postings = postings.withColumn(
        "is_early", _meets_ratio(col("rest"), 2 * col("size") - col("rest"), similarity)
    )
    by_root = postings.groupBy("shingle", "root").agg(
        count("*").alias("groups"),
        F.sum("members").alias("members"),
        F.max("is_early").alias("is_early"),
    )
    largest_component = F.max(struct("members", "root"))
    total_members = F.sum("members").cast("double")
    observation = Observation()
    buckets = by_root.groupBy("shingle").agg(
        largest_component["root"].alias("major"),
        F.sum("groups").alias("groups"),
        when(
            F.max("is_early"),
            (total_members - largest_component["members"]) * total_members,
        ).alias("pairs"),
    )
    observed = buckets.observe(
        observation, try_divide(F.sum("pairs"), F.sum("groups")).alias("ratio")
    )
    unresolved_shingles = materialize(observed.filter("pairs > 0").drop("pairs"))
    return _UnresolvedCandidates(
        records_with_root,
        skew_join(postings, unresolved_shingles, ["shingle"], row_id="leader"),
        observation.get["ratio"] or 0,
    )


def _meetings(
    contest: _UnresolvedCandidates, similarity: Fraction, partners: int | None = None
) -> DataFrame:
    """Return cross-component group pairs that pass the filters, sampling about ``partners`` per posting if given.

    For each shingle, only groups outside its largest component probe for matches.
    """
    bucket = (
        pmod(xxhash64("leader", "shingle"), ceil(col("groups") / partners))
        if partners
        else lit(0)
    )
    postings = materialize(contest.postings.withColumn("lot", bucket))
    probes = _add_other_prefix(
        postings.filter(col("root") != col("major")), "shingle", "lot"
    )
    is_early_keys = when(col("other_is_early"), lit([True, False])).otherwise(
        lit([True])
    )
    probes = probes.withColumn("is_early", explode(is_early_keys))
    is_new_pair = (col("root") == col("major")) | (col("root") < col("other_root"))
    group_pairs = skew_join(
        postings, probes, ["shingle", "lot", "is_early"], row_id="leader"
    )
    return group_pairs.filter(
        is_new_pair & _passes_length_and_position_filters(similarity)
    )


def _expand_group_pairs(
    group_pairs: DataFrame, records: DataFrame, keys: list[str]
) -> DataFrame:
    """Expand group pairs into pairs of member ids. ``keys`` are the columns that identify a group."""
    other_keys = [f"other_{key}" for key in keys]
    members = materialize(records.select("id", *keys))
    left_expanded = skew_join(
        members, group_pairs.select(*keys, *other_keys).distinct(), keys, row_id="id"
    ).drop(*keys)
    return skew_join(
        _add_other_prefix(members), left_expanded, other_keys, row_id="other_id"
    ).select("id", "other_id")


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Normalize pairs to ``id`` < ``other_id``, drop duplicates and self-pairs, and join ``sets`` to both sides."""
    ordered_pairs = pairs.select(
        least(*pairs.columns).alias("id"), greatest(*pairs.columns).alias("other_id")
    )
    pairs = materialize(ordered_pairs.filter("id < other_id").distinct())
    left = skew_join(
        pairs, bloom_semi_join(sets, pairs.select("id")), ["id"], row_id="other_id"
    )
    return skew_join(
        left,
        bloom_semi_join(_add_other_prefix(sets), pairs.select("other_id")),
        ["other_id"],
        row_id="id",
        like=pairs,
    )


def _with_close_bitmaps(
    pairs: DataFrame, records: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the id pairs that pass the bitmap filter (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).

    Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on the number of differing
    shingles. Bitmap lengths are powers of two, and the longer bitmap is XOR-folded to the length of the shorter.
    """

    @arrow_udf("array<long>")
    def build_bitmaps(sets: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(sets).to_numpy()
        shingles = sets.flatten().to_numpy()
        lengths = 1 << np.frexp(sizes // 64)[1].astype(np.int64)
        word_indices = np.repeat(lengths_to_offsets(lengths)[:-1], sizes) + (
            shingles >> 6
        ) % np.repeat(lengths, sizes)
        words = np.zeros(lengths.sum(), np.int64)
        np.bitwise_xor.at(words, word_indices, 1 << (shingles & 63))
        return list_array(words, lengths)

    min_length = least(F.size("bitmap"), F.size("other_bitmap"))

    def xor_fold(column: str, word_index: Column) -> Column:
        indices = sequence(word_index, F.size(column) - 1, min_length)
        return aggregate(
            indices, lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(get(column, i))
        )

    def add_differing_bits(total: Column, word_index: Column) -> Column:
        return total + bit_count(
            xor_fold("bitmap", word_index).bitwiseXOR(
                xor_fold("other_bitmap", word_index)
            )
        )

    bitmaps = materialize(
        records.select(
            "id", "size", "n_shared", build_bitmaps("shared").alias("bitmap")
        )
    )
    hamming_distance = aggregate(
        sequence(lit(0), min_length - 1), lit(0), add_differing_bits
    )
    max_overlap = floor(
        (col("n_shared") + col("other_n_shared") - hamming_distance) / 2
    )
    return (
        _join_pair_sets(pairs, bitmaps)
        .filter(_has_required_overlap(max_overlap, similarity))
        .select("id", "other_id")
    )


def _verified(pairs: DataFrame, records: DataFrame, similarity: Fraction) -> DataFrame:
    """Verify unordered id pairs on their full sets, returning ``id``, ``other_id`` and ``similarity`` for matches."""
    pair_sets = _join_pair_sets(pairs, records.select("id", "size", "shared"))
    overlap = F.size(array_intersect("shared", "other_shared"))
    jaccard = overlap / (col("size") + col("other_size") - overlap)
    return pair_sets.filter(_has_required_overlap(overlap, similarity)).select(
        "id", "other_id", jaccard.alias("similarity")
    )
