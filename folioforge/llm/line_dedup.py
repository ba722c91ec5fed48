"""Remove near-duplicate lines across a corpus using an exact set-similarity join.

Each line is treated as a set of words, and lines are ordered by ``doc_id``, then by line number.
The join follows PPJoin (Xiao et al. 2008): words are sorted rarest first, and candidate pairs must
pass the prefix, positional and length filters. A parity bitmap (Sandes et al. 2020) gives an upper
bound on the overlap of two lines. These filters have no false negatives, and the remaining
candidates are verified against the actual words.

It only matters whether a line has an earlier match, so clusters of near duplicates do not need an
all-pairs comparison:

1. Identical word sets are deduplicated by a 128-bit digest, keeping the first line.
2. A semi-join finds the few lines that pass the filters with another line. Only their text is read.
3. Each is verified against a pivot, the first line sharing a rare word, resolving most duplicates.
4. Clusters that do not match their first line are retried with more and more of their early lines.
5. The remaining lines are verified against all their candidates.

Some lines, such as rows of numbers, have no rare word. Short ones are joined on word pairs instead
(Wang, Li and Feng 2012), and join keys that are still skewed are salted across tasks.

Everything runs as native Spark expressions. Throughout this module, ``least`` is the minimum
Jaccard similarity as an exact fraction.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.llm.expressions import let
from folioforge.llm.text import WORD_PATTERN, split_on_whitespace, words
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import explode_salts, lane, lookup, spread
from folioforge.sources.scratch import (
    materialize,
    release,
    eager_shuffle_cleanup,
    replace_materialized,
)

# Number of hash bits used to bucket word counts. The join is exact for any fixed word order, so a
# collision between a rare word and a common one only affects performance.
RARITY_BITS = 18

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
# A bitmap filters poorly once a line has twice as many words as it has bits. Lines over _MEDIUM
# words therefore get another 64 bits, and candidates over _LONG words get _WIDE_PARTS * 64 bits.
_MEDIUM, _LONG, _WIDE_PARTS = 64, 160, 8
# The filters use doubles, which represent these integers exactly and need no overflow checks.
_SIZE_SUM_SQL = "double(a.size) + b.size"
# Factor by which the number of pivots per cluster grows with each pass.
_PIVOT_GROWTH = 16
# Words at or above this frequency level (about 8,000 occurrences) use word-pair join keys in lines
# of up to _SHORT words.
COMMON_LEVEL, _SHORT = 26, 16
# Keys with more than LANE_ENTRIES entries are salted into groups of that size. Skewed keys are
# detected by sampling one in _COUNTED lines.
LANE_ENTRIES, _COUNTED = 4096, 32


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, original ``n_lines`` and ``n_removed`` per row.

    A line is removed if its Jaccard similarity to any earlier line, removed or not, is at least
    ``threshold``. Lines without words are kept, and a null text stays null with zero lines.
    Duplicate rows count as one document and lose the same lines. Rows with a null id cannot be
    ordered and are left unchanged. Different texts with the same id share line numbers: a line
    number is kept if at least one of them has a new line there and none has a near duplicate. Empty
    input gives empty output, and other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    kept = _find_kept_lines(rows, threshold)
    lines = rows.join(kept, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    remaining = _select_kept_lines(
        F.col("doc_id"), F.col("line_numbers"), F.col("lines")
    )
    return lines.select(
        "doc_id", remaining.alias("remaining"), F.array_size("lines").alias("n_lines")
    ).selectExpr(
        "doc_id",
        "array_join(remaining, '\\n') AS text",
        "coalesce(n_lines, 0L) AS n_lines",
        "coalesce(n_lines - array_size(remaining), 0L) AS n_removed",
    )


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all other columns."""
    kept = _find_kept_lines(docs.select("doc_id", "text"), threshold)
    select_lines = partial(_select_kept_lines, docs["doc_id"], kept["line_numbers"])
    remaining = let(F.split(docs["text"], "\n"), select_lines)
    return (
        docs.join(kept, docs["doc_id"] == kept["doc_id"], "left")
        .withColumn("text", F.array_join(remaining, "\n"))
        .drop(kept["doc_id"], kept["line_numbers"])
    )


def _select_kept_lines(doc_id: Column, kept: Column, lines: Column) -> Column:
    exempt = F.transform(
        lines, lambda line, i: F.when(doc_id.isNull() | ~line.rlike(WORD_PATTERN), i)
    )
    line_numbers = F.sort_array(F.array_union(F.coalesce(kept, F.array()), exempt))
    selected = F.array_compact(
        F.transform(line_numbers, lambda line_no: F.get(lines, line_no))
    )
    all_kept = (F.array_size(kept) == F.size(lines)) & (
        F.array_max(kept) < F.size(lines)
    )
    return F.when(all_kept, lines).otherwise(selected)


def _find_kept_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return, per document, the ``line_numbers`` of non-blank lines that match no earlier line."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(10_000)
    docs = docs.filter("doc_id IS NOT NULL")
    with eager_shuffle_cleanup(docs.sparkSession):
        levels = materialize(_build_frequency_masks(docs))
        distinct_lines = materialize(
            _deduplicate_token_sets(_tokenize_lines(docs, levels), least)
        )
        candidates = materialize(_find_candidate_entries(distinct_lines, least))
        lines = materialize(_build_candidate_lines(docs, candidates))
        entries = lines.selectExpr("*", "inline(entries)").drop("line", "entries")
        pivot_matches = _match_against_pivots(entries, lines, least)
        unmatched = entries.join(pivot_matches, _LINE_KEY, "left_anti")
        duplicates = pivot_matches.union(
            _verified(
                _find_all_candidate_pairs(unmatched, entries, least), lines, least
            )
        )
        kept = materialize(
            distinct_lines.select(*_LINE_KEY)
            .join(duplicates, _LINE_KEY, "left_anti")
            .groupBy("doc_id")
            .agg(F.collect_set("line_no").alias("line_numbers"))
        )
    release(levels, distinct_lines, candidates, lines, pivot_matches)
    return kept


def _word_bucket(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - RARITY_BITS)


def _build_frequency_masks(docs: DataFrame) -> DataFrame:
    """Build a single array with one mask per word bucket, encoding its frequency level (0 to 127).

    XORing a word's hash with its mask replaces the most significant byte with the level.
    """
    all_words = docs.select(
        F.explode(split_on_whitespace("text")).alias("word")
    ).filter("word <> ''")
    counts = all_words.groupBy(_word_bucket(F.xxhash64("word")).alias("bucket")).count()
    all_buckets = docs.sparkSession.range(1 << RARITY_BITS).toDF("bucket")
    mask = f"shiftleft(entry % 128 ^ shiftright(entry div 128, {RARITY_BITS - 8}), 56)"
    return (
        all_buckets.join(counts, "bucket", "left")
        .selectExpr("128 * bucket + int(2 * log2(coalesce(count, 1))) AS entry")
        .selectExpr(
            f"transform(sort_array(collect_list(entry)), entry -> {mask}) AS levels"
        )
    )


def _tokenize_lines(docs: DataFrame, levels: DataFrame) -> DataFrame:
    """Return each line's ``size`` and ``tokens`` (word hashes prefixed by level, rarest first).

    A lambda cannot reference a subquery, so the levels are added as a column that the next
    projection uses exactly once. The optimizer then inlines it into the lambda, so the array is
    never copied into each row.
    """

    def to_token(word_hash: Column) -> Column:
        # Never null; the coalesce marks it non-nullable so Spark can sort the tokens as primitives.
        return F.coalesce(
            F.col("levels")[_word_bucket(word_hash)].bitwiseXOR(word_hash), F.lit(0)
        )

    hashes = F.transform(split_on_whitespace("line"), lambda word: F.xxhash64(word))
    tokens = F.sort_array(F.transform("hashes", to_token))
    return (
        docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .select(
            *_LINE_KEY,
            F.array_except(hashes, F.array(F.xxhash64(F.lit("")))).alias("hashes"),
        )
        .withColumns({"size": F.size("hashes"), "levels": levels.scalar()})
        .select(*_LINE_KEY, "size", tokens.alias("tokens"))
    )


def _deduplicate_token_sets(lines: DataFrame, least: Fraction) -> DataFrame:
    """Return the first line of each distinct token set, with its ``size``, bitmaps and prefix keys.

    An odd key marks a word to be used in word-pair keys, for which short lines include one extra
    prefix word.
    """
    prefix_length = f"{_max_unshared_sql(least)} + if(size <= {_SHORT}, 2, 1)"
    is_paired = f"size <= {_SHORT} AND token >= {COMMON_LEVEL << 56}L"
    key = f"hash(token) & -2 | if({is_paired}, 1, 0)"
    sketches = lines.selectExpr(
        *_LINE_KEY,
        "size",
        f"{_parity_bitmap_sql('tokens')} AS bits",
        f"if(size > {_MEDIUM}, {_parity_bitmap_sql('tokens', 'token & 1L')}, 0L) AS upper_bits",
        f"transform(slice(tokens, 1, {prefix_length}), token -> {key}) AS prefix",
        "struct(xxhash64(0, tokens), xxhash64(1, tokens)) AS digest",
    )
    first_line = F.min(F.struct(*sketches.columns[:-1])).alias("first")
    distinct_sets = sketches.groupBy("digest.col1", "digest.col2").agg(first_line)
    return distinct_sets.select("first.*").filter("size > 0")


def _max_unshared_sql(least: Fraction) -> str:
    """Return SQL for the maximum number of a line's words that a similar line can lack."""
    return f"int(size * {least.denominator - least.numerator}L div {least.denominator})"


def _build_prefix_entries(distinct_lines: DataFrame, least: Fraction) -> DataFrame:
    """Return one row per line and join ``key``, with the position (``place``) of its first word.

    The rarest word shared by two similar lines is in both prefixes, and the second rarest is at
    most one position beyond them, so a common word is paired with each following word. It also gets
    a single-word key if the line could match one too long for pair keys, or on that word alone.
    """
    needs_single_key = f"size * {least.denominator} >= {(_SHORT + 1) * least.numerator}"
    needs_single_key += f" OR size * {least.numerator} <= {least.denominator}"
    last_partner = "if(word & 1 = 1, size(prefix) - 1, place)"
    first_partner = f"if(word & 1 = 1 AND NOT ({needs_single_key}), place + 1, place)"
    return (
        distinct_lines.selectExpr("*", "posexplode(prefix) AS (place, word)")
        .filter(f"place <= {_max_unshared_sql(least)}")
        .selectExpr(
            "*", f"explode(sequence({first_partner}, {last_partner})) AS partner"
        )
        .selectExpr(
            "*", "if(partner = place, word & -2, hash(word, prefix[partner])) AS key"
        )
        .drop("prefix", "word", "partner")
        # Materialized columns are nullable, which would add a null check per column and pair.
        .fillna(0)
    )


def _find_candidate_entries(distinct_lines: DataFrame, least: Fraction) -> DataFrame:
    """Return the prefix entries that pass the candidate filters with at least one other line.

    Entries with a skewed key are first joined within their own salt (``lane``), which is enough for
    near duplicates. Only unmatched entries are then joined against every salt. Which keys are
    treated as skewed does not affect the result.
    """

    def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        keys_equal = " AND ".join(f"a.{key} = b.{key}" for key in keys)
        different_line = "(a.doc_id <> b.doc_id OR a.line_no <> b.line_no)"
        condition = F.expr(
            f"{keys_equal} AND {_candidate_filters_sql(least)} AND {different_line}"
        )
        return left.alias("a").join(
            right.alias("b").hint("merge"), condition, "left_semi"
        )

    entries = _build_prefix_entries(distinct_lines, least)
    line_key_sql = ", ".join(_LINE_KEY)
    sample = _build_prefix_entries(
        distinct_lines.filter(f"pmod(hash({line_key_sql}), {_COUNTED}) = 0"), least
    )
    key_counts = sample.groupBy("key").agg(F.expr(f"{_COUNTED} * count(*) AS n_all"))
    skewed_keys = materialize(key_counts.filter(f"n_all > {LANE_ENTRIES}"))
    if skewed_keys.isEmpty():
        return semi_join(entries, entries, "key")

    unskewed = lookup(entries, skewed_keys, ["key"], "left_anti")
    salted = lookup(entries, skewed_keys, ["key"]).withColumn(
        "lane", lane(line_key_sql, "n_all", LANE_ENTRIES)
    )
    salted = materialize(salted)
    partitioned = spread(salted, "key", "lane")
    salt_matches = materialize(semi_join(partitioned, partitioned, "key", "lane"))
    unmatched = salted.join(
        salt_matches, [*_LINE_KEY, "key", "place"], "left_anti"
    ).drop("lane")
    unmatched_counts = unmatched.groupBy("key").agg(F.count("*").alias("n_left"))
    left = lookup(unmatched, unmatched_counts, ["key"]).select(
        "*",
        lane(line_key_sql, "n_left", LANE_ENTRIES).alias("turn"),
        explode_salts("n_all", LANE_ENTRIES).alias("lane"),
    )
    right = lookup(salted, unmatched_counts, ["key"]).withColumn(
        "turn", explode_salts("n_left", LANE_ENTRIES)
    )
    tile_keys = ("key", "turn", "lane")
    tile_matches = semi_join(
        spread(left, *tile_keys), spread(right, *tile_keys), *tile_keys
    )
    matches = (
        semi_join(unskewed, unskewed, "key")
        .select(entries.columns)
        .union(salt_matches.select(entries.columns))
    )
    return matches.union(tile_matches.select(entries.columns).distinct())


def _build_candidate_lines(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate with its ``entries``, ``line`` text and, if long, a wide bitmap."""
    sketch_cols = ["line_no", "size", "bits", "upper_bits"]
    candidates_by_doc = (
        candidates.groupBy("doc_id", *sketch_cols)
        .agg(F.expr("collect_list(struct(place, key)) AS entries"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*sketch_cols, "entries")).alias("suspects"))
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "suspects", lambda x: F.struct(x, F.get(lines, x["line_no"]))
        )

    candidate_lines = docs.join(candidates_by_doc, "doc_id").select(
        "doc_id",
        F.inline(let(F.split("text", "\n"), attach_line_text)).alias("suspect", "line"),
    )
    hashes = F.array_distinct(F.transform(words("line"), lambda word: F.xxhash64(word)))
    candidate_lines = with_columns_evaluated_once(
        candidate_lines, {"hashes": F.when(F.col("suspect.size") > _LONG, hashes)}
    )
    selectors = (
        f"bigint(token & {_WIDE_PARTS - 1} = {part})" for part in range(_WIDE_PARTS)
    )
    wide_cols = (
        f"{_parity_bitmap_sql('hashes', selector)} AS wide_{part}"
        for part, selector in enumerate(selectors)
    )
    return candidate_lines.selectExpr("doc_id", "suspect.*", "line", *wide_cols)


def _match_against_pivots(
    entries: DataFrame, lines: DataFrame, least: Fraction
) -> DataFrame:
    """Return the lines that match an earlier pivot, in O(log(cluster size)) passes."""
    matched = materialize(_verified(_find_pivot_pairs(entries, least), lines, least))
    n_pivots = _PIVOT_GROWTH
    while True:
        unmatched = entries.join(matched, _LINE_KEY, "left_anti")
        cluster_sizes = unmatched.groupBy("key", "size").count()
        large_clusters = cluster_sizes.filter(F.col("count") > n_pivots * _PIVOT_GROWTH)
        if large_clusters.isEmpty():
            return matched
        members = lookup(unmatched, large_clusters, ["key", "size"], "left_semi")
        new_matches = _verified(
            _find_all_candidate_pairs(
                members, _select_pivots(members, n_pivots), least
            ),
            lines,
            least,
        )
        matched = replace_materialized(matched, matched.union(new_matches.distinct()))
        n_pivots *= _PIVOT_GROWTH


def _select_pivots(entries: DataFrame, n_pivots: int = 1) -> DataFrame:
    """Hash lines into ``n_pivots`` buckets per key and size, and return each one's first entry."""
    value_cols = [
        name for name in entries.columns if name not in (*_LINE_KEY, "key", "size")
    ]
    return (
        entries.groupBy("key", "size", F.pmod(F.xxhash64(*_LINE_KEY), F.lit(n_pivots)))
        .agg(F.min(F.struct(*_LINE_KEY, *value_cols)).alias("first"))
        .select("key", "size", "first.*")
    )


def _find_pivot_pairs(entries: DataFrame, least: Fraction) -> DataFrame:
    """Pair each line with at most one candidate pivot: the closest by bitmap Hamming distance."""
    return (
        _join_candidates(entries, _select_pivots(entries), least)
        .groupBy("a.doc_id", "a.line_no")
        .agg(
            F.expr(
                "min(struct(bit_count(a.bits ^ b.bits), b.doc_id, b.line_no)) AS likest"
            )
        )
        .select(*_LINE_KEY, "likest.doc_id", "likest.line_no")
        .toDF(*_LINE_KEY, *_EARLIER_LINE_KEY)
    )


def _find_all_candidate_pairs(
    later: DataFrame, earlier: DataFrame, least: Fraction
) -> DataFrame:
    pairs = _join_candidates(later, earlier, least)
    pairs = pairs.select("a.doc_id", "a.line_no", "b.doc_id", "b.line_no")
    return pairs.toDF(*_LINE_KEY, *_EARLIER_LINE_KEY).distinct()


def _join_candidates(
    later: DataFrame, earlier: DataFrame, least: Fraction
) -> DataFrame:
    is_earlier = (
        "(b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no)"
    )
    wide_distance = " + ".join(
        f"bit_count(a.wide_{part} ^ b.wide_{part})" for part in range(_WIDE_PARTS)
    )
    filters = f"{_candidate_filters_sql(least)} AND {_difference_check_sql(f'coalesce({wide_distance}, 0)', least)}"
    condition = F.expr(f"a.key = b.key AND {is_earlier} AND {filters}")
    return later.alias("a").join(earlier.alias("b"), condition)


def _verified(pairs: DataFrame, lines: DataFrame, least: Fraction) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    texts = lines.select(*_LINE_KEY, "size", "line")
    earlier_texts = texts.toDF(*_EARLIER_LINE_KEY, "earlier_size", "earlier_line")
    text_pairs = lookup(
        lookup(pairs, texts, _LINE_KEY), earlier_texts, _EARLIER_LINE_KEY
    )
    overlap = F.size(F.array_intersect(words("line"), words("earlier_line")))
    is_similar = _overlap_check_sql("shared", "size + earlier_size", least)
    return (
        with_columns_evaluated_once(text_pairs, {"shared": overlap})
        .filter(is_similar)
        .select(*_LINE_KEY)
    )


def _candidate_filters_sql(least: Fraction) -> str:
    """Return SQL for the bitmap, length and positional filters on joined entries ``a``, ``b``."""
    bits_xor = "a.bits ^ b.bits"
    upper_xor = "a.upper_bits ^ b.upper_bits"
    distance_128 = f"bit_count({upper_xor}) + bit_count({bits_xor} ^ {upper_xor})"
    return f"""{_difference_check_sql(f"bit_count({bits_xor})", least)}
        AND {_overlap_check_sql("least(a.size, b.size)", _SIZE_SUM_SQL, least)}
        AND {_overlap_check_sql("least(a.size - a.place, b.size - b.place)", _SIZE_SUM_SQL, least)}
        AND (least(a.size, b.size) <= {_MEDIUM} OR {_difference_check_sql(distance_128, least)})"""


def _overlap_check_sql(shared: str, size_sum: str, least: Fraction) -> str:
    """Return SQL testing the threshold for two sets, given their overlap and combined size."""
    min_ratio = least / (1 + least)
    return f"({shared}) * {min_ratio.denominator}D >= ({size_sum}) * {min_ratio.numerator}D"


def _difference_check_sql(difference_size: str, least: Fraction) -> str:
    """Return SQL testing whether ``a`` and ``b`` can match, given their symmetric difference."""
    max_ratio = (1 - least) / (1 + least)
    return f"({difference_size}) * {max_ratio.denominator}D <= ({_SIZE_SUM_SQL}) * {max_ratio.numerator}D"


def _parity_bitmap_sql(tokens: str, selector: str = "1L") -> str:
    """Return SQL for a 64-bit bitmap where each ``token`` flips a bit if ``selector`` is 1 (not 0).

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their word sets.
    """
    return f"aggregate({tokens}, 0L, (bits, token) -> bits ^ shiftleft({selector}, hash(token)))"
