"""Term jobs behind a blog's word cloud: stopwords, term counts, variants and collocations.

Words stay in one array per post until they are counted; every count is a grouped aggregation with
map-side combine, so a blog with a very large vocabulary or many posts never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailstat.functions.text import html_to_text, words

DEFAULT_LISTS = ("english_base", "blog_custom")


def stopword_set(lists: DataFrame, names: tuple[str, ...] = DEFAULT_LISTS) -> DataFrame:
    """Entries of the named stopword files: line breaks deleted, split on commas, kept exactly
    (not trimmed; an empty entry is the empty string), one row per distinct entry."""
    picked = lists.filter(F.col("list_name").isin(list(names)))
    flat = F.translate(F.col("content"), "\n\r", "")
    return picked.select(F.explode(F.split(flat, ",", -1)).alias("word")).distinct()


def _is_stopword(stopwords: DataFrame) -> Callable[[Column], Column]:
    # The stopword files are a fixed, small set: their entries become constants of the plan.
    entries = [r[0] for r in stopwords.select(F.lower("word")).distinct().collect()]
    return lambda word: F.lower(word).isin(entries)


def post_words(posts: DataFrame, text: Column | None = None) -> DataFrame:
    """The words of each post's text in order, before stopwords: ``(blog_id, post_id, words)``.

    ``text`` is the plain text if it is known; otherwise the HTML body is read.
    """
    text = html_to_text(F.col("content")) if text is None else text
    return posts.select("blog_id", "post_id", words(text).alias("words"))


def remove_stopwords(word_lists: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Words whose lowercase form is not a lowercased stopword, numbered 0.. per post."""
    is_stop = _is_stopword(stopwords)
    kept = F.filter("words", lambda w: ~is_stop(w))
    return word_lists.select("blog_id", "post_id", F.posexplode(kept).alias("position", "word"))


def term_frequencies(kept_words: DataFrame, by: tuple[str, ...] = ("blog_id",)) -> DataFrame:
    """Occurrences of each exact word per group."""
    return kept_words.groupBy(*by, F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("count"))


def _merged_groups(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per spelling: the lowercase group it belongs to after the plural rule, and the spelling
    it takes there. Columns ``by, term, count, _group, _spelling``."""
    lc = F.lower(F.col("term"))
    with_lc = counts.withColumn("_lc", lc)
    groups = with_lc.select(*by, F.col("_lc").alias("_single")).distinct()
    plural = F.col("_lc").endswith("s") & ~F.col("_lc").endswith("ss")
    candidate = F.when(plural, F.expr("substring(_lc, 1, length(_lc) - 1)"))
    probe = with_lc.withColumn("_cand", candidate)
    joined = probe.join(
        groups, [*(probe[b] == groups[b] for b in by), probe["_cand"] == groups["_single"]], "left"
    ).select(*(probe[b] for b in by), "term", "count", "_lc", "_single")
    merges = F.col("_single").isNotNull()
    return joined.select(
        *by,
        "term",
        "count",
        F.when(merges, F.col("_single")).otherwise(F.col("_lc")).alias("_group"),
        F.when(merges, F.expr("substring(term, 1, length(term) - 1)")).otherwise(F.col("term")).alias("_spelling"),
    )


def _pick_spelling(mapped: DataFrame, by: list[str]) -> DataFrame:
    per_spelling = mapped.groupBy(*by, "_group", "_spelling").agg(F.sum("count").alias("_c"))
    return per_spelling.groupBy(*by, "_group").agg(
        F.min_by("_spelling", F.struct((-F.col("_c")).alias("a"), F.col("_spelling").alias("b"))).alias("term"),
        F.sum("_c").alias("count"),
    )


def merge_term_variants(counts: DataFrame, by: tuple[str, ...] = ("blog_id",)) -> DataFrame:
    """Merge case variants, and simple plurals into an existing singular.

    Words with equal lowercase form form a group; a group whose form ends in ``s`` but not ``ss``
    joins the group of that form without the ``s`` when it exists, its spellings losing their
    final letter. Each group gives one term: its most frequent spelling (ties: the smaller in
    binary order) with the total count.
    """
    by = list(by)
    return _pick_spelling(_merged_groups(counts, by), by).select(*by, "term", "count")


def _log_l(k: Column, n: Column, x: Column) -> Column:
    floor = F.lit(1e-10)
    return k * F.log(F.greatest(x, floor)) + (n - k) * F.log(F.greatest(1 - x, floor))


def collocation_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio of a word pair; 0 when N <= c1 or N <= c2."""
    c12, c1, c2, n = (c.cast("double") for c in (c12, c1, c2, n))
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    score = -2.0 * (
        _log_l(c12, c1, p) + _log_l(c2 - c12, n - c1, p) - _log_l(c12, c1, p1) - _log_l(c2 - c12, n - c1, p2)
    )
    return F.when((n <= c1) | (n <= c2), F.lit(0.0)).otherwise(score)


def _same(df: DataFrame) -> DataFrame:
    return df


def _terms_and_pairs(word_lists: DataFrame, stopwords: DataFrame, by: list[str]) -> DataFrame:
    """Counts of single words (``pair`` false) and of adjacent words (``pair`` true), no stopwords.

    Both come from one pass over each post's array of words and are counted before the shuffle.
    """
    is_stop = _is_stopword(stopwords)

    def entries(found: Column, pair: bool) -> Column:
        return F.transform(found, lambda t: F.struct(F.lit(pair).alias("pair"), t.alias("term")))

    following = F.slice("words", F.lit(2), F.size("words"))
    pairs = F.zip_with("words", following, lambda a, b: F.when(
        b.isNotNull() & ~is_stop(a) & ~is_stop(b), F.concat_ws(" ", a, b)))
    found = F.concat(
        entries(F.filter("words", lambda w: ~is_stop(w)), False), entries(F.filter(pairs, lambda t: t.isNotNull()), True)
    )
    return word_lists.select(*by, F.explode(found).alias("t")).groupBy(*by, "t.pair", "t.term").agg(
        F.count(F.lit(1)).alias("count")
    )


def collocations(
    word_lists: DataFrame,
    stopwords: DataFrame,
    threshold: float = 30.0,
    by: tuple[str, ...] = ("blog_id",),
    materialize=_same,
) -> DataFrame:
    """Final term counts with significant adjacent word pairs promoted to terms.

    Pairs are adjacent words of one post (before stopword removal), neither a stopword; pair
    texts are grouped by the variant rules. A pair whose score exceeds ``threshold`` becomes a
    term with its count, which is taken off both of its words' terms; scores use the counts
    before subtraction. Terms left at 0 or below are dropped.

    Several tables of counts feed more than one branch of the plan; ``materialize`` (for
    example a reliable checkpoint) is applied to them so each is computed once.
    """
    by = list(by)
    counted = materialize(_terms_and_pairs(word_lists, stopwords, by))
    counts = counted.filter(~F.col("pair")).drop("pair")
    unigram = materialize(_merged_groups(counts, by))  # by, term, count, _group, _spelling
    terms = materialize(_pick_spelling(unigram, by))  # by, _group, term, count
    total = terms.groupBy(*by).agg(F.sum("count").alias("_n"))
    # Lowercase word -> the count of its term, to score a pair's two words.
    lookup = materialize(
        unigram.select(*by, F.lower("term").alias("_w"), "_group").distinct()
        .join(terms.select(*by, "_group", F.col("count").alias("_c")), [*by, "_group"])
    )

    pair_counts = counted.filter("pair").drop("pair")
    pair_groups = _pick_spelling(_merged_groups(pair_counts, by), by)
    split = pair_groups.select(
        *by, "term", F.col("count").alias("_c12"),
        F.lower(F.split("term", " ").getItem(0)).alias("_w1"),
        F.lower(F.split("term", " ").getItem(1)).alias("_w2"),
    )
    l1 = lookup.select(*by, F.col("_w").alias("_w1"), F.col("_group").alias("_g1"), F.col("_c").alias("_c1"))
    l2 = lookup.select(*by, F.col("_w").alias("_w2"), F.col("_group").alias("_g2"), F.col("_c").alias("_c2"))
    scored = split.join(l1, [*by, "_w1"]).join(l2, [*by, "_w2"]).join(total, by)
    promoted = materialize(scored.filter(
        collocation_score(F.col("_c12"), F.col("_c1"), F.col("_c2"), F.col("_n")) > threshold
    ))
    taken = promoted.select(*by, F.col("_g1").alias("_group"), (-F.col("_c12")).alias("_d")).unionByName(
        promoted.select(*by, F.col("_g2").alias("_group"), (-F.col("_c12")).alias("_d"))
    ).groupBy(*by, "_group").agg(F.sum("_d").alias("_d"))
    adjusted = terms.join(taken, [*by, "_group"], "left").select(
        *by, "term", (F.col("count") + F.coalesce(F.col("_d"), F.lit(0))).alias("count")
    )
    bigrams = promoted.select(*by, "term", F.col("_c12").alias("count"))
    return adjusted.unionByName(bigrams).filter(F.col("count") > 0)


def top_terms(counts: DataFrame, k: int = 50, by: tuple[str, ...] = ("blog_id",)) -> DataFrame:
    """The ``k`` most frequent terms per group (ties: smaller term first) with ``rank`` and
    ``weight`` = count / the group's largest count."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col("term").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    largest = F.max("count").over(Window.partitionBy(*by))
    return top.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        "term",
        F.col("count").cast("long").alias("count"),
        (F.col("count") / largest).cast("double").alias("weight"),
    )


def keywords(word_lists: DataFrame, stopwords: DataFrame, k: int = 5, materialize=_same) -> DataFrame:
    """The ``k`` words that set each post apart from its blog, by tf * ln(posts / posts with the word).

    Words are lowercased and stopwords left out; ties go to the smaller word. Words that every post
    of the blog holds score 0 and are no keywords.
    """
    word = F.lower("word").alias("word")
    tf = materialize(
        remove_stopwords(word_lists, stopwords).groupBy("blog_id", "post_id", word).agg(F.count(F.lit(1)).alias("tf"))
    )
    held = tf.groupBy("blog_id", "word").agg(F.count(F.lit(1)).alias("_df"))
    posts = word_lists.groupBy("blog_id").agg(F.count(F.lit(1)).alias("_posts"))
    score = F.round(F.col("tf") * F.log(F.col("_posts") / F.col("_df")), 6)
    scored = tf.join(held, ["blog_id", "word"]).join(posts, "blog_id").withColumn("score", score).filter("score > 0")
    rank = F.row_number().over(Window.partitionBy("post_id").orderBy(F.col("score").desc(), "word"))
    return scored.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select(
        "blog_id", "post_id", "rank", "word", "tf", "score"
    )
