"""Blog jobs: DataFrame tables against their SQL statements and worked examples."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, rows_of
from landed_tables import data_root, tables_dir
from trailstat.functions import text
from trailstat.operators import posts as pops
from trailstat.operators import terms
from trailstat.plans import posts as jobs

SQL_TABLES = [
    ("post_listing_items", jobs.POST_LISTING_ITEMS_SQL),
    ("attach_post_bodies", jobs.ATTACH_POST_BODIES_SQL),
    ("post_text", jobs.POST_TEXT_SQL),
    ("blog_stats_extract", jobs.BLOG_STATS_EXTRACT_SQL),
    ("post_lengths", jobs.POST_LENGTHS_SQL),
    ("posts_per_week", jobs.POSTS_PER_WEEK_SQL),
    ("post_iso_weeks", jobs.POST_ISO_WEEKS_SQL),
    ("post_number_range", jobs.POST_NUMBER_RANGE_SQL),
    ("stopword_set", jobs.STOPWORD_SET_SQL),
    ("remove_stopwords", jobs.REMOVE_STOPWORDS_SQL),
    ("term_frequencies", jobs.TERM_FREQUENCIES_SQL),
    ("merge_term_variants", jobs.MERGE_TERM_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_TABLES, ids=[n for n, _ in SQL_TABLES])
def test_table_matches_sql(spark, duck, name, sql):
    actual = rows_of(getattr(jobs, name)(spark, tables_dir()))
    assert_same_rows(actual, duck_rows(duck, sql))


@pytest.mark.parametrize("name,sql", [
    ("post_text", jobs.POST_TEXT_SQL),
    ("blog_stats_extract", jobs.BLOG_STATS_EXTRACT_SQL),
    ("post_lengths", jobs.POST_LENGTHS_SQL),
    ("merge_term_variants", jobs.MERGE_TERM_VARIANTS_SQL),
])
def test_odd_tables_match_sql(spark, duck_odd, name, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(rows_of(getattr(jobs, name)(spark, odd)), duck_rows(duck_odd, sql))


def test_html_example(spark):
    df = spark.createDataFrame([("<p>Hello, <b>Spark</b> &amp; co!</p>",)], "h string")
    row = df.select(text.html_to_text(F.col("h")).alias("t")).select(
        "t", text.word_count(F.col("t")).alias("wc")).first()
    assert (row["t"], row["wc"]) == ("Hello, Spark & co!", 6)


def test_html_rules(spark):
    html = (
        "<SCRIPT type='x'>if (a) { '</p>' }</script>A<style>p{}</style><!-- hidden -->B"
        "<br/>\n\tC &amp;amp; &#233;t&#233; &#128512; &nbsp;&lt;x&gt; &middot;&copy;&eacute;&quot;&#39;"
    )
    df = spark.createDataFrame([(html,), ("",)], "h string")
    got = [r[0] for r in df.select(text.html_to_text(F.col("h"))).collect()]
    assert got == ["AB C &amp; été \U0001F600 <x> ·©é\"'", ""]


def test_words_example(spark):
    df = spark.createDataFrame([("Spark spark Spark's jobs job class the 2020",)], "t string")
    got = df.select(text.words(F.col("t"))).first()[0]
    assert got == ["Spark", "spark", "Spark", "jobs", "job", "class", "the"]


def test_term_examples(spark):
    # Made-up one-post blog for the worked example.
    posts = spark.createDataFrame(
        [(1, "p1", "<p>Spark spark Spark's jobs job class the 2020</p>")], "blog_id long, post_id string, content string"
    )
    stop = spark.createDataFrame([("the",)], "word string")
    kept = terms.remove_stopwords(terms.post_words(posts), stop)
    assert [r["word"] for r in kept.orderBy("position").collect()] == ["Spark", "spark", "Spark", "jobs", "job", "class"]
    tf = {r["term"]: r["count"] for r in terms.term_frequencies(kept).collect()}
    assert tf == {"Spark": 2, "spark": 1, "jobs": 1, "job": 1, "class": 1}
    merged = {r["term"]: r["count"] for r in terms.merge_term_variants(terms.term_frequencies(kept)).collect()}
    assert merged == {"Spark": 3, "job": 2, "class": 1}


def test_weekly_example(spark):
    stats = spark.createDataFrame(
        [
            (1, "a", "001", dt.datetime(2020, 6, 1, 23, 30)),
            (1, "b", "002", dt.datetime(2020, 6, 2, 6, 30)),
            (1, "c", "003", dt.datetime(2020, 6, 8, 0, 0)),
            (1, "d", "004", dt.datetime(2020, 6, 23, 7, 0)),
            (1, "e", None, dt.datetime(2020, 7, 23, 7, 0)),
        ],
        "blog_id long, post_id string, num string, date timestamp",
    )
    got = [(str(r["week_end"]), r["posts"]) for r in pops.posts_per_week(stats).orderBy("week_end").collect()]
    assert got == [("2020-06-01", 1), ("2020-06-08", 2), ("2020-06-15", 0), ("2020-06-22", 0), ("2020-06-29", 1)]


def test_published_offsets(spark):
    df = spark.createDataFrame(
        [("2020-06-01T23:30:00-07:00",), ("2021-12-12T19:07:46Z",), ("2022-01-28T23:13:00.000Z",)], "p string"
    )
    got = [r[0] for r in df.select(text.published_utc(F.col("p"))).collect()]
    assert got == [dt.datetime(2020, 6, 2, 6, 30), dt.datetime(2021, 12, 12, 19, 7, 46), dt.datetime(2022, 1, 28, 23, 13)]


def test_post_lengths_order_and_big_groups(spark):
    stats = spark.createDataFrame(
        [(1, "9", "100", 5), (1, "8", "42 ", 3), (1, "7", None, 1), (1, "6", "100", 2), (2, "1", "001", 9)],
        "blog_id long, post_id string, num string, wc int",
    )
    got = [(r["blog_id"], r["position"], r["post_id"]) for r in pops.post_lengths(stats).orderBy("blog_id", "position").collect()]
    assert got == [(1, 1, "7"), (1, 2, "6"), (1, 3, "9"), (1, 4, "8"), (2, 1, "1")]


def test_blog_extract_and_report(spark, scratch, duck):
    inputs = jobs.BlogInputs.read(spark, tables_dir())
    root = f"{scratch}/blog"
    stats = jobs.run_blog_extract(spark, inputs, root)
    assert_same_rows(rows_of(stats), duck_rows(duck, jobs.BLOG_STATS_EXTRACT_SQL))
    corpus = spark.read.text(f"{root}/corpus")
    assert corpus.count() == stats.count()
    report = jobs.run_blog_report(spark, inputs, f"{scratch}/blog-report")
    top = report.filter("result = 'top_terms'").select("blog_id", "rank", "term", "count", "weight")
    assert_same_rows(rows_of(top), rows_of(jobs.top_terms(spark, tables_dir())))


# ---------------------------------------------------------------------------------------------
# Collocations against a direct, single-machine reading of the rules on small made-up posts
# ---------------------------------------------------------------------------------------------

def _brute_terms(posts, stop):
    """posts: {blog: [word lists]} after 's stripping and digit removal; stop: lowercased set."""
    import math
    from collections import Counter

    def merge(counter):
        groups = {}
        for w, c in counter.items():
            groups.setdefault(w.lower(), []).append((w, c))
        result = {}
        for lc, spellings in groups.items():
            target, trim = lc, False
            if lc.endswith("s") and not lc.endswith("ss") and lc[:-1] in groups:
                target, trim = lc[:-1], True
            for w, c in spellings:
                result.setdefault(target, Counter())[w[:-1] if trim else w] += c
        out = {}
        for g, sp in result.items():
            best = sorted(sp.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0][0]
            out[g] = (best, sum(sp.values()))
        return out

    def ll(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))

    final = {}
    for blog, texts in posts.items():
        kept = [w for t in texts for w in t if w.lower() not in stop]
        uni = merge(Counter(kept))
        word_group = {}
        for g, (term, _) in uni.items():
            pass
        for w in set(kept):
            lc = w.lower()
            word_group[lc] = lc[:-1] if (lc.endswith("s") and not lc.endswith("ss") and lc[:-1] in uni
                                        and lc not in uni) else lc
        # a lowercase word belongs to its own group unless that group was merged into a singular
        for lc in list(word_group):
            if lc not in uni:
                word_group[lc] = lc[:-1]
        pairs = Counter()
        for t in texts:
            for a, b in zip(t, t[1:]):
                if a.lower() not in stop and b.lower() not in stop:
                    pairs[a + " " + b] += 1
        n = len(kept)
        counts = {uni[g][0]: uni[g][1] for g in uni}
        for g, (term, c12) in merge(pairs).items():
            w1, w2 = (x.lower() for x in term.split(" "))
            g1, g2 = word_group.get(w1), word_group.get(w2)
            if g1 not in uni or g2 not in uni:
                continue
            c1, c2 = uni[g1][1], uni[g2][1]
            if n <= c1 or n <= c2:
                score = 0.0
            else:
                p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
                score = -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))
            if score > 30:
                counts[term] = c12
                counts[uni[g1][0]] -= c12
                counts[uni[g2][0]] -= c12
        for term, c in counts.items():
            if c > 0:
                final[(blog, term)] = c
    return final


def test_collocations_match_direct_reading(spark):
    # Made-up posts: a frequent phrase, plurals, case variants, stopwords and digits.
    phrase = "Grand Prix"
    bodies = []
    for i in range(40):
        bodies.append((1, f"p{i}", f"<p>The {phrase} racers raced the {phrase} again, racer {i} and Racers's bikes 2020</p>"))
    for i in range(15):
        bodies.append((2, f"q{i}", "<p>climb climbs Climb ride rides the hill hills of Hill</p>"))
    posts = spark.createDataFrame(bodies, "blog_id long, post_id string, content string")
    stop = spark.createDataFrame([("the",), ("of",), ("and",), ("again",)], "word string")
    got = {(r["blog_id"], r["term"]): r["count"] for r in terms.collocations(terms.post_words(posts), stop).collect()}
    by_blog = {}
    for r in terms.post_words(posts).collect():
        by_blog.setdefault(r["blog_id"], []).append(r["words"])
    expected = _brute_terms(by_blog, {"the", "of", "and", "again"})
    assert got == expected
    assert (1, phrase) in got


def test_top_terms_rank_and_weight(spark):
    counts = spark.createDataFrame(
        [(1, "b", 5), (1, "a", 5), (1, "c", 10), (2, "z", 1)], "blog_id long, term string, count long"
    )
    got = [(r["blog_id"], r["rank"], r["term"], r["weight"]) for r in terms.top_terms(counts, k=2).orderBy("blog_id", "rank").collect()]
    assert got == [(1, 1, "c", 1.0), (1, 2, "a", 0.5), (2, 1, "z", 1.0)]


def test_numeric_references(spark):
    rows = [("a&#233;b&#128578;c",), ("x&#1114112;y",), ("&#99999999999999999999;",), ("&#55296;",)]
    found = [r[0] for r in spark.createDataFrame(rows, "html string").select(text.html_to_text(F.col("html"))).collect()]
    assert found == ["aéb🙂c", "x&#1114112;y", "&#99999999999999999999;", "&#55296;"]


def test_keywords(spark):
    # Made-up posts of two blogs; one blog has a single post, one post is empty.
    posts = [(1, "a", "Hill hill tempo"), (1, "b", "Tempo"), (2, "c", "alone"), (3, "d", "sea"), (3, "e", "")]
    corpus = spark.createDataFrame(posts, "blog_id long, post_id string, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    found = terms.keywords(terms.post_words(corpus, F.col("text")), stop).orderBy("post_id").collect()
    assert [tuple(r) for r in found] == [(1, "a", 1, "hill", 2, 1.386294), (3, "d", 1, "sea", 1, 0.693147)]


def test_positions_of_one_large_blog(spark):
    stats = spark.range(20_000).select(
        F.lit(1).alias("blog_id"), F.format_string("%05d", F.col("id")).alias("post_id"), F.lit("007").alias("num"), F.lit(1).alias("wc")
    )
    found = pops.post_lengths(stats)
    assert found.filter("position <> cast(post_id AS int) + 1").count() == 0 and found.count() == 20_000
