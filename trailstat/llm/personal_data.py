"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict rules find what is written correctly; these spans always count. Looser generators then propose
more spans: addresses with ``(at)`` or ``[.]``, numbers that fail their checksum or stand beside other
digits, phone numbers without a country code. They may overlap. Boosted trees judge them by format
and context. No labels are needed: candidates that pass the strict check of their kind are the known examples,
and the features leave out what the check looks at, so the trees learn how often a candidate written
like this, in such a place, passes. Divided by the same figure for known examples (on texts kept out of the
fit), this is the chance that a candidate is real; from ``LIKELY`` on its span is added, unless it
overlaps a strict one. Added spans of different kinds may overlap.

Numbers that pass a checksum by chance, such as order numbers, pass it rarely, so they are not added
where real ones are common; a corpus that writes both alike has both marked.

Every candidate is learnt from, three quarters of the texts for the trees and one for the limits, and every
candidate is judged. Spans are counted in code points, the end exclusive. A null or empty text has no spans. Every row is worked on by
itself, so repeated rows give equal results; an empty table gives an empty result. Only the identifier and text
columns are read, so other columns may have any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailstat.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
LIKELY = 0.5
CONTEXT = 24  # characters kept on either side of a candidate

# Possessive repeats and the conditions before the first character keep the search linear in long texts.
STRICT = [
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
AT, DOT = r"(?:@|\x20?[\[({](?i:at)[\])}]\x20?)", r"(?:\.|\x20?[\[({](?:\.|(?i:dot))[\])}]\x20?)"
LOOSE = [
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    rf"(?<![0-9.])[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}(?![0-9])",
    r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20./-][0-9]{4}){3}|[0-9]{4}[\x20./-][0-9]{6}[\x20./-][0-9]{5})(?![0-9A-Za-z])",
    r"(?<![0-9+(])[+(]{0,2}[0-9][\x20()./0-9-]{6,22}[0-9](?![0-9])",
]
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

FEATURES = [
    "kind", "last_group", "group_before", "separators", "joined_before", "joined_after", "sign_before", "sign_after",
    "digits_around", "cue", "other_cue",
]


def _passes(kind: Column, match: Column) -> Column:
    """Whether a match passes the strict check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(kind == 0, match.contains("@") & ~match.rlike(r"[\[({]"))
        .when(kind == 1, match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == 2, count.between(16, 19) & F.call_function("luhn_check", digits))
        .otherwise(match.startswith("+") & count.between(8, 15))
    )


def _matches(docs: DataFrame) -> DataFrame:
    """Stored rows (row, id, found): every match of every pattern with the text around it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    has = {"email": text.rlike(r"@|(?i:at[\])}])")}
    patterns = [(f"{form}_{kind}", pattern, has.get(kind, text.rlike("[0-9]")))
                for form, group in (("strict", STRICT), ("loose", LOOSE)) for kind, pattern in zip(KINDS, group)]
    cut = docs.select(
        F.monotonically_increasing_id().alias("row"), "id",
        *(F.when(test, F.split(text, pattern, -1)).alias(f"{name}_gaps") for name, pattern, test in patterns),
        *(F.when(test, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(name) for name, pattern, test in patterns),
    )

    def rows(number: int, name: str) -> Column:
        gaps = F.col(f"{name}_gaps")
        return F.transform(name, lambda match, i: F.struct(
            F.lit(number).alias("pattern"), i.alias("nth"), F.length(gaps[i]).cast("long").alias("gap"), match.alias("match"),
            F.substring(gaps[i], -CONTEXT, CONTEXT).alias("before"), F.substring(gaps[i + 1], 1, CONTEXT).alias("after"),
        ))

    found = F.flatten(F.array_compact(F.array(*(rows(k, name) for k, (name, _, _) in enumerate(patterns)))))
    return stored(cut.select("row", "id", found.alias("found")), "personal_data_matches")


def _spans(matches: DataFrame) -> DataFrame:
    """Stored spans (row, kind, start, end, strict, passes, ...) that no stricter span makes needless."""
    rows = matches.select("row", F.explode("found").alias("m")).select("row", "m.*").repartition("row")
    length = F.length("match").cast("long")
    so_far = Window.partitionBy("row", "pattern").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        rows.withColumn("end", F.sum(F.col("gap") + length).over(so_far))
        .withColumn("start", F.col("end") - length)
        .withColumn("kind", F.col("pattern") % len(KINDS))
        .withColumn("strict", F.col("pattern") < len(KINDS))
        .withColumn("passes", _passes(F.col("kind"), F.col("match")))
    )
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    proposed = ~F.col("strict") & ((F.col("kind") != 3) | digits.between(8, 15))
    spans = spans.filter(F.when(F.col("strict"), F.col("passes")).otherwise(proposed))
    # Two running values, each over all rows up to the current one, so a long text costs no more per span.
    earlier, later = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))
    overlaps = (F.max(F.when(F.col("strict"), F.col("end"))).over(earlier) > F.col("start")) | (
        F.min(F.when(F.col("strict"), F.col("start"))).over(later) < F.col("end")
    )
    spans = spans.withColumn("taken", ~F.col("strict") & F.coalesce(overlaps, F.lit(False)))
    # A loose span over a strict one adds nothing, but shows how real ones are written.
    return stored(spans.filter(~F.col("taken") | F.col("passes")).drop("gap", "nth", "pattern"), "personal_data_spans")


def _with_features(spans: DataFrame) -> DataFrame:
    plain = F.regexp_replace(F.regexp_replace(F.substring("match", -80, 80), AT, "@"), DOT, ".")
    around = F.concat("before", "after")
    word = F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1))
    # Two hashes of the word before: words that share one bucket rarely share both.
    return spans.withColumn("plain", plain).withColumns({
        "last_group": F.length(F.regexp_extract("plain", "([A-Za-z0-9]+)$", 1)),
        "group_before": F.length(F.regexp_extract("plain", "([A-Za-z0-9]+)[^A-Za-z0-9]+[A-Za-z0-9]+$", 1)),
        "separators": F.length(F.regexp_replace(F.substring("plain", -12, 12), "[A-Za-z0-9]", "")),
        "joined_before": F.col("before").rlike(r"[\p{L}0-9]$").cast("int"),
        "joined_after": F.col("after").rlike(r"^[\p{L}0-9]").cast("int"),
        "sign_before": F.col("before").rlike(r"[=#/$€£_-]\s?$").cast("int"),
        "sign_after": F.col("after").rlike(r"^\s?[=%/$€£_-]").cast("int"),
        "digits_around": F.length(F.regexp_replace(around, "[^0-9]", "")),
        "cue": F.pmod(F.xxhash64(word), F.lit(64)),
        "other_cue": F.pmod(F.hash(word), F.lit(64)),
    })


def _judged(spans: DataFrame) -> DataFrame:
    """The loose spans that are likely real, judged by trees fitted on the spans themselves."""
    loose = spans.filter(~F.col("strict"))
    open_kinds = [r["kind"] for r in loose.filter(~F.col("taken")).select("kind").distinct().collect()]  # one row per kind
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(_with_features(loose).withColumn("label", F.col("passes").cast("double")))
    examples = rows.filter(F.col("kind").isin(open_kinds)).select("row", "kind", "features", "label")
    examples = stored(examples, "personal_data_examples")
    kept_out = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    if examples.filter(~kept_out).isEmpty():
        return spans.limit(0)
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, minInstancesPerNode=10, maxBins=64, seed=1)
    model = trees.fit(examples.filter(~kept_out))
    chance = vector_to_array("probability")[1]
    known = model.transform(examples.filter(kept_out & (F.col("label") == 1)))
    known = {r["kind"]: r["known"] for r in known.groupBy("kind").agg(F.avg(chance).alias("known")).collect()}
    limit = reduce(
        lambda case, kind: case.when(F.col("kind") == kind, LIKELY * known[kind]), known, F.when(F.lit(False), 0.0)
    )
    return model.transform(rows.filter(~F.col("taken"))).filter(chance >= limit)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and its spans (kind, start, end, strict) by kind and start."""
    matches = _matches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    spans = _spans(matches)
    columns = ["row", "kind", "start", "end", "strict"]
    found = spans.filter("strict").select(columns)
    if not spans.filter("not strict and not taken").isEmpty():
        found = found.unionByName(_judged(spans).select(columns))
    names = F.array(*map(F.lit, KINDS))
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "strict"))).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(names[s.kind].alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict")))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>")
    return matches.select("row", "id").join(listed, "row", "left").select("id", F.coalesce(named, none).alias("spans"))


def listed_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
