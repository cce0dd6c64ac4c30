"""Text expressions for blog posts: HTML to plain text, tokens and words.

All are native Spark regular-expression and array expressions (Java regex syntax), so they run
inside whole-stage code generation without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named character references decoded into text, in the order they are replaced. ``&amp;``
# comes last of all so that an escaped reference such as ``&amp;lt;`` stays ``&lt;``.
NAMED_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&middot;", "·"),
    ("&copy;", "©"),
    ("&eacute;", "é"),
]

# A word character: a letter, a digit or '_' in any script.
WORD_CHAR = r"[\p{L}\p{N}_]"
TOKEN_PATTERN = WORD_CHAR + r"+|[^\s\p{L}\p{N}_]"
WORD_PATTERN = WORD_CHAR + r"[\p{L}\p{N}_']*"


def code_point_char(code: Column) -> Column:
    """The Unicode character with the given code point (any plane), NULL where there is none."""
    number = code.try_cast("long")
    exists = number.between(0, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    return F.when(exists, F.decode(F.unhex(F.lpad(F.hex(F.when(exists, number)), 8, "0")), "UTF-32"))


def decode_numeric_refs(text: Column) -> Column:
    """Replace decimal character references ``&#N;`` by their characters; numbers that are no
    character stay as written."""
    parts = F.split(text, r"&#[0-9]+;", -1)
    codes = F.regexp_extract_all(text, F.lit(r"&#([0-9]+);"), 1)
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.concat(
            F.element_at(parts, i),
            F.coalesce(
                code_point_char(F.try_element_at(codes, i)),
                F.concat(F.lit("&#"), F.try_element_at(codes, i), F.lit(";")),
                F.lit(""),
            ),
        ),
    )
    return F.when(text.contains("&#"), F.array_join(pieces, "")).otherwise(text)


def html_to_text(html: Column) -> Column:
    """Plain text of an HTML body.

    Scripts, styles and comments go with their content (tag names in any case), every other tag
    becomes a space, the common entities and decimal references are decoded with ``&amp;``
    last, and runs of white space (line breaks and tabs included) collapse to one space.
    """
    text = F.regexp_replace(html, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    text = F.regexp_replace(text, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    text = F.regexp_replace(text, r"(?s)<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?s)<[^>]*>", " ")
    for ref, char in NAMED_ENTITIES:
        text = F.replace(text, F.lit(ref), F.lit(char))
    text = decode_numeric_refs(text)
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def tokens(text: Column) -> Column:
    """Tokens of a text: each run of word characters, and each other non-space character."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(tokens(text)).cast("int")


def words(text: Column) -> Column:
    """Words in text order: a word character followed by word characters or apostrophes; a
    trailing ``'s`` (any case) is removed and words of digits only are dropped."""
    raw = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    stripped = F.transform(raw, lambda w: F.regexp_replace(w, r"'[sS]$", ""))
    return F.filter(stripped, lambda w: ~w.rlike(r"^\p{N}+$") & (F.length(w) > 0))


def post_number(title: Column) -> Column:
    """The first three characters of the title (fewer if shorter)."""
    return F.substring(title, 1, 3)


def post_number_value(num: Column) -> Column:
    """A post number read as a whole decimal number after trimming spaces, else NULL."""
    t = F.trim(num)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def published_utc(text: Column) -> Column:
    """An RFC 3339 time with offset as a UTC instant (NULL if unreadable)."""
    return text.try_cast("timestamp")
