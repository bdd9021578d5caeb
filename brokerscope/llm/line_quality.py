"""Line-first cleaning: drop failing lines, then reject documents that lost too much.

Everything is a column expression, so the whole operator is one narrow stage
without a shuffle, whatever the size of the table.

A *word* is a run of characters other than space and the controls U+0009 to
U+000D.  A line fails when it is

* navigation: two or more bars, bullets or arrows, at least one for four words;
* badly punctuated: more than one symbol of ``#*$%&|<>`` for three words, more
  than one doubled exclamation mark for three words, or no punctuation at all
  in 80 characters or more of a script that uses it;
* boilerplate: a consent, subscription or rights notice of at most 200 characters.

Blank lines always stay.  A document is rejected when its base statistics fail
(fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its
words inside repeated three-word windows) or when the failing lines hold more
than ``max_lost_percent`` of its characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
DIVIDERS = "[|•»›]"
# Punctuation of any script, or a letter of one that mostly does without: Thai, Lao, Khmer, Burmese or Tibetan.
PUNCTUATION = r"[\p{P}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
# Notices of consent, subscription, sharing and rights in English, German, French and Spanish.
BOILERPLATE = (
    r"(?iu)\b(?:all rights reserved|accept (?:all )?cookies|we use cookies|cookie policy|privacy policy"
    r"|terms of (?:use|service)|enable javascript|javascript is disabled|subscribe to our newsletter"
    r"|sign up for our newsletter|click here to|skip to (?:main )?content|share on (?:facebook|twitter)"
    r"|alle rechte vorbehalten|wir verwenden cookies|alle cookies akzeptieren|datenschutzerklärung|newsletter abonnieren"
    r"|tous droits réservés|nous utilisons des cookies|accepter (?:tous )?les cookies|politique de confidentialité|mentions légales"
    r"|todos los derechos reservados|utilizamos cookies|aceptar (?:todas )?las cookies|política de privacidad|aviso legal)\b"
)

# Places of three-word windows that occur at least twice.  Windows are compared
# by a 64-bit hash; sorting (hash, place) puts equal ones side by side.  Texts
# whose windows are all different skip the sort.
REPEATED_PLACES = """
    CASE WHEN size(array_distinct(windows)) = size(windows) THEN array() ELSE
        sort_array(flatten(transform(
            array(sort_array(transform(windows, (h, i) -> named_struct('h', h, 'place', i)))),
            s -> transform(
                filter(s, (w, i) -> (i > 0 AND s[i - 1].h = w.h) OR (i < size(s) - 1 AND s[i + 1].h = w.h)),
                w -> w.place))))
    END
"""
# Words covered by windows of three at the sorted ``places``, each counted once.
COVERED_WORDS = """
    coalesce(aggregate(transform(places, (p, i) -> CASE WHEN i = 0 THEN 3 ELSE least(3, p - places[i - 1]) END),
        0L, (n, covered) -> n + covered), 0L)
"""


def _words(text: F.Column) -> F.Column:
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def line_fails(line: F.Column) -> F.Column:
    """Whether the rules reject one line (never true of a blank line)."""
    words = F.size(_words(line))
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    shouts = F.regexp_count(line, F.lit("!!"))
    dividers = F.regexp_count(line, F.lit(DIVIDERS))
    return (
        (symbols >= 2) & (3 * symbols > words)
        | (shouts >= 2) & (3 * shouts > words)
        | (dividers >= 2) & (4 * dividers >= words)
        | (F.length(line) >= 80) & ~line.rlike(PUNCTUATION) & (words > 0)
        | (F.length(line) <= 200) & line.rlike(BOILERPLATE)
    )


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_percent: int = 30,
) -> DataFrame:
    """One row per document: ``document`` (all input columns as a struct) and its verdict.

    Adds ``clean_text`` (the lines that pass, in order), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``lost_chars``, ``base_failed`` and ``kept``.  A null text counts as an
    empty one: no words, base statistics failed, not kept.  Repeated rows are
    judged one by one, and input columns cannot clash with the added ones.
    """
    scored = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        F.coalesce(docs[text], F.lit("")).alias("body"),
    )
    scored = scored.withColumns({"words": _words(F.col("body")), "lines": F.split("body", "\n")})
    scored = scored.withColumns(
        {
            "windows": F.expr(
                "CASE WHEN size(words) < 4 THEN array() ELSE transform(sequence(0, size(words) - 3),"
                " i -> xxhash64(words[i], words[i + 1], words[i + 2])) END"
            ),
            "worded": F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "passing": F.filter("lines", lambda x: ~line_fails(x)),
        }
    )
    scored = scored.withColumn("places", F.expr(REPEATED_PLACES)).select(
        "document",
        F.array_join("passing", "\n").alias("clean_text"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.expr(COVERED_WORDS).alias("n_repeat_words"),
        F.length("body").cast("long").alias("chars"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost = F.col("chars") - F.length("clean_text")
    return scored.select(
        "document",
        "clean_text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        lost.alias("lost_chars"),
        failed.alias("base_failed"),
        (~failed & (100 * lost <= max_lost_percent * F.col("chars"))).alias("kept"),
    )


def cleaned_documents(docs: DataFrame, text: str = "text", **limits: int) -> DataFrame:
    """``document`` and ``clean_text`` of the documents that ``clean_lines`` keeps."""
    judged = clean_lines(docs, text, **limits).select("document", "clean_text", "kept")
    # A filter straight on the verdict would be moved below the steps it is made
    # of, and every step computed once for each mention.  It stays above a generator.
    return judged.select(F.inline_outer(F.array(F.struct(*judged.columns)))).where("kept").drop("kept")
