"""Line-first cleaning of documents with DataFrame functions only.

Every line is judged by itself: too many marks, shouting, navigation and
boilerplate lines are removed, as are lines equal to an earlier one.  Then
the document is judged by how much of its text the removed lines held.  Base
rules on the whole text (too short, mostly repeated) come on top.

Everything is computed within a row, so nothing is shuffled and a source
with most of the rows is as spread out as its files are.

Results in odd cases: a null text counts as an empty one; a text without
words has zero counts and fails the base rules; repeated rows each get their
own result; an empty table gives an empty one; other columns pass through,
and an output column replaces an input column of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.columns import SPACES, fresh, let, words_of
from martworks.sources.tables import read_table

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: Characters that separate the entries of menus and link lists.
SEPARATORS = "|»›•·"
#: Phrases of licence, cookie, copyright and subscription lines.
BOILERPLATE = ("all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie", "released under the",
               "licensed under", "general public license", "subscribe to", "sign up for", "click here", "share this",
               "copyright", "©")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are in hundredths."""

    max_marks: int = 15          # marks (neither letter, digit nor space) among a line's characters
    max_capitals: int = 60       # capital letters among a line's characters, in lines of 20 characters or more
    words_per_separator: int = 4  # a line with 3 separators or more, one for so many words, is navigation
    boilerplate_chars: int = 200  # a boilerplate phrase fails lines up to this length
    max_lost: int = 40           # characters in removed lines among a document's characters
    min_words: int = 50
    max_repeated: int = 50       # words within repeated 3-word windows among all words


def _count(text: Column, chars: str) -> Column:
    """How many characters of the text are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _lines(text: Column) -> Column:
    """The lines, each with its ``odd`` characters: all but small letters,
    letters without case, digits and white space.  They are few, so the rules
    count capitals and marks in them instead of in the line."""
    return F.transform(F.split(text, "\n"), lambda x: F.struct(
        x.alias("line"), F.regexp_replace(x, "[\\p{Ll}\\p{Lo}\\p{M}\\p{N}\\s]+", "").alias("odd")))


def _fails(x: Column, rules: LineRules) -> Column:
    """True for a line that breaks a punctuation, navigation or boilerplate rule."""
    line, odd, chars = x["line"], x["odd"], F.length(x["line"])
    marks = F.length(F.regexp_replace(odd, "\\p{L}+", ""))
    separators = _count(odd, SEPARATORS)
    words = F.size(F.split(line, " "))
    phrase = reduce(lambda a, b: a | b, [F.lower(line).contains(p) for p in BOILERPLATE])
    return ((marks * 100 > chars * rules.max_marks)
            | ((chars >= 20) & ((F.length(odd) - marks) * 100 > chars * rules.max_capitals))
            | ((separators >= 3) & (separators * rules.words_per_separator >= words))
            | ((chars <= rules.boilerplate_chars) & phrase))


def _good_text(lines: Column, rules: LineRules) -> Column:
    """The first of every different line that breaks no rule; blank lines stay."""
    good = F.transform(F.filter(lines, lambda x: ~_fails(x, rules)), lambda x: x["line"])

    def full(y: Column) -> Column:
        return F.btrim(y, F.lit(SPACES)) != ""

    def first_ones(x: Column) -> Column:
        """Sorted by text, the first of equal lines follows a different one."""
        ranked = F.sort_array(F.transform(x, lambda y, i: F.struct(y.alias("y"), i.alias("i"))))
        return let(ranked, lambda s: F.transform(F.sort_array(F.transform(
            F.filter(s, lambda r, j: ~(full(r["y"]) & F.get(s, j - 1)["y"].eqNullSafe(r["y"]))),
            lambda r: F.struct(r["i"].alias("i"), r["y"].alias("y")))), lambda r: r["y"]))

    def joined(x: Column) -> Column:
        again = let(F.filter(x, full), lambda y: F.size(F.array_distinct(y)) < F.size(y))
        return F.array_join(F.when((F.size(F.array_distinct(x)) < F.size(x)) & again, first_ones(x)).otherwise(x), "\n")

    return let(good, joined)


def _repeated_lines(lines: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    full = F.filter(F.transform(lines, lambda x: x["line"]), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return let(full, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more.  The
    windows are compared by 64-bit hashes, within one text only."""
    def covered(hashes: Column) -> Column:
        def positions(twice: Column) -> Column:
            ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
            many = let(ranked, lambda s: F.sort_array(F.transform(
                F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])),
                lambda x: x["i"])))
            few = F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(twice, h), i)), lambda i: i.isNotNull())
            return F.when(F.size(twice) == 0, F.array().cast("array<int>")).when(F.size(twice) <= 32, few).otherwise(many)

        twice = let(F.sort_array(hashes), lambda s: F.array_distinct(F.filter(s, lambda h, j: F.get(s, j + 1) == h)))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        union = F.aggregate(let(twice, positions), start, lambda a, i: F.struct(
            (i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n")))
        return union["n"]

    hashes = F.transform(F.slice(words, F.lit(1), F.size(words) - 2),
                         lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(hashes, covered))


def judge_documents(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add the counts of every text, ``clean_text`` (the lines that passed)
    and the verdict ``kept``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_word, by_line = fresh(docs, "counts_by_word", "counts_by_line")
    counted = docs.withColumns({
        by_word: let(words_of(text), lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated"))),
        by_line: let(_lines(text), lambda x: F.struct(
            _count(F.array_join(F.transform(x, lambda y: y["odd"]), ""), SYMBOLS).alias("symbols"),
            _repeated_lines(x).alias("repeated"), _good_text(x, rules).alias("clean"))),
    })
    judged = counted.withColumns({
        "n_words": F.col(by_word)["n"].cast("long"), "word_chars": F.col(by_word)["chars"].cast("long"),
        "n_symbols": F.col(by_line)["symbols"].cast("long"), "n_dup_lines": F.col(by_line)["repeated"].cast("long"),
        "n_repeat_words": F.col(by_word)["repeated"].cast("long"), "clean_text": F.col(by_line)["clean"],
    }).drop(by_word, by_line)
    judged = judged.withColumn("base_failed", (F.col("n_words") < rules.min_words)
                               | (F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeated))
    clean = F.col("clean_text")
    lost = F.col("word_chars") - F.length(clean) + _count(clean, SPACES)
    return judged.withColumn("kept", ~F.col("base_failed") & (lost * 100 <= F.col("word_chars") * rules.max_lost))


def line_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                        "base_failed", "kept")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: documents that pass the rules, with the columns they
    had.  Their text is the cleaned text, and ``n_chars`` its length."""
    text, verdict = fresh(docs, "text_read", "verdict")
    judged = judge_documents(docs.select(F.col("text").alias(text), F.struct("*").alias(verdict)), text).where("kept")
    row = F.col(verdict)
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*[new.get(c, row[c]).alias(c) for c in docs.columns])
