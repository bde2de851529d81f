"""Document quality rules: a table of thresholds over text measures.

The measures and the verdict are one chain of projections of built-in
expressions, so a document costs one pass over its text and no shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.words import WORD


class Rule(NamedTuple):
    """A document passes when low <= numerator / denominator <= high; None leaves a side open."""

    name: str
    numerator: str
    denominator: str
    low: float | None
    high: float | None


#: A document that breaks one of these is rejected before the other rules are asked.
BASE_RULES = (
    Rule("enough words", "n_words", "1", 50, None),
    Rule("few repeated word triples", "n_repeat_words", "n_words", None, 0.5),
)

RULES = (
    Rule("plausible word length", "word_chars", "n_words", 3, 10),
    Rule("few symbols", "n_symbols", "n_words", None, 0.1),
    Rule("running text has stop words", "n_stop_words", "n_words", 0.05, None),
    Rule("few repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("few bullet lines", "n_bullet_lines", "n_lines", None, 0.9),
    Rule("few cut-off lines", "n_ellipsis_lines", "n_lines", None, 0.3),
)

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that was for it with as on be at by are this from or an a "
    "le la les des et en un une du de que pour dans sur avec est qui par pas au "
    "der die das und ist nicht ein eine mit von zu den auf für sich dem im "
    "el los las y del por con para al no se lo su como más es"
).split()

SYMBOLS = "#*$%&|<>"
#: The bits of a sorted window that hold its place in the text.
_PLACE = (1 << 28) - 1
_SPACES = " \t\n\x0b\x0c\r"


def _repeated_cover(places: Column) -> Column:
    """Words covered by three-word windows at sorted places."""
    return F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")), lambda have, at: F.struct(
        (have["words"] + F.least(F.lit(3), at - have["last"])).alias("words"), at.alias("last")), lambda have: have["words"])


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc, measures) per row: the row's own columns, and its measures (all long); a null text has none of anything."""
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("__text"))
    text = F.col("__text")
    words, lines, grams, ranked = (F.col(f"__{name}") for name in ("words", "lines", "grams", "ranked"))
    split = docs.withColumns({
        "__words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    })
    windows = split.withColumn("__grams", F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))
    # Plain numbers sort fastest: the top bits of a window's hash, then its place.
    # Equal windows become neighbours; their whole hashes are compared then.
    # Most texts repeat no window and need no sorting.
    sorted_windows = windows.withColumn("__ranked", F.when(
        F.size(F.array_distinct(grams)) < F.size(grams),
        F.sort_array(F.transform(grams, lambda gram, i: gram.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))),
    ).otherwise(F.array().cast("array<long>")))

    def equal(x: Column, y: Column) -> Column:
        return (x.bitwiseXOR(y) <= _PLACE) & (x.bitwiseXOR(y) >= 0) & (
            F.get(grams, x.bitwiseAND(F.lit(_PLACE)).cast("int")) == F.get(grams, y.bitwiseAND(F.lit(_PLACE)).cast("int")))

    twice = F.filter(ranked, lambda x, k: equal(x, F.get(ranked, k - 1)) | equal(x, F.get(ranked, k + 1)))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, _SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_cover(F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.lit(_PLACE)).cast("int")))),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(r"^\s*[•*-]"))),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))),
    }
    # Generated as a row's only element: a filter on a plain column would be moved
    # below this and take a copy of all the steps above with it.
    row = F.struct(*[c.cast("long").alias(name) for name, c in found.items()])
    return sorted_windows.select("doc", F.explode(F.array(row)).alias("measures"))


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a whole table; bounds are compared without dividing."""
    def side(rule: Rule) -> Column:
        top, under = (F.lit(1) if c == "1" else F.col(f"measures.{c}") for c in (rule.numerator, rule.denominator))
        return ((top >= under * rule.low) if rule.low is not None else F.lit(True)) & (
            (top <= under * rule.high) if rule.high is not None else F.lit(True))

    return reduce(lambda a, b: a & b, map(side, rules))


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc, measures, base_failed, kept) per row; `doc` holds the row's own columns, whatever their names.

    Null, empty and wordless texts fail the base rules.  Rows are judged one
    by one, so repeated rows get equal verdicts.
    """
    measured = measures(docs, text_col)
    base = passes(BASE_RULES)
    return measured.withColumns({"base_failed": ~base, "kept": base & passes(RULES)})


def quality_verdicts(spark, sf_dir: str) -> DataFrame:
    """Each document's measures and verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc.doc_id", *[f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")
