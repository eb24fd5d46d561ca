"""Quality rules: measures of a text held against a table of thresholds.

Everything is one projection of built-in expressions over the documents:
nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import one_spaced

SYMBOLS = "#*$%&|<>"
#: Words in the windows that are looked for twice in a text.
WINDOW = 8

#: Common function words by language.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "at", "by", "be", "this", "are", "from", "or", "an"),
    "de": ("der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als", "auch"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "avec", "pas"),
    "es": ("el", "los", "y", "del", "se", "las", "por", "con", "no", "para", "su", "al", "lo", "como"),
}

#: Measure, least and greatest value that is kept; None leaves a side open.
THRESHOLDS = [
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.5),
    ("bullet_line_share", None, 0.9),
]


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(reduce(lambda t, c: F.replace(t, F.lit(c)), characters, text))


def measure(docs: DataFrame) -> DataFrame:
    """The measures of every row's whole text, beside ``doc_id``.

    ``word_chars`` counts characters in words, ``n_symbols`` those of
    ``SYMBOLS``, ``n_dup_lines`` lines with a word that equal an earlier
    line, and ``n_repeat_words`` words in windows of ``WINDOW`` words that
    the text holds twice or more, the first included.  Windows are compared
    by a 64-bit hash within their text.  ``n_stop_words`` is null for a text
    whose ``lang`` has no list of them, or is unknown.  A null text counts as
    empty.
    """
    listed = F.col("lang").isin(*STOP_WORDS) if "lang" in docs.columns else F.lit(False)
    # Columns that a lambda reads are projected first: within the lambda they would be computed anew for each element.
    text = docs.select("doc_id", listed.alias("listed"), F.coalesce("text", F.lit("")).alias("text")).withColumn("plain", one_spaced(F.col("text")))
    split = text.select(
        "doc_id",
        "listed",
        "text",
        F.length(F.replace("plain", F.lit(" "))).cast("long").alias("word_chars"),
        F.array_remove(F.split("plain", " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    # A window is one struct of its words' hashes, from shifted copies of the array laid side by side.
    shifted = (F.slice("hashes", k + 1, F.size("hashes") - (WINDOW - 1)).alias(f"w{k}") for k in range(WINDOW))
    windows = F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w))
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("windows", F.when(F.size("words") >= WINDOW, windows))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    # Only texts with a repeated window pay for sorting their windows.
    placed = hashed.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("sorted", lambda x, k: x["h"].eqNullSafe(F.get("sorted", k - 1)["h"]) | x["h"].eqNullSafe(F.get("sorted", k + 1)["h"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        start,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": _count(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_stop_words": F.when(F.col("listed"), F.size(F.filter("words", lambda w: w.isin([w for ws in STOP_WORDS.values() for w in ws])))),
        "n_bullet_lines": F.size(F.filter("lines", lambda x: F.ltrim(x).substr(1, 1).isin("-", "*", "•"))),
    }
    # Filters on the measures stop at a generator; below it they would compute the arrays anew for each word.
    return placed.select("doc_id", F.inline(F.array(F.struct(*(m.cast("long").alias(name) for name, m in measures.items())))))


def judge(measures: DataFrame, thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add the ratios, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of their words in repeated
    windows.  A text is kept if it passes that and every threshold; a null
    ratio passes.  Ratios of an empty text are 0.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "bullet_line_share": F.col("n_bullet_lines") / lines,
    }
    sides = [ratios[m] >= low for m, low, _ in thresholds if low is not None] + [ratios[m] <= high for m, _, high in thresholds if high is not None]
    passed = reduce(Column.__and__, (F.coalesce(side, F.lit(True)) for side in sides), F.lit(True))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measures.select("*", *(c.alias(name) for name, c in ratios.items()), failed.alias("base_failed"), (~failed & passed).alias("kept"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` by the default thresholds."""
    return judge(measure(docs))
