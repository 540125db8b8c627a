"""Counts that describe a text, each computed within its row by built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.documents import split_words

REPEAT_WINDOW_WORDS = 8
# The commonest function words of English, French, German and Spanish.
STOP_WORDS = """
    the of and to in a is that it for with on as was be
    le la les de des du et un une en que est pour dans
    der die das und den von zu mit ist nicht ein für
    el los las y del por con para una se no
""".split()

# What each of the pattern counts counts. In these patterns, white space is that of ASCII.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_mark_runs": r"[!?#*$%&|<>=_~^+]{2,}",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
}
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)]*\s*\z"""


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts over the whole of a text that is not null.

    Besides plain counts of words, characters, lines and patterns it has ``n_dup_lines``, the lines
    with a word that equal an earlier line, and ``n_repeat_words``, the words inside any run of
    eight that the text has more than once.
    """

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.array_intersect(words, F.lit(STOP_WORDS))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_ended_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_SENTENCE_END))
            ),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _PATTERNS.items()
            },
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        split_words(text),
        lambda words: _evaluate_once(all_lines, lambda lines: measure(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together; hashes spare most texts the sort."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = _hash_pairs(hashes, step)
    n_words = F.size(words)
    may_repeat = (n_words > REPEAT_WINDOW_WORDS) & (
        F.size(F.array_distinct(hashes)) < n_words
    )

    windows = F.transform(
        F.sequence(F.lit(1), n_words - REPEAT_WINDOW_WORDS + 1),
        lambda i: F.struct(
            F.slice(words, i, REPEAT_WINDOW_WORDS).alias("words"), i.alias("start")
        ),
    )
    starts = F.sort_array(
        _evaluate_once(F.sort_array(windows), _find_duplicate_window_starts)
    )
    return F.when(may_repeat, _evaluate_once(starts, _count_covered_words)).otherwise(0)


def _hash_pairs(hashes: Column, step: int) -> Column:
    """Turn hashes of ``step`` words from each word on into hashes of twice as many."""

    def pair(known: Column) -> Column:
        later = F.slice(known, step + 1, F.size(known))
        return F.zip_with(known, later, lambda left, right: F.xxhash64(left, right))

    return _evaluate_once(hashes, pair)


def _find_duplicate_window_starts(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        before, after = (F.get(windows, i + step).words for step in (-1, 1))
        return (window.words == before) | (window.words == after)

    return F.filter(windows, is_repeated).start


def _count_covered_words(starts: Column) -> Column:
    """Each window adds its words up to the next one's start."""
    whole = F.lit(REPEAT_WINDOW_WORDS)
    added = F.transform(starts, lambda at, i: F.least(F.get(starts, i + 1) - at, whole))
    return F.aggregate(added, F.lit(0), lambda total, count: total + count)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for ``body``. A plain column could be inlined into a loop's body."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
