"""Rule-based document quality checks using thresholds on simple text metrics.

The rules compile to a single expression of built-in functions, so the whole job is one
projection with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starcast.llm.columns import let

# Words count as repeated if they are in an n-gram of this size that occurs more than once.
REPEAT_WINDOW = 8

# Common English, German, French and Spanish function words, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be this are at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en des un du une que pour est par avec dans qui pas sur au
    de la que el en y los las se del un por con no una su para es al
    """.split())

# Maps each ratio to its (numerator, denominator) counts. Each count is also a valid metric.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "shouted_word_share": ("n_shouted_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a text metric. A ratio with a zero denominator always passes."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        if self.measure in RATIOS:
            value = try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return coalesce((value < self.at_least) | (value > self.at_most), lit(False))


PROSE_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("mean_word_length", at_least=2, at_most=12),
    QualityRule("symbol_share", at_most=0.1),
    QualityRule("letter_word_share", at_least=0.7),
    QualityRule("shouted_word_share", at_most=0.5),
    QualityRule("stop_word_share", at_least=0.02),
    QualityRule("repeat_word_share", at_most=0.3),
    QualityRule("dup_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.5),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a `verdict` struct with each text's `counts`, `broken_rules` and `kept` flag.

    All counts are 0 for a null or empty text. Rows are evaluated independently, regardless of id.
    """

    def evaluate_rules(counts: Column) -> Column:
        names = array(*(when(rule.is_broken(counts), rule.measure) for rule in rules))
        failed = array_compact(names.cast("array<string>"))
        is_valid = size(failed) == 0
        return struct(
            counts.alias("counts"), failed.alias("broken_rules"), is_valid.alias("kept")
        )

    text = coalesce("text", lit(""))
    return documents.withColumn(
        "verdict", let(text_counts(text, stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of counts, splitting words on ASCII whitespace and ignoring blank lines."""

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_letter_words": regexp_count(text, lit(r"\p{L}\S*")),
            "n_shouted_words": regexp_count(text, lit(r"\p{Lu}\p{Lu}\S*")),
            "n_stop_words": _count_if(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_if(lines, _ends_in_ellipsis),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _ends_in_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Most texts short-circuit because all their n-gram hashes are distinct. The rest are counted
    exactly by sorting their n-grams so that duplicates are adjacent.
    """
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_entry(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (get(entries, index + offset)["words"] for offset in (-1, 1))
            return entry["words"].isin(*neighbours)

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def clip_length(start: Column, index: Column) -> Column:
            return least(get(duplicate_starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(duplicate_starts, clip_length), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    duplicate_starts = let(
        sort_array(transform(starts, build_entry)), find_duplicate_starts
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) + REPEAT_WINDOW > size(words), 0)
        .otherwise(let(duplicate_starts, count_covered_words))
    )
