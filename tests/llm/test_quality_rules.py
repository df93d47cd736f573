import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col, lit

from starcast.llm.quality_rules import PROSE_RULES, QualityRule, apply_rules
from starcast.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_texts,
    words,
    write_documents,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_dir

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def compute_expected_counts(text: str) -> tuple:
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    repetitive_texts = [
        " ".join(rng.choices("ab", k=rng.randint(6, 60))) for _ in range(100)
    ]
    boundary_texts = [
        f"{generate_text(15, 1)} {generate_text(filler_length, 2)} {generate_text(15, 1)}"
        for filler_length in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        "a " * 9,
        "x\n\n \nx\n x\nx",
        *read_sample_texts(),
    ]
    texts.append(f"{generate_text(40_000, 3)}\n{generate_text(500, 3)}")
    rows = collect_sorted_rows(
        quality_verdicts(spark, write_documents(tmp_path, texts))
    )
    assert [row[1:7] for row in rows] == [
        compute_expected_counts(text or "") for text in texts
    ]
    assert not any(base_failed and kept for *_, base_failed, kept, _ in rows)


def test_each_rule_flags_only_its_own_violation(spark):
    # Each invalid text deliberately violates exactly one rule.
    lines = [generate_text(8, n) for n in range(12)]
    invalid_texts = {
        "n_words": generate_text(19, 0),
        "mean_word_length": f"{generate_text(40, 0)} {'z' * 600}",
        "symbol_share": f"{generate_text(40, 0)} {'#' * 60}",
        "letter_word_share": " ".join(
            f"{word} {n}" for n, word in enumerate(words(40, 0))
        ),
        "shouted_word_share": generate_text(40, 0).upper(),
        "stop_word_share": " ".join(f"{word}s" for word in words(40, 0)),
        "repeat_word_share": f"{generate_text(20, 0)} {generate_text(20, 0)}",
        "dup_line_share": "\nnext\nnext\n".join(lines),
        "bullet_line_share": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line} more..." for line in lines),
    }
    assert set(invalid_texts) == {rule.measure for rule in PROSE_RULES}
    result_rows = apply_rules(
        create_documents_df(spark, [*invalid_texts.values(), "\n".join(lines)])
    ).collect()
    assert [row.verdict.broken_rules for row in result_rows] == [
        *([name] for name in invalid_texts),
        [],
    ]


def test_verdicts_agree_with_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = (
        verdicts_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates.collect())
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.05


def test_rules_are_configurable_and_run_as_single_projection_without_udfs(spark):
    corpus_df = read_table(spark, get_sample_dir("sf0.001"), "documents")
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(apply_rules(corpus_df)), re.MULTILINE
    )
    assert plan_nodes == ["Scan", "ColumnarToRow", "Project"]

    documents_df = create_documents_df(spark, [None, "a b", "a b c"]).withColumn(
        "verdict", lit("old")
    )
    verdicts_df = apply_rules(
        documents_df,
        [
            QualityRule("n_words", at_most=2),
            QualityRule("mean_word_length", at_least=1),
        ],
    )
    assert [row.verdict.kept for row in verdicts_df.collect()] == [True, True, False]
    assert apply_rules(documents_df, []).filter("verdict.kept").count() == 3
    assert apply_rules(create_documents_df(spark, [])).collect() == []
