"""Document quality filtering with a short-circuiting rule cascade.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule's cost and rejection count
are measured on a sample. The rules then run in descending order of rejections per unit cost, as branches of a single
``CASE`` that stops at the first match. Everything runs in Spark SQL without shuffling the corpus.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartlake.llm.corpus import text_or_empty
from cartlake.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SAMPLE_ROWS = 1000

# Minimum rule cost in seconds. Shorter timings are measurement noise.
_LEAST_COST = 0.002

# A rule takes a function that looks up a metric in ``MEASURES`` by name, and returns true to reject the document.
Rule = Callable[[Callable[[str], Column]], Column]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _filter_to_repeated_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. The key must be a prefix of the values' sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return let(sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are first sorted as integers, with a short hash in the high bits and the position in the low bits. Only
    those with matching hashes are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed_keys = transform(
        starts, lambda start: shiftleft(xxhash64(*get_trigram(start)), 32) + start
    )
    candidates = transform(
        _filter_to_repeated_keys(
            packed_keys, lambda packed_key: shiftright(packed_key, 32)
        ),
        unpack_trigram,
    )
    repeats = _filter_to_repeated_keys(candidates, lambda candidate: candidate["words"])
    covered_positions = flatten(
        transform(
            repeats, lambda repeat: sequence(repeat["start"], repeat["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


# Each metric is computed from the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: regexp_count(text, lit(SYMBOL)),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_non_letters": lambda text, words: regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
    # Number of non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text, words: size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: let(
        _split_nonblank_lines(text),
        lambda lines: size(lines) - size(array_distinct(lines)),
    ),
    # Number of words covered by a trigram that occurs more than once in the text.
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}

BASE_RULES: dict[str, Rule] = {
    "few_words": lambda get_metric: get_metric("n_words") < 50,
    "repeated_words": lambda get_metric: 100 * get_metric("n_repeat_words")
    > 50 * get_metric("n_words"),
}

# Based on the heuristics of Rae et al. (2021), excluding the language-dependent ones.
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda get_metric: 100 * get_metric("n_symbols")
    > 10 * get_metric("n_words"),
    "word_length": lambda get_metric: ~try_divide(
        get_metric("word_chars"), get_metric("n_words")
    ).between(3, 12),
    "repeated_lines": lambda get_metric: 100 * get_metric("n_dup_lines")
    > 50 * get_metric("n_lines"),
    "capitals": lambda get_metric: 100 * get_metric("n_capitals")
    > 50 * get_metric("word_chars"),
    "few_letters": lambda get_metric: 100 * get_metric("n_non_letters")
    > 40 * get_metric("word_chars"),
}


class CascadeStep(NamedTuple):
    """A rule in the cascade, its cost in seconds on the sample, and how many of the remaining rows it rejects."""

    rule: str
    cost: float
    n_rejected: int


def order_rules(
    costs: Mapping[str, float], outcome_counts: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Order the rules greedily by the number of remaining rows they reject per unit cost.

    ``outcome_counts`` maps each set of failed rules to its row count, so a rule is not credited with rows that an
    earlier rule already rejected. Ties are broken by lower cost, then by input order.
    """
    steps, remaining_costs = [], dict(costs)
    while remaining_costs:
        candidates = [
            CascadeStep(
                rule,
                cost,
                sum(
                    n_rows
                    for failed_rules, n_rows in outcome_counts.items()
                    if rule in failed_rules
                ),
            )
            for rule, cost in remaining_costs.items()
        ]
        best = max(
            candidates, key=lambda step: (step.n_rejected / step.cost, -step.cost)
        )
        steps.append(best)
        del remaining_costs[best.rule]
        outcome_counts = {
            failed_rules: n_rows
            for failed_rules, n_rows in outcome_counts.items()
            if best.rule not in failed_rules
        }
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_rows`` random documents and return them in execution order.

    The ``reported`` metrics are precomputed, so they do not count toward a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = (
        docs.select("text")
        .sample(fraction, seed=0)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    prepared_df = sample_df.select(
        _precompute_rule_inputs(reported).alias("prepared")
    ).cache()
    predicates = {
        name: rule(_make_metric_getter(col("prepared"), reported))
        for name, rule in rules.items()
    }

    def time_predicate(predicate: Column) -> float:
        writer = prepared_df.select(predicate).write.format("noop").mode("overwrite")
        start_time = time.perf_counter()
        writer.save()
        return time.perf_counter() - start_time

    try:
        failed_rules = array_compact(
            array(*(when(predicate, name) for name, predicate in predicates.items()))
        )
        outcome_counts = {
            frozenset(names): n_rows
            for names, n_rows in prepared_df.groupBy(failed_rules).count().collect()
        }
        overhead = time_predicate(size("prepared.words") < 0)
        costs = {
            name: max(time_predicate(predicate) - overhead, _LEAST_COST)
            for name, predicate in predicates.items()
        }
    finally:
        prepared_df.unpersist()
    return order_rules(costs, outcome_counts)


def assess(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, reported: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``reported`` metrics, and ``rejected_by`` (null if the row passes).

    If several rules would reject a document, ``rejected_by`` names the first to run, which depends on the measured
    timings. Null or empty text has no words. Rows are evaluated independently and without truncation, so null and
    duplicate ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    assessment = _apply_rule_cascade(docs, rules, reported)
    return docs.select("doc_id", inline(array(assessment)))


def filter_by_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged. See ``assess`` for edge cases."""
    return docs.filter(_apply_rule_cascade(docs, rules, ())["rejected_by"].isNull())


def _apply_rule_cascade(
    docs: DataFrame, rules: Mapping[str, Rule], reported: Sequence[str]
) -> Column:
    rule_order = [step.rule for step in plan_cascade(docs, rules, reported)]

    def evaluate_rules(rule_inputs: Column) -> Column:
        get_metric = _make_metric_getter(rule_inputs, reported)
        rejected_by = reduce(
            lambda case, name: case.when(rules[name](get_metric), name),
            rule_order,
            when(lit(False), ""),
        )
        return struct(
            *(rule_inputs[name].alias(name) for name in reported),
            rejected_by.alias("rejected_by")
        )

    return let(_precompute_rule_inputs(reported), evaluate_rules)


def _precompute_rule_inputs(reported: Sequence[str]) -> Column:
    """Build a struct of each document's text, words and ``reported`` metrics, computed before any rule runs."""

    def build_inputs(words: Column) -> Column:
        metrics = (
            MEASURES[name](text_or_empty(), words).cast("long").alias(name)
            for name in reported
        )
        return struct(text_or_empty().alias("text"), words.alias("words"), *metrics)

    return let(_words(text_or_empty()), build_inputs)


def _make_metric_getter(
    rule_inputs: Column, reported: Sequence[str]
) -> Callable[[str], Column]:
    def get_metric(name: str) -> Column:
        return (
            rule_inputs[name]
            if name in reported
            else MEASURES[name](rule_inputs["text"], rule_inputs["words"]).cast("long")
        )

    return get_metric
