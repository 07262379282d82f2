import os
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true

from cartlake.llm import quality
from cartlake.llm.queries import quality_verdicts
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_concatenations,
    assign_doc_ids,
    random_text,
    read_sample_texts,
    write_corpus,
)


def reference_metrics(text: str | None) -> dict:
    words = re.findall(quality.WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(quality.WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 50 or 2 * n_repeated > len(words),
    }


def test_metrics_match_reference(spark, sample_dir, tmp_path):
    half_repeated = [
        f"{random_text(n, 1)} {random_text(25, 2)} {random_text(25, 2)}"
        for n in (49, 50)
    ]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *half_repeated,
        random_text(49, 3),
        random_text(50, 3),
        "a a a a",
        f"{random_text(60_000, 4)} " * 2,
    ]
    texts = read_sample_texts(sample_dir) | assign_doc_ids(
        synthetic_texts
        + random_concatenations(["a ", "b ", "\n", "\r", "# ", " "], 200, 80)
    )
    verdicts = collect_by_id(quality_verdicts(spark, write_corpus(tmp_path, texts)))
    assert not any(row.pop("kept") and row["base_failed"] for row in verdicts.values())
    assert verdicts == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }


def test_verdicts_agree_with_labels(spark, sample_dir):
    verdicts = collect_by_id(quality_verdicts(spark, sample_dir))
    labels = pq.read_table(os.path.join(sample_dir, "labels.parquet")).to_pylist()
    labeled_verdicts = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in labels
        if verdicts[row["doc_id"]]["n_words"] >= 50
    ]
    assert sum(
        verdict["kept"] == label for verdict, label in labeled_verdicts
    ) >= 0.99 * len(labeled_verdicts)


def test_each_rule_rejects_violating_text(spark):
    texts_by_rule = {
        None: random_text(80, 1),
        "few_words": random_text(20, 1),
        "repeated_words": f"{random_text(40, 1)} " * 2,
        "symbols": random_text(80, 1).replace(" ", "# ", 20),
        "word_length": " ".join(
            random_text(4, seed).replace(" ", "") for seed in range(80)
        ),
        "repeated_lines": random_text(80, 1) + "\nnext" * 5,
        "capitals": random_text(80, 1).upper(),
        "few_letters": " ".join(str(1000 + i) for i in range(80)),
    }
    verdicts = collect_by_id(
        quality.assess(make_documents_df(spark, enumerate(texts_by_rule.values())))
    )
    assert [
        verdicts[doc_id]["rejected_by"] for doc_id in range(len(texts_by_rule))
    ] == list(texts_by_rule)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 10.0, "quick": 1.0, "shadowed": 1.1, "rare": 2.0, "idle": 0.5}
    outcomes = {
        frozenset({"quick", "shadowed"}): 30,
        frozenset({"slow"}): 40,
        frozenset({"rare"}): 10,
        frozenset(): 20,
    }
    steps = [
        (step.rule, step.n_rejected) for step in quality.order_rules(costs, outcomes)
    ]
    assert steps == [
        ("quick", 30),
        ("rare", 10),
        ("slow", 40),
        ("idle", 0),
        ("shadowed", 0),
    ]


def test_most_selective_rule_is_planned_first(spark):
    docs_df = make_documents_df(
        spark, ((seed, random_text(80, seed).upper()) for seed in range(20))
    )
    assert quality.plan_cascade(docs_df)[0][::2] == ("capitals", 20)


def test_cascade_short_circuits_on_rejected_rows(spark, monkeypatch):
    rules = {
        "first": quality.RULES["few_words"],
        "second": lambda get_metric: assert_true(get_metric("n_words") > 9).isNull(),
    }
    monkeypatch.setattr(
        quality,
        "plan_cascade",
        lambda *_: [quality.CascadeStep(name, 1, 0) for name in rules],
    )
    assert collect_by_id(
        quality.assess(make_documents_df(spark, [(1, "too short")]), rules)
    ) == {1: {"rejected_by": "first"}}


def test_filter_returns_passing_rows_unchanged(spark):
    passing_rows = [
        (1, random_text(80, 1)),
        (1, random_text(80, 1)),
        (None, random_text(80, 2)),
    ]
    filtered_df = quality.filter_by_quality(
        make_documents_df(spark, [*passing_rows, *enumerate(EDGE_CASE_TEXTS)])
    )
    assert Counter(filtered_df.collect()) == Counter(
        make_documents_df(spark, passing_rows).collect()
    )
