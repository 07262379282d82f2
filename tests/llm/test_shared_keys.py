import random
from collections import defaultdict

import numpy as np
import pytest

from cartlake.llm import shared_keys
from cartlake.llm.blocks import mix64, split_into_words
from tests.llm.documents import collect_by_id, make_documents_df


@pytest.mark.parametrize("keys_per_bucket", [20, 10**6])
def test_returns_every_shared_key_with_first_doc_id(
    spark, monkeypatch, keys_per_bucket
):
    rng = random.Random(0)
    keys_by_doc = {
        doc_id: {0, *(int(rng.paretovariate(0.3)) % 10**9 for _ in range(12))}
        for doc_id in range(-50, 250)
    }
    inverted_index = defaultdict(list)
    for doc_id, keys in keys_by_doc.items():
        for key in keys:
            inverted_index[key].append(doc_id)
    expected = {
        (
            doc_id,
            int(mix64(np.uint64([key])).astype(np.int32)[0]),
            doc_ids[0] if len(doc_ids) < 8 else None,
        )
        for key, doc_ids in inverted_index.items()
        for doc_id in doc_ids
        if len(doc_ids) > 1
    }

    def extract_keys(texts):
        words, offsets = split_into_words(texts)
        return np.repeat(np.arange(len(texts)), np.diff(offsets)), mix64(
            words.cast("uint64").to_numpy()
        )

    # With tiny buckets and batches, postings accumulate and results for hot keys are emitted early.
    monkeypatch.setattr(shared_keys, "KEYS_PER_BUCKET", keys_per_bucket)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 12)
    docs_df = make_documents_df(
        session,
        (
            (doc_id, " ".join(map(str, [*keys, *keys])))
            for doc_id, keys in keys_by_doc.items()
        ),
    )
    results = collect_by_id(
        shared_keys.find_shared_keys(docs_df, extract_keys, n_keys=0)
    )
    actual = [
        (doc_id, *pair)
        for doc_id, row in results.items()
        for pair in zip(row["keys"], row["firsts"])
    ]
    assert len(actual) == len(expected) and set(actual) == expected
