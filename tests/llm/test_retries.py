"""Tests that operators return the same rows when tasks fail and are retried."""

from __future__ import annotations

import pytest

from termloom.llm.mixing import cyclic_weights, plan_mix
from termloom.llm.simhash import near_duplicate_groups
from termloom.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import make_overlapping_docs
from tests.support import (
    assert_same_rows,
    fail_first_task_attempts,
    create_df,
    collect_rows,
)

OPERATORS = {
    "words": lambda docs: remove_repeated_words(docs, block_bytes=5000),
    "simhash": near_duplicate_groups,
    "mixing": lambda docs: plan_mix(docs, cyclic_weights(docs, [1])),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    rows = [(*row, "web") for row in make_overlapping_docs(4, 60)]
    docs = create_df(spark, "doc_id bigint, text string, source string", rows).coalesce(
        2
    )
    assert_same_rows(
        OPERATORS[name](fail_first_task_attempts(docs)),
        collect_rows(OPERATORS[name](docs)),
    )
