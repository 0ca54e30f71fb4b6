"""Test the template tree against a reference implementation and on hand-written boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from random import Random

from paysieve.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    texts_by_id,
    words_of,
)
from tests.support import sorted_rows


def reference_template_counts(rows, config):
    def mask_tokens(tokens):
        return tuple(
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        )

    lines = {}
    for doc_id, text in texts_by_id(rows).items():
        for line_no, tokens in enumerate(map(words_of, text.split("\n"))):
            pattern = (
                tuple(tokens)
                if set(mask_tokens(tokens)) == {"<*>"}
                else mask_tokens(tokens)
            )
            if tokens:
                lines[doc_id, line_no] = (
                    text,
                    (len(tokens), mask_tokens(tokens)[: config.leading_tokens]),
                    pattern,
                )
    support_counts = Counter(
        (leaf, indexed_token)
        for _, leaf, pattern in set(lines.values())
        for indexed_token in enumerate(pattern)
    )

    templates = {}
    texts_by_template = defaultdict(set)
    for line_key, (text, leaf, pattern) in lines.items():
        token_supports = [
            support_counts[leaf, indexed_token] for indexed_token in enumerate(pattern)
        ]
        min_support = sorted(token_supports, reverse=True)[
            math.ceil(len(pattern) * config.constant_percent / 100) - 1
        ]
        templates[line_key] = " ".join(
            token if support >= min_support else "<*>"
            for token, support in zip(pattern, token_supports)
        )
        texts_by_template[templates[line_key]].add(text)
    template_counts = (
        (*line_key, template, len(texts_by_template[template]))
        for line_key, template in templates.items()
    )
    return sorted(row for row in template_counts if row[-1] >= config.min_documents)


def test_templates_match_reference(strained_spark):
    rng = Random(9)

    def generate_line():
        return " ".join(
            rng.choices([*"abcde7", "x1"], [9, 5, 2, 1, 1, 1, 1], k=rng.randrange(7))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(250)
    ]
    rows = [*enumerate(texts + texts[:5] * 6), *EDGE_CASE_ROWS]
    config = TemplateTreeConfig(min_documents=4)
    actual = find_recurring_lines(documents(strained_spark, rows), config).select(
        "doc_id", "line_no", "template", "documents"
    )
    assert sorted_rows(actual) == reference_template_counts(rows, config) != []


def test_removes_boilerplate_and_preserves_other_lines(spark):
    rng = Random(10)
    bodies = [
        f" {' '.join(generate_words(rng, 12))}\r\n\n{index} {index + 1}"
        for index in range(12)
    ]
    # The names and email addresses are synthetic.
    pages = [
        f"This page was written by {name} on {day}.3.2024\n{body}\nWrite to  {name}@example.org"
        for day, (name, body) in enumerate(zip(generate_words(rng, 12), bodies))
    ]
    footer = "Write to me@example.org"
    duplicate_text = "the same\ntext again"
    edge_cases = [
        (20, footer),
        (21, f"{footer}\n" * 50_000 + "end"),
        (22, None),
        (23, ""),
        (None, footer),
    ]
    duplicates = [(doc_id, duplicate_text) for doc_id in range(30, 50)]
    assert sorted_rows(
        drop_recurring_lines(
            documents(spark, [*enumerate(pages), *edge_cases, *duplicates])
        )
    ) == [
        *((doc_id, body, 5, 2) for doc_id, body in enumerate(bodies)),
        *[
            (20, "", 1, 1),
            (21, "end", 50_001, 50_000),
            (22, None, 0, 0),
            (23, "", 1, 0),
        ],
        *((doc_id, duplicate_text, 2, 0) for doc_id, _ in duplicates),
        (None, footer, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).isEmpty()
