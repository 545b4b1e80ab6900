"""All credentials in this module are random strings generated for testing."""

from __future__ import annotations

import hashlib
import math
import re
import string
from random import Random

import pytest

from curbside.llm.format_automata import FormatAutomaton
from curbside.llm.secret_scan import (
    find_secrets,
    label_with_rules,
    learn_formats,
    secret_findings,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    rows,
    stored,
    add_conflicting_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PLAIN_RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PLAIN_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(rng: Random, prefix: str = "zq_") -> str:
    return prefix + "".join(rng.choices(string.ascii_letters + string.digits, k=24))


def test_automaton_models_prefix_as_chain_and_random_suffix_as_loop():
    rng = Random(1)
    automaton = FormatAutomaton.infer([generate_fake_key(rng) for _ in range(300)])
    assert 4 <= len(automaton.moves) <= 6
    log_likelihood = automaton.log2_probability(generate_fake_key(rng))
    assert log_likelihood == pytest.approx(-24 * math.log2(62), rel=0.1)
    assert automaton.log2_probability(generate_fake_key(rng, "zq-")) == -math.inf
    for transitions in automaton.moves:
        assert sum(
            2**log_prob for log_prob, _ in transitions.values()
        ) == pytest.approx(1)


def test_states_with_different_suffixes_are_not_merged():
    automaton = FormatAutomaton.infer(["+-1", "/-a"] * 200)
    assert automaton.log2_probability("+-1") == pytest.approx(-1, abs=0.05)
    assert automaton.log2_probability("+-a") == -math.inf


def test_learned_formats_detect_unseen_keys_without_false_positives(spark):
    rng = Random(2)
    examples = [("service", generate_fake_key(rng)) for _ in range(200)] + [
        (None, "x"),
        ("other", None),
    ]
    keys = [generate_fake_key(rng) for _ in range(50)]
    negatives = [
        "zq_" + "bakomile" * 4,
        "BAKOMILE" * 3,
        "4111111111111111",
        generate_fake_key(rng, "A-"),
    ]
    texts = [f"😀 {value} {generate_text(rng, 300)}" for value in keys + negatives]
    docs = make_documents(spark, texts)
    formats = learn_formats(make_df(spark, "kind string, value string", examples), docs)
    findings = [
        spans
        for _, spans in collect_sorted_rows(
            find_secrets(docs, formats), "doc_id", "secrets"
        )
    ]
    assert findings == [[("format", 2, 29)]] * len(keys) + [[]] * len(negatives)


def test_learns_new_format_from_rule_based_labels(spark):
    rng = Random(3)
    assignment_texts = [
        f"{generate_text(rng, 200)} api_key: {generate_fake_key(rng)}"
        for _ in range(100)
    ]
    docs = make_documents(spark, [f"see {generate_fake_key(rng)}.", *assignment_texts])
    findings = find_secrets(
        docs, learn_formats(label_with_rules(docs), docs, examples_per_kind=80)
    )
    first, *rest = collect_sorted_rows(findings, "doc_id", "secrets.kind")
    assert first == (0, ["format"]) and all(kinds == ["assign"] for _, kinds in rest)


def generate_fake_value(rng: Random, template: str) -> str:
    """Generate a fake secret by replacing each ``#`` in ``template`` with a random letter or digit."""
    return re.sub(
        "#", lambda _: rng.choice(string.ascii_letters + string.digits), template
    )


def find_secrets_by_format(docs, formats) -> list[str]:
    findings = collect_sorted_rows(
        find_secrets(docs, formats), "doc_id", "text", "secrets"
    )
    return [
        text[start:end]
        for _, text, spans in findings
        for kind, start, end in spans
        if kind == "format"
    ]


@pytest.mark.parametrize(
    "shape",
    ["zq_#######", f"ZQ.{'#' * 12}.{'#' * 14}", f"zq={'#' * 12}", f"zq_{'#' * 197}"],
    ids=["short", "dotted", "inner_equals", "long"],
)
def test_matches_full_secret_regardless_of_length_and_symbols(spark, shape):
    rng = Random(4)
    assignment_texts = [
        f"{generate_text(rng, 300)} token: {generate_fake_value(rng, shape)}"
        for _ in range(200)
    ]
    keys = [generate_fake_value(rng, shape) for _ in range(5)]
    contexts = ["{}", "see {} there", "😀 see {}.", "name={}", "(well...{})"]
    docs = make_documents(spark, [*map(str.format, contexts, keys), *assignment_texts])
    assert (
        find_secrets_by_format(docs, learn_formats(label_with_rules(docs), docs))
        == keys
    )


def test_separates_adjacent_secrets_with_special_characters(spark):
    rng, templates = Random(5), [f"$2]^\\§.{'#' * 20}!", f"zq_{'#' * 1200}"]
    examples = [
        (template, generate_fake_value(rng, template))
        for template in templates
        for _ in range(100)
    ]
    keys = [generate_fake_value(rng, template) for template in templates * 2]
    docs = make_documents(
        spark, [".".join(keys[:2]), ".".join(keys[:1:-1]), generate_text(rng, 50_000)]
    )
    formats = learn_formats(make_df(spark, "kind string, value string", examples), docs)
    assert sorted(find_secrets_by_format(docs, formats)) == sorted(keys)


def test_rules_handle_edge_case_rows(spark):
    rule_edge_cases = [
        "token=short token=token=abcdefg PassWd' : \"é😀 SECRET = 'abc.def'",
        "to\u212aen=abcdefgh \u017fecret=abcdefgh token\t=abcdefgh",
        f"AKIA{'A' * 15} xAKIAAKIA{'7' * 12}z {'a' * 23} 😀{'0f' * 12}",
        f"{'word ' * 500_000}apikey={'ab12' * 8}",
    ]
    doc_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + list(
        enumerate(rule_edge_cases)
    )
    empty_docs = make_documents(spark, [])
    formats = learn_formats(label_with_rules(empty_docs), empty_docs)
    findings = find_secrets(
        add_conflicting_columns(rows(spark, doc_rows), "secrets", "kind"), formats
    ).collect()
    assert len(findings) == len(doc_rows) and all(
        row.secrets == find_rule_spans(row.text) for row in findings
    )
    assert find_secrets(empty_docs, formats).isEmpty()


def test_sample_corpus_findings_include_all_rule_spans(spark, medium_dir):
    texts = stored(medium_dir)
    findings = secret_findings(spark, medium_dir).collect()
    for row in findings:
        spans = [
            ":".join(map(str, span)) for span in find_rule_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert len(findings) == len(texts) and sum(row.n_format for row in findings) <= 3
