"""Test PII rules, the network against brute force and finite differences, and tagging on held-out text.

All addresses and numbers are synthetic.
"""

import itertools
import random
import time

import numpy as np
import pytest

from newsweir.llm.pii import crf
from newsweir.llm.pii.network import Network
from newsweir.llm.pii.rules import KINDS, Span, match_rules
from newsweir.llm.pii.tagging import STRIDE, detect_pii, mask_pii, tag_texts
from newsweir.llm.pii.training import train_tagger
from newsweir.scratch import tidy
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

CARD = "4111111111111111"
MISTYPED_CARD = "4111111111111112"


def labelled_text(seed):
    rng = random.Random(seed)

    def random_digits(n):
        return "".join(rng.choices("0123456789", k=n))

    kind = rng.choice(KINDS)
    pii_value = {
        "email": f"{generate_text(seed, 1).lower()}{random_digits(2)}@mail{random_digits(1)}.example.org",
        "ip": ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": random_digits(16),
        "phone": f"+1 ({random_digits(3)}) 555-{random_digits(4)}",
    }[kind]
    prefix = f"{generate_text(seed, rng.randint(0, 80))} "
    suffix = f" {generate_text(-seed, 40)} Version {random_digits(1)}.{random_digits(1)} of {random_digits(4)}. {generate_text(seed, 9)}"
    return prefix + pii_value + suffix, [
        Span(kind, len(prefix), len(prefix) + len(pii_value))
    ]


@pytest.fixture(scope="module")
def network(spark):
    rows = [labelled_text(seed) for seed in range(400)] + [
        (None, None),
        ("short", [("other", 0, 2), ("ip", None, 1)]),
    ]
    labelled_df = spark.createDataFrame(
        rows, "text string, marks array<struct<kind: string, start: int, end: int>>"
    )
    with tidy():
        return train_tagger(labelled_df, "marks")


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("😀é a.b@c-d.example.", [("email", "a.b@c-d.example")]),
        (
            "a@b.example_c@d.example a@b",
            [("email", "a@b.example"), ("email", "_c@d.example")],
        ),
        (
            "192.0.2.1.5 192.0.2.256 1192.0.2.1.7 0192.0.2.1",
            [("ip", "192.0.2.1"), ("ip", "0192.0.2.1")],
        ),
        (f"{CARD}, {MISTYPED_CARD}, {CARD} 0000", [("card", CARD)]),
        ("4111-1111 1111-1111", [("card", "4111-1111 1111-1111")]),
        (
            "+1 (202) 555-0100. +1 555 010, +1234567890123456",
            [("phone", "+1 (202) 555-0100")],
        ),
        ("+192.168.2.100", [("ip", "192.168.2.100"), ("phone", "+192.168.2.100")]),
    ],
)
def test_rules_use_leftmost_matches_without_retrying_invalid_ones(text, found):
    assert [(kind, text[start:end]) for kind, start, end in match_rules(text)] == found


def test_rules_run_in_linear_time_on_repeated_characters():
    start_time = time.process_time()
    assert match_rules("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []
    assert time.process_time() - start_time < 5


def test_crf_decoding_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3, 40)) + [[1.5], [0], [0]]
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=4)))
    scores = (
        emissions[np.arange(4), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    best_paths = crf.viterbi_decode(emissions, transitions)
    assert np.array_equal(best_paths.T, paths[scores.argmax(axis=0)])
    assert np.array_equal(
        crf.best_path_has_span(emissions, transitions), best_paths.any(axis=0)
    )
    loss = crf.loss_and_gradients(emissions, transitions, best_paths)[0]
    assert loss == pytest.approx(
        (np.logaddexp.reduce(scores) - scores.max(axis=0)).sum()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_model = Network(
        *(
            values + rng.normal(0, 0.3, values.shape)
            for values in Network.random(rng, hidden_size=3)
        )
    )
    symbols = rng.integers(0, 129, (6, 5))
    tags = rng.integers(0, crf.N_TAGS, (6, 5))
    for name, gradient in (
        base_model.loss_and_gradients(symbols, tags)[1]._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        perturbed_models = [
            base_model._replace(**{name: getattr(base_model, name) + sign * step})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            model.loss_and_gradients(symbols, tags)[0] for model in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_exact_match_accuracy_on_held_out_spans(network):
    texts, expected_spans = zip(*map(labelled_text, range(1000, 1300)))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(tag_texts(texts, network), expected_spans)
            ]
        )
        > 0.95
    )


def test_no_false_positives_on_clean_text(network):
    texts = [
        generate_text(seed, 2000, lang) + " Version 2.0 of 1999."
        for seed in range(5)
        for lang in ("en", "de", "fr")
    ]
    assert not any(tag_texts(texts, network))


def test_spans_are_not_split_or_duplicated_at_window_boundaries(network):
    starts = range(STRIDE - 45, STRIDE + 30)
    texts = [
        f"{generate_text(0, 200)[: start - 1]} {MISTYPED_CARD} {generate_text(1, 100)}"
        for start in starts
    ]
    assert tag_texts(texts, network) == [
        [("card", start, start + 16)] for start in starts
    ]


def test_network_detects_pii_missed_by_rules_on_edge_cases(spark, network):
    long_text = generate_text(0, 30_000)
    text = f"{long_text} {MISTYPED_CARD} and the ea {CARD} or thing.ed[at]mail.example.org the end"
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (1, text)]))
    actual = detect_pii(docs, network).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [
        (row.doc_id, span.kind, text[span.start : span.end], span.by_rule)
        for row in actual
        for span in row.spans
    ] == [
        (1, "email", "thing.ed[at]mail.example.org", False),
        (1, "card", MISTYPED_CARD, False),
        (1, "card", CARD, True),
    ]


def test_masking_replaces_all_spans_and_preserves_other_data(spark, network):
    template = generate_text(0, 30_000) + " é😀 {} and the ea {} or {} and {} the end"
    text = template.format(
        MISTYPED_CARD, "thing@mail.example.org", "192.0.2.1", "+192.168.2.100"
    )
    masked = template.format("<card>", "<email>", "<ip>", "<phone>")
    docs, expected_df = (
        with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (1, doc_text)]))
        for doc_text in (text, masked)
    )
    result_df = mask_pii(docs, network)
    assert (result_df.dtypes, result_df.collect()) == (
        docs.dtypes,
        expected_df.collect(),
    )
    assert mask_pii(documents(spark, []), network).collect() == []


def test_network_save_and_load_round_trip(network, tmp_path):
    network.save(f"{tmp_path}/tagger.npz")
    loaded, (text, _) = Network.load(f"{tmp_path}/tagger.npz"), labelled_text(1000)
    assert all(map(np.array_equal, loaded, network))
    assert tag_texts([text], loaded) == tag_texts([text], network) != [[]]
