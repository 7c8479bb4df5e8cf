"""PII tagger training: collect a bounded sample of labelled excerpts with Spark, then fit with Adam in NumPy."""

import random
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsweir.llm.pii.crf import OUTSIDE, to_tags
from newsweir.llm.pii.network import Network, to_symbols
from newsweir.llm.pii.rules import KINDS, Span, match_candidates
from newsweir.llm.rows import collect_stratified_samples
from newsweir.llm.texts import slice_batches, sanitise_text
from newsweir.scratch import materialize

MAX_EXCERPTS = 4_000
STEPS = 500

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXCERPT_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": _SPANS_TYPE, "stratum": pa.string()}
)
_EXCERPT_LENGTH = 72
# Excerpts per step: positives around a span, hard negatives around non-PII digits or at signs, and general text.
_BATCH_SIZE_BY_STRATUM = {"marked": 24, "lookalike": 8, "plain": 8}
_HARD_NEGATIVE_PATTERN = re.compile(r"[0-9@]\S*")
_LEARNING_RATE = 0.03
_CHARACTER_DECAY = 0.9
_CHAR_SUBSTITUTES = {
    char: chars
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    for char in chars
}

# Alternative formats for each PII kind, as (pattern, replacement) pairs.
_FORMAT_VARIANTS = {
    "email": [
        ("@", "[at]"),
        ("@", " (at) "),
        (r"\.?[0-9]+", ""),
        (r"@[^.]*\.(?=.*\.)", "@"),
    ],
    "ip": [(r"\.", "[.]")],
    "card": [(r"([0-9]{4})(?=[0-9])", r"\1 "), (r"([0-9]{4})(?=[0-9])", r"\1-")],
    "phone": [
        (r"^\+[0-9]{1,3} ", ""),
        (r"[()]", ""),
        (r"[ ()-]+", "-"),
        (r"[ ()-]+", " "),
    ],
}
# Code fragments, numbers and long words, injected so the model learns that unusual text is not necessarily PII.
_NOISE_TOKENS = (
    'word lengthy überlänge Name AB 7 1999, .x _x -x / ( ) : " && = $ % # * ! |'.split()
)


def train_tagger(
    docs: DataFrame,
    spans_col: str | None = None,
    max_excerpts: int = MAX_EXCERPTS,
    steps: int = STEPS,
    seed: int = 0,
) -> Network:
    """Fit a network on at most ``max_excerpts`` labelled excerpts, sampled from the entire ``text`` column.

    ``spans_col`` names the label column, an array of ``(kind, start, end)``; null means no spans, and unknown kinds are
    ignored. If omitted, labels come from :func:`match_candidates`. Spans are augmented with character substitutions
    and alternative formats. If the data has no spans, the returned network predicts none.
    """
    columns = [sanitise_text().alias("text")]
    if spans_col:
        valid_spans = F.filter(
            spans_col,
            lambda span: span["kind"].isin(*KINDS) & (span["start"] < span["end"]),
        )
        columns.append(valid_spans.alias("spans"))
    excerpts = materialize(
        docs.select(columns).mapInArrow(
            _extract_excerpt_batches, from_arrow_schema(_EXCERPT_SCHEMA)
        )
    )
    limits = {
        stratum: max_excerpts * n // sum(_BATCH_SIZE_BY_STRATUM.values())
        for stratum, n in _BATCH_SIZE_BY_STRATUM.items()
    }
    samples = collect_stratified_samples(
        excerpts.withColumn("lot", F.xxhash64("text", "spans")), limits
    )
    return fit_network(
        {stratum: list(_iter_examples(rows)) for stratum, rows in samples.items()},
        steps,
        seed,
    )


def _iter_examples(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[str, list[Span]]]:
    for row in rows.to_pylist():
        spans = (
            [Span(**span) for span in row["spans"] or ()]
            if "spans" in row
            else match_candidates(row["text"])
        )
        yield row["text"], sorted(spans, key=lambda span: span.start)


def _extract_excerpt_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = [
            row
            for text, spans in _iter_examples(batch)
            if text
            for row in _extract_excerpts(text, spans)
        ]
        yield pa.RecordBatch.from_pylist(rows, _EXCERPT_SCHEMA)


def _extract_excerpts(text: str, spans: list[Span]) -> Iterator[dict]:
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max))

    def find_overlaps(start: int, end: int) -> list[Span]:
        return spans[bisect_right(max_ends, start) : bisect_left(starts, end)]

    centres = {
        "marked": [(span.start + span.end) // 2 for span in spans],
        "lookalike": [
            match.start()
            for match in _HARD_NEGATIVE_PATTERN.finditer(text)
            if not find_overlaps(*match.span())
        ],
        "plain": [len(text) // 2],
    }
    for stratum, positions in centres.items():
        for centre in positions:
            start, end = (
                max(centre - _EXCERPT_LENGTH * 3 // 4, 0),
                centre + _EXCERPT_LENGTH * 3 // 4,
            )
            excerpt_spans = [
                Span(kind, a - start, b - start)
                for kind, a, b in find_overlaps(start, end)
            ]
            yield {"text": text[start:end], "spans": excerpt_spans, "stratum": stratum}


def fit_network(
    examples: dict[str, list[tuple[str, list[Span]]]], steps: int = STEPS, seed: int = 0
) -> Network:
    """Train a network with Adam on mini-batches of ``examples``, which maps each stratum to ``(text, spans)`` pairs."""
    rng = random.Random(seed)
    network = Network.random(np.random.default_rng(seed))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if examples["marked"] else 1):
        batch = [
            x
            for name, n in _BATCH_SIZE_BY_STRATUM.items()
            if examples[name]
            for x in rng.choices(examples[name], k=n)
        ]
        symbols, tags = (
            np.stack(arrays, axis=1)
            for arrays in zip(*(_augment_excerpt(*example, rng) for example in batch))
        )
        _, gradients = network.loss_and_gradients(symbols, tags)
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        lr = (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            clipped = gradient / max(grad_norm, len(batch))
            first_moment += 0.1 * (clipped - first_moment)
            second_moment += 0.01 * (clipped**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)
        network.characters[:] *= _CHARACTER_DECAY
    return network


def _augment_excerpt(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite about half of an excerpt's spans, inject noise, and return the symbols and tags of a random crop."""
    tags, limit = to_tags(spans, len(text)), len(text)
    for kind, start, end in reversed(spans):
        if start >= 0 and end <= limit and rng.random() < 0.5:
            variant = re.sub(
                *rng.choice(_FORMAT_VARIANTS[kind]),
                "".join(_random_similar_char(char, rng) for char in text[start:end]),
            )
            tags = np.concatenate(
                [
                    tags[:start],
                    to_tags([Span(kind, 0, len(variant))], len(variant)),
                    tags[end:],
                ]
            )
            text = text[:start] + variant + text[end:]
        limit = start
    pos = text.find(" ", rng.randrange(len(text)))
    if pos >= 0 and tags[pos] == OUTSIDE:
        noise = " " + "".join(
            _random_similar_char(char, rng)
            for char in "".join(rng.choices(_NOISE_TOKENS, k=rng.randint(1, 5)))
        )
        text, tags = text[:pos] + noise + text[pos:], np.insert(
            tags, pos, to_tags([], len(noise))
        )
    start = rng.randint(0, max(len(text) - _EXCERPT_LENGTH, 0))
    text, tags = (
        text[start : start + _EXCERPT_LENGTH],
        tags[start : start + _EXCERPT_LENGTH],
    )
    return to_symbols(text.ljust(_EXCERPT_LENGTH)), np.append(
        tags, to_tags([], _EXCERPT_LENGTH - len(tags))
    )


def _random_similar_char(char: str, rng: random.Random) -> str:
    return rng.choice(_CHAR_SUBSTITUTES.get(char, char))
