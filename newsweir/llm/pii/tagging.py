"""PII detection and masking for full documents.

The network scores the whole text in overlapping windows, and each window is decoded. Consecutive windows that contain
spans are merged: each position takes its scores from the window where it has the most context, and the merged run is
decoded again as one sequence. A span can therefore cross any number of windows and is reported only once.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from newsweir.llm.arrays import run_offsets, change_mask, run_ids, concat_ranges
from newsweir.llm.pii.crf import best_path_has_span, viterbi_decode, to_spans
from newsweir.llm.pii.network import Network, to_symbols
from newsweir.llm.pii.rules import KINDS, Span, match_rules
from newsweir.llm.texts import map_texts

STRIDE = 400
MARGIN = 24

_WINDOW = STRIDE + 2 * MARGIN
_WINDOW_BATCH_SIZE = 1024
# The minimal pattern that a span of each kind must contain, regardless of formatting.
_REQUIRED_PATTERNS = {
    "email": r".(@|\Wat\W).",
    "ip": r"(\d\D*){4}",
    "card": r"(\d\D*){12}",
    "phone": r"(\d\D*){7}",
}
_REST_OF_WORD = re.compile(r"((?<=\w)(\.?\w)+)?", re.ASCII)
_DETECTED_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


def detect_pii(docs: DataFrame, network: Network) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end, by_rule) for each row, with spans sorted by kind and start.

    Offsets are in code points and ``end`` is exclusive. All rule matches are kept, and predicted spans are added only
    if they overlap none of them. Null or empty texts have no spans. Rows are processed independently, so ids may be
    null or duplicated. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    detect = partial(_detect_spans, network=network)
    return map_texts(
        docs.select("doc_id", "text"),
        detect,
        "spans",
        from_arrow_type(_DETECTED_SPANS_TYPE).simpleString(),
    )


def mask_pii(
    docs: DataFrame, network: Network, placeholder: str = "<{kind}>"
) -> DataFrame:
    """Return ``docs`` with each span from :func:`detect_pii` replaced by the ``placeholder`` for its kind.

    Overlapping spans are merged into one placeholder, using the earliest span's kind (the longest on ties). Null and
    empty texts are unchanged. Texts are never truncated or shuffled. Duplicate rows and all other columns are
    preserved, so a length column is not recomputed. Empty input gives empty output.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        detections = zip(texts.to_pylist(), _detect_spans(texts, network).to_pylist())
        return pa.array(
            [_replace_spans(text, spans, placeholder) for text, spans in detections],
            pa.string(),
        )

    row_without_text = (
        F.struct("*").withField("text", F.when(F.isnotnull("text"), "")).alias("row")
    )
    masked = map_texts(
        docs.select(row_without_text, "text"), mask_batch, "masked", "string"
    )
    return masked.select(
        F.col("row").withField("text", F.concat("row.text", "masked")).alias("row")
    ).select("row.*")


def _replace_spans(text: str, spans: list[dict], placeholder: str) -> str:
    parts, prev_end = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= prev_end:
            parts += [
                text[prev_end : span["start"]],
                placeholder.format(kind=span["kind"]),
            ]
        prev_end = max(prev_end, span["end"])
    return "".join([*parts, text[prev_end:]])


def _detect_spans(column: pa.Array, network: Network) -> pa.Array:
    texts, results = column.to_pylist(), []
    for text, predicted_spans in zip(texts, tag_texts(texts, network)):
        rule_spans, rule_mask = match_rules(text), np.zeros(len(text), bool)
        for _, start, end in rule_spans:
            rule_mask[start:end] = True
        spans = [(*span, True) for span in rule_spans]
        spans += [
            (*span, False)
            for span in predicted_spans
            if not rule_mask[span.start : span.end].any()
        ]
        results.append(sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1])))
    return pa.array(results, _DETECTED_SPANS_TYPE)


def tag_texts(texts: list[str], network: Network) -> list[list[Span]]:
    """Return the spans predicted by the network for each text."""
    n_windows = np.array([-(-len(text) // STRIDE) for text in texts], np.int64)
    widths = n_windows * STRIDE + 2 * MARGIN
    symbols = to_symbols(
        "".join(
            (" " * MARGIN + text).ljust(width) for text, width in zip(texts, widths)
        )
    )
    text_ids = run_ids(n_windows)
    window_numbers = concat_ranges(0, n_windows)
    starts = run_offsets(widths)[text_ids] + window_numbers * STRIDE

    emissions_by_window = {}
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        windows = sliding_window_view(symbols, _WINDOW)[
            starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        ]
        emissions = network.emissions(windows.T.astype(np.intp, order="C"))
        for i in np.flatnonzero(best_path_has_span(emissions, network.transitions)):
            emissions_by_window[batch_start + i] = emissions[:, :, i].copy()

    spans = [[] for _ in texts]
    for window, tags in _decode_consecutive_windows(
        emissions_by_window, text_ids, network.transitions
    ):
        offset, text = (
            int(window_numbers[window]) * STRIDE - MARGIN,
            texts[text_ids[window]],
        )
        for kind, start, end in to_spans(tags):
            # Drop spans entirely within a margin: the adjacent window had more context there and predicted none.
            overlaps_core = end > MARGIN and start < len(tags) - MARGIN
            start = max(start + offset, 0)
            end = min(end + offset, len(text))
            if overlaps_core and re.search(_REQUIRED_PATTERNS[kind], text[start:end]):
                spans[text_ids[window]].append(Span(kind, start, end))
    return [
        list(_expand_to_word_boundaries(text, text_spans))
        for text, text_spans in zip(texts, spans)
    ]


def _expand_to_word_boundaries(text: str, spans: list[Span]) -> Iterator[Span]:
    """Expand sorted spans to cover whole words and dotted names, since a partially masked address still leaks PII."""
    reversed_text = text[::-1] if spans else ""
    prev_end = 0
    for kind, start, end in spans:
        if start >= prev_end:
            start = max(
                len(text) - _REST_OF_WORD.match(reversed_text, len(text) - start).end(),
                prev_end,
            )
            prev_end = _REST_OF_WORD.match(text, end).end()
            yield Span(kind, start, prev_end)


def _decode_consecutive_windows(
    emissions: dict[int, np.ndarray], text_ids: np.ndarray, transitions: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the first window index and decoded tags for each run of consecutive windows, batching runs by length."""
    windows = np.array(list(emissions), np.int64)
    runs_by_length = defaultdict(dict)
    run_starts = np.flatnonzero(
        change_mask(windows - np.arange(len(windows)), text_ids[windows])
    )
    for run in np.split(windows, run_starts)[1:]:
        core_emissions = [emissions[window][MARGIN:-MARGIN] for window in run]
        parts = [
            emissions[run[0]][:MARGIN],
            *core_emissions,
            emissions[run[-1]][-MARGIN:],
        ]
        runs_by_length[len(run)][run[0]] = np.concatenate(parts)
    for runs in runs_by_length.values():
        yield from zip(
            runs, viterbi_decode(np.stack(list(runs.values()), axis=2), transitions).T
        )
