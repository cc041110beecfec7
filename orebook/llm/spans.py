"""Labelled text span detection, shared by the PII and secret scanners."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from orebook.llm.batches import map_texts

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,is_base:boolean>>"

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "is_base": pa.bool_(),
}

# (kind, start, end), with offsets in code points and an exclusive end.
SpanMatch = tuple[str, int, int]


class SpanDetector(NamedTuple):
    """A `find` function and its prefilter. `is_base` marks spans that come from plain patterns.

    `hint` is an RE2 prefilter that must match every text in which `find` could succeed. It runs on
    whole batches, so most texts are never converted to Python strings.
    """

    hint: str
    find: Callable[[str], Iterable[SpanMatch]]
    is_base: bool


def find_spans(
    text: Column | str, detectors: Sequence[SpanDetector], kinds: Sequence[str]
) -> Column:
    """Return the spans from all `detectors`, sorted by start and then in `kinds` order.

    Base spans are always kept. Other spans are dropped if they are contained in a base span.
    """
    return map_texts(text, partial(_find_spans_batch, detectors, kinds), SPANS_TYPE)


def _find_spans_batch(
    detectors: Sequence[SpanDetector], kinds: Sequence[str], texts: pa.Array
) -> pa.Array:
    spans = [[] for _ in range(len(texts))]
    for detector in detectors:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).to_pylist():
            spans[row] += [
                (*match, detector.is_base)
                for match in detector.find(texts[row].as_py())
            ]
    sorted_spans = [
        sorted(
            _drop_covered_spans(row_spans),
            key=lambda span: (span[1], kinds.index(span[0]), span[2]),
        )
        for row_spans in spans
    ]
    return pa.array(sorted_spans, pa.list_(pa.struct(_SPAN_FIELDS)))


def _drop_covered_spans(spans: list[tuple[str, int, int, bool]]) -> Iterable[tuple]:
    max_base_end = 0
    for span in sorted(spans, key=lambda span: (span[1], not span[3])):
        _, _, end, is_base = span
        if is_base:
            max_base_end = max(max_base_end, end)
        if is_base or end > max_base_end:
            yield span
