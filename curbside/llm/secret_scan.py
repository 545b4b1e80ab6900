"""Detect credentials in text using regex rules and formats inferred from examples.

The rules match values assigned to sensitive names and well-known credential patterns. Automata
learned from labelled credentials also detect such strings without any surrounding context: each
candidate is scored by its likelihood ratio under a format versus a background model of the corpus.

A candidate is any substring over a format's alphabet that is at least as long as its shortest
example and does not split a token. It can therefore contain dots while excluding an adjacent full
stop or ``name=`` prefix.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import bounded_sample, read_texts
from curbside.llm.format_automata import FormatAutomaton
from curbside.llm.tasks import (
    Batches,
    Columns,
    annotate,
    map_tasks,
    slices,
    sum_over_tasks,
)
from curbside.llm.words import to_utf8_buffer
from curbside.session import cached

LEARNT_KIND = "format"
_TOKEN_SYMBOLS = frozenset(string.ascii_letters + string.digits + "+/_-")
_SPACE = ord(" ")


@dataclass(frozen=True)
class SecretRule:
    """A regex rule: leftmost non-overlapping matches whose ``group`` has length >= ``shortest``."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match[str]]]:
        """Yield (row index, match) pairs, using Arrow to prefilter to the few matching texts."""
        regex = re.compile(self.pattern, re.ASCII)
        has_match = pc.match_substring_regex(texts, self.pattern).fill_null(False)
        for row in pc.indices_nonzero(has_match).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                if len(match[self.group]) >= self.shortest:
                    yield row, match


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class SecretFormatModel:
    """One automaton per credential kind, and a background model of log2 P(byte | previous byte)."""

    automata: Mapping[str, FormatAutomaton]
    background: np.ndarray

    def runs(self, texts: pa.Array) -> Iterator[tuple[int, re.Match[str]]]:
        """Yield (row index, match) for each run of symbols that could contain a candidate."""
        if not self.automata:
            return iter(())
        symbols = _TOKEN_SYMBOLS.union(
            *(dfa.alphabet for dfa in self.automata.values())
        )
        min_length = min(dfa.shortest_example for dfa in self.automata.values())
        char_class = "".join(
            rf"\x{ord(x):02x}" if x.isascii() else x for x in sorted(symbols)
        )
        # Arrow rejects large repetition counts, so the rule checks the full length instead.
        pattern = f"[{char_class}]{{{min(min_length, 64)},}}"
        return SecretRule(LEARNT_KIND, pattern, shortest=min_length).matches(texts)

    def spans(self, run: str, min_score: float) -> list[tuple[int, int]]:
        """Return the candidate spans with a log-likelihood ratio of at least ``min_score`` bits.

        Overlaps are resolved in favour of the highest score, then the remaining text is rescanned.
        """
        selected = []
        covered = bytearray(len(run))
        background = self._as_ordinary_text(run)
        while candidates := [
            (score, start, end)
            for automaton in self.automata.values()
            if len(run) >= automaton.shortest_example
            for score, start, end in _candidates(automaton, run, covered, *background)
            if score >= min_score
        ]:
            for _, start, end in sorted(candidates, reverse=True):
                if covered.find(1, start, end) < 0:
                    covered[start:end] = b"\1" * (end - start)
                    selected.append((start, end))
        return selected

    def _as_ordinary_text(self, run: str) -> tuple[list[float], list[float]]:
        """Return start and end scores for each symbol under the background model.

        Symbols i to j, surrounded by spaces, have the log2 probability
        ``start_scores[i] + end_scores[j]``.
        """
        codes = np.frombuffer(run.encode().lower(), np.uint8)
        cumulative = np.append(0, self.background[codes[:-1], codes[1:]].cumsum())
        is_leading = codes & 0xC0 != 0x80
        start_scores = (self.background[_SPACE, codes] - cumulative)[is_leading]
        end_scores = (self.background[codes, _SPACE] + cumulative)[
            np.append(is_leading[1:], True)
        ]
        return start_scores.tolist(), end_scores.tolist()


def _candidates(
    automaton: FormatAutomaton,
    run: str,
    covered: bytearray,
    start_scores: list[float],
    end_scores: list[float],
) -> Iterator[tuple[float, int, int]]:
    """Yield the best (score, start, end) per end position, excluding ``covered`` symbols.

    Paths in the same state are merged once they reach the minimum length, so a single pass scores
    all candidates.
    """

    def is_boundary(symbol: str, neighbour: str) -> bool:
        if symbol in _TOKEN_SYMBOLS:
            return neighbour not in _TOKEN_SYMBOLS
        return symbol in automaton.edge_symbols

    paths: dict[tuple[int, int], tuple[float, int]] = {}
    for pos, symbol in enumerate(run):
        if is_boundary(symbol, run[pos - 1 : pos]):
            paths[0, automaton.shortest_example] = (-start_scores[pos], pos)
        prev_paths, paths = paths, {}
        for (state, remaining), (score, start) in prev_paths.items():
            if symbol in automaton.moves[state] and not covered[pos]:
                log_prob, next_state = automaton.moves[state][symbol]
                key = (next_state, max(remaining - 1, 0))
                path = (score + log_prob, start)
                paths[key] = max(paths.get(key, path), path)
        if paths and is_boundary(symbol, run[pos + 1 : pos + 2]):
            completed = [
                (score + automaton.log2_stop(state) - end_scores[pos], start, pos + 1)
                for (state, remaining), (score, start) in paths.items()
                if not remaining
            ]
            if completed:
                yield max(completed)


def label_with_rules(docs: DataFrame) -> DataFrame:
    """Extract the ``kind`` and ``value`` of every rule match for use as training examples."""

    def extract_matches(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches):
            for rule in RULES:
                values = [match[rule.group] for _, match in rule.matches(batch["text"])]
                yield [[rule.kind] * len(values), values]

    return map_tasks(docs.select("text"), extract_matches, "kind string, value string")


def learn_formats(
    credentials: DataFrame, docs: DataFrame, examples_per_kind: int = 2000
) -> SecretFormatModel:
    """Infer a format for each ``kind`` from at most ``examples_per_kind`` distinct ``value``s.

    Examples are sampled by hash, regardless of length; rows with a null or an empty value are
    dropped. The background model is fitted on case-insensitive byte bigram counts of all ``docs``.
    """

    def count_bigrams(counts: np.ndarray, batches: Batches) -> None:
        for batch in slices(batches):
            data = b" " + to_utf8_buffer(batch["text"])[0].lower()
            bigrams = np.ndarray(len(data) - 1, ">u2", data, strides=1)
            counts += np.bincount(bigrams, minlength=counts.size).reshape(counts.shape)

    non_null = credentials.select("kind", "value").dropna()
    with cached(non_null.filter(F.length("value") > 0).distinct()) as deduped:
        automata = {}
        for (kind,) in deduped.select("kind").distinct().collect():
            sample = bounded_sample(
                deduped.filter(deduped.kind == kind), examples_per_kind, "value"
            )
            automata[kind] = FormatAutomaton.infer(
                [row.value for row in sample.collect()]
            )

    bigram_counts = sum_over_tasks(docs.select("text"), count_bigrams, (256, 256)) + 0.5
    background = np.log2(bigram_counts / bigram_counts.sum(axis=1, keepdims=True))
    return SecretFormatModel(automata, background)


def find_secrets(
    docs: DataFrame, model: SecretFormatModel, min_score: float = 20.0
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, by start and then by kind.

    Offsets are zero-based code points, with an exclusive end. Spans from ``RULES`` cover the whole
    match and may overlap across kinds. A candidate they do not fully cover is added with the kind
    ``format`` if it scores at least ``min_score`` bits (by default, odds of a million to one). Null
    and empty texts have no secrets. Rows are scanned independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(batch.num_rows)]
        covered: dict[int, np.ndarray] = {}
        for rule in RULES:
            for row, match in rule.matches(batch["text"]):
                if row not in covered:
                    covered[row] = np.zeros(len(match.string), bool)
                covered[row][slice(*match.span())] = True
                spans[row].append((rule.kind, *match.span()))
        find_spans = cache(broadcast_model.value.spans)
        for row, run in broadcast_model.value.runs(batch["text"]):
            for span in find_spans(run[0], min_score):
                start, end = (run.start() + offset for offset in span)
                if row not in covered or not covered[row][start:end].all():
                    spans[row].append((LEARNT_KIND, start, end))
        return [[sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]]

    return annotate(
        docs, scan_batch, "secrets array<struct<kind: string, start: long, end: long>>"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, using the rules and formats learned from their matches."""

    def serialize_spans(spans: Column) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(strings, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_texts(spark, data_dir)
    kinds = [rule.kind for rule in RULES]
    return find_secrets(docs, learn_formats(label_with_rules(docs), docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(LEARNT_KIND)).cast("long").alias(f"n_{LEARNT_KIND}"),
    )
