"""Detect and remove benchmark contamination in training documents.

The benchmark items' normalised words are indexed in a generalised suffix automaton, which is broadcast. Each
document's words are streamed through it while tracking the longest match length, so documents are read once and
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    RaggedArray,
    annotate,
    lengths_to_offsets,
    to_valid_utf8,
)
from tillhouse.llm.expressions import or_empty, unique_column_name
from tillhouse.llm.suffix_automaton import (
    ROOT,
    UNKNOWN_TOKEN,
    SuffixAutomaton,
    pack_pairs,
    unpack_pairs,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# An automaton needs about 30x the size of its items in memory during construction, and 10x afterwards.
AUTOMATON_BYTES = 1 << 23

_RESULT_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<{}>, spans array<struct<start int, end int>>, "
    "clean_text string"
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies if it spans at least `words` consecutive words or a `coverage` fraction of an item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "a match needs at least one word, and a coverage above 0 and up to 1"
            )

    def window(self, item_words: int) -> int:
        return min(self.words, math.ceil(self.coverage * item_words))


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    text: str = "text",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Match every document against `items`, a table of item_id and text, and add the results as columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The added columns are
    n_words; n_hit, the number of words in qualifying matches; longest_match, the longest such match in words;
    item_ids, the sorted distinct ids of matched items; spans, the matched code point ranges (end exclusive); and
    clean_text, the text with those spans removed, or null if nothing matched. Items with no words match nothing,
    and items with a null id are matched but omitted from item_ids.

    If the item text exceeds `automaton_bytes`, it is split across several automata with identical results. Each
    scans the documents once, and all but the last materialise only their hits, so the corpus is never written
    between passes.
    """
    schema = _RESULT_SCHEMA.format(items.schema["item_id"].dataType.simpleString())
    groups = _item_groups(items, automaton_bytes)
    hits = []
    group = next(groups)
    for next_group in groups:
        results = annotate(
            documents.select(F.col(text).alias("text")),
            "text",
            _Matcher(group, thresholds).findings,
            schema,
        )
        group_hits = results.filter("n_hit > 0").select(
            _digest("text").alias("digest"), "longest_match", "item_ids", "spans"
        )
        hits.append(materialize(group_hits.distinct(), "contamination"))
        group = next_group
    match_fn = _Matcher(group, thresholds).findings
    if not hits:
        return annotate(documents, text, match_fn, schema)
    hits_col = unique_column_name(documents, "earlier")
    prior_hits = (
        F.col(hits_col)[name] for name in ("longest_match", "item_ids", "spans")
    )
    return annotate(
        _with_hits(documents, text, union_by_name(hits), hits_col),
        text,
        match_fn,
        schema,
        *prior_hits,
    ).drop(hits_col)


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_share: float = 0.5,
    text: str = "text",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove matched spans and drop documents whose fraction of matched words exceeds `max_hit_share`.

    The input columns are preserved, and documents with no match are unchanged.
    """
    row_col = unique_column_name(documents, "row")
    packed = documents.select(F.struct("*").alias(row_col))
    results = find_contamination(
        packed, items, thresholds, f"{row_col}.{text}", automaton_bytes
    )
    filtered = results.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    cleaned_row = F.col(row_col).withField(
        text, F.coalesce("clean_text", f"{row_col}.{text}")
    )
    return filtered.select(cleaned_row.alias(row_col)).select(f"{row_col}.*")


def _digest(text: str) -> Column:
    return F.md5(or_empty(text))


def _with_hits(
    documents: DataFrame, text: str, hits: DataFrame, name: str
) -> DataFrame:
    """Aggregate each text's rows in `hits` (at most one per automaton) and join them as the struct column `name`."""
    join_key = unique_column_name(documents, "digest")
    row_hash = unique_column_name(documents, "hash")
    array_cols = ("item_ids", "spans")
    merged_hits = F.struct(
        F.max("longest_match").alias("longest_match"),
        *(F.flatten(F.collect_list(c)).alias(c) for c in array_cols),
    )
    empty_hits = F.struct(
        F.lit(0).alias("longest_match"), *(F.array().alias(c) for c in array_cols)
    )
    text_hits = materialize(
        hits.groupBy(F.col("digest").alias(join_key)).agg(merged_hits.alias(name)),
        "contamination",
    )
    # Salt duplicate texts with a hash of the whole row. Casting to string makes rows with map columns hashable.
    keyed = documents.withColumns(
        {join_key: _digest(text), row_hash: F.hash(F.struct("*").cast("string"))}
    )
    joined = lookup(keyed, text_hits, join_key, row_id=row_hash)
    return joined.withColumn(name, F.coalesce(name, empty_hits)).drop(
        join_key, row_hash
    )


def _item_groups(items: DataFrame, max_bytes: int) -> Iterator[list[tuple[Any, str]]]:
    """Yield the deduplicated items in one or more groups, checking each group's size before collecting it."""
    distinct_items = items.select(
        "item_id", to_valid_utf8("text").alias("text")
    ).distinct()
    pending = [(distinct_items, 0)]
    while pending:
        group, depth = pending.pop()
        count, size_bytes = group.agg(
            F.count("*"), F.sum(F.octet_length("text") + 1)
        ).first()
        if count <= 1 or size_bytes <= max_bytes:
            yield [tuple(item) for item in group.collect()]
        else:
            n_buckets = math.ceil(1.25 * size_bytes / max_bytes)
            bucket = F.pmod(
                F.xxhash64(F.lit(depth), "item_id", "text"), F.lit(n_buckets)
            )
            pending += [
                (group.filter(bucket == bucket_id), depth + 1)
                for bucket_id in range(n_buckets)
            ]


def _word_character(character: str) -> str | None:
    if not character.isascii():
        return character
    return character.lower() if character.isalnum() else None


class _Windows:
    """Index of the item n-grams that qualify as a match. Ids start at 1 in (state, width) order; 0 means no window."""

    def __init__(
        self,
        automaton: SuffixAutomaton,
        items: TokenizedTexts,
        thresholds: MatchThresholds,
    ) -> None:
        item_lengths = np.diff(items.offsets)
        item_indices = np.repeat(
            np.arange(len(item_lengths), dtype=np.int32), item_lengths
        )
        widths = np.array(
            [thresholds.window(length) for length in item_lengths.tolist()], np.int32
        )[item_indices]
        starts = np.flatnonzero(
            np.arange(len(item_indices)) + widths <= items.offsets[item_indices + 1]
        )
        self.narrowest = widths.min(initial=thresholds.words)

        keys = pack_pairs(
            automaton.walk(items.entries, starts, widths[starts]), widths[starts]
        )
        unique_keys, key_counts = np.unique(keys, return_counts=True)
        self._keys = np.append(0, unique_keys)
        self._owners = RaggedArray(
            item_indices[starts[np.argsort(keys)]],
            lengths_to_offsets(np.append(0, key_counts)),
        )

        widest_by_state = np.zeros(len(automaton.links), np.int32)
        np.maximum.at(
            widest_by_state,
            unpack_pairs(self._keys)[0],
            np.arange(len(self._keys), dtype=np.int32),
        )
        ancestors = np.maximum(automaton.links, ROOT)
        while len(
            unresolved := np.flatnonzero(
                (widest_by_state[ancestors] == 0) & (ancestors != ROOT)
            )
        ):
            ancestors[unresolved] = ancestors[ancestors[unresolved]]
        self._widest_above = widest_by_state[ancestors]

    def widest(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the widest window that is a suffix of each match, following suffix links if its state has none."""
        candidates = (
            np.searchsorted(self._keys, pack_pairs(states, lengths), side="right") - 1
        )
        return np.where(
            unpack_pairs(self._keys[candidates])[0] == states,
            candidates,
            self._widest_above[states],
        )

    def widths(self, windows: np.ndarray) -> np.ndarray:
        return unpack_pairs(self._keys[windows])[1]

    def items(self, windows: np.ndarray) -> set[int]:
        """Return the indices of items that have any of these windows, or a shorter window that is a suffix of one."""
        item_indices: set[int] = set()
        while len(windows := np.unique(windows[windows > 0])):
            item_indices.update(self._owners.take(windows).values.tolist())
            states, widths = unpack_pairs(self._keys[windows])
            windows = self.widest(states, widths - 1)
        return item_indices


class _Matcher:
    """Matches texts against a group of items using a suffix automaton and its window index."""

    def __init__(
        self, items: Sequence[tuple[Any, str]], thresholds: MatchThresholds
    ) -> None:
        words = TokenizedTexts.of([text for _, text in items], _word_character)
        self._item_ids = [item_id for item_id, _ in items]
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(
            words.entries[start:stop].tolist()
            for start, stop in pairwise(words.offsets)
        )
        self._windows = _Windows(self._automaton, words, thresholds)

    def findings(self, texts: list[str], *prior_hits: list) -> list[Sequence]:
        """Compute the `_RESULT_SCHEMA` columns, merging in longest matches, item ids and spans from prior passes."""
        words = TokenizedTexts.of(texts, _word_character)
        longest_match, item_ids, spans = prior_hits or (
            [0] * len(texts),
            [[] for _ in texts],
            [[] for _ in texts],
        )
        end_indices, match_lengths, windows = self._hits(words)
        starts = words.starts[end_indices + 1 - self._windows.widths(windows)].tolist()
        ends = (words.starts[end_indices] + words.lengths[end_indices]).tolist()
        for row, (hit_start, hit_stop) in enumerate(
            pairwise(np.searchsorted(end_indices, words.offsets).tolist())
        ):
            if hit_start < hit_stop:
                spans[row] += (
                    {"start": starts[hit], "end": ends[hit]}
                    for hit in range(hit_start, hit_stop)
                )
                longest_match[row] = max(
                    longest_match[row], int(match_lengths[hit_start:hit_stop].max())
                )
                item_ids[row] += (
                    self._item_ids[item]
                    for item in self._windows.items(windows[hit_start:hit_stop])
                )

        n_hit = [0] * len(texts)
        cleaned = [None] * len(texts)
        for row in (row for row, row_spans in enumerate(spans) if row_spans):
            spans[row], item_ids[row] = _merge_spans(spans[row]), sorted(
                set(item_ids[row]) - {None}
            )
            bounds = [
                offset for span in spans[row] for offset in (span["start"], span["end"])
            ]
            words_before = np.searchsorted(
                words.starts[words.offsets[row] : words.offsets[row + 1]], bounds
            )
            n_hit[row] = int((words_before[1::2] - words_before[::2]).sum())
            cleaned[row] = "".join(
                texts[row][start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None])
            )
        return [np.diff(words.offsets), n_hit, longest_match, item_ids, spans, cleaned]

    def _hits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, longest match length and widest window for each word that ends a window."""
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(UNKNOWN_TOKEN)
            .to_numpy()
        )
        positions, tokens = self._known_runs(token_ids[words.entries], words.offsets)
        states, match_lengths = self._automaton.stream(tokens)
        hit_indices = np.flatnonzero(match_lengths >= self._windows.narrowest)
        windows = self._windows.widest(states[hit_indices], match_lengths[hit_indices])
        hit_indices = hit_indices[windows > 0]
        return positions[hit_indices], match_lengths[hit_indices], windows[windows > 0]

    def _known_runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and tokens of in-vocabulary runs that are long enough to contain a window.

        Each run is terminated by an unknown token. Out-of-vocabulary words reset the automaton to its root, so
        streaming only these runs misses no matches.
        """
        is_text_start = np.zeros(len(tokens) + 1, bool)
        is_text_start[offsets] = True
        is_known = np.concatenate([[False], tokens != UNKNOWN_TOKEN, [False]])
        run_starts = np.flatnonzero(is_known[1:] & (is_text_start | ~is_known[:-1]))
        run_lengths = (
            np.flatnonzero(is_known[:-1] & (is_text_start | ~is_known[1:])) - run_starts
        )
        is_long_enough = run_lengths >= self._windows.narrowest
        bounds = lengths_to_offsets(run_lengths[is_long_enough] + 1)
        positions = np.repeat(
            run_starts[is_long_enough] - bounds[:-1], np.diff(bounds)
        ) + np.arange(bounds[-1])
        run_tokens = np.append(tokens, UNKNOWN_TOKEN)[positions]
        run_tokens[bounds[1:] - 1] = UNKNOWN_TOKEN
        return positions, run_tokens


def _merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] < merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged
