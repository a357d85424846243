"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using native column expressions.

Every n-gram of `gram` words is hashed, and the minimum of every `window` consecutive hashes is selected along with its
position. Selection depends only on the window, so two texts that share `gram + window - 1` consecutive words are
guaranteed to share a selected hash, whose positions locate the match. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import to_column
from tillhouse.llm.expressions import let, or_empty, prefix_scan, sliding_reduce

# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
_MAX_POSITION = (1 << 31) - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Matches shorter than `gram` words are ignored, and those of `guarantee` words or more are always found."""

    gram: int = 5
    window: int = 4

    def __post_init__(self) -> None:
        if not (1 <= self.gram <= 32 and self.window >= 1):
            raise ValueError("a gram has 1 to 32 words, and a window at least one gram")

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def gram_hashes(self, text: Column | str) -> Column:
        """Return the rolling hash of each n-gram of `gram` words, ignoring case and punctuation.

        The hash is a polynomial over GF(2) in the words' XXH64 hashes: a shift and an XOR add a word, and another
        XOR removes it. Here, each step adds the next word at all positions at once.
        """
        words = F.regexp_extract_all(F.lower(or_empty(text)), F.lit(_WORD_PATTERN), 0)
        return sliding_reduce(
            F.transform(words, lambda word: F.xxhash64(word)),
            self.gram,
            lambda acc, word_hash: F.coalesce(
                F.shiftleft(acc, 1).bitwiseXOR(word_hash), acc
            ),
        )

    def select(self, hashes: Column) -> Column:
        """Select each window's rightmost minimum, deduplicated, as struct<hashes array<long>, positions array<int>>.

        Hashes are compared by their upper 33 bits. The lower 31 bits hold the inverted position, so a single
        minimum over longs both finds the smallest hash and breaks ties.
        """

        def select_minima(ngram_hashes: Column) -> Column:
            sort_keys = F.transform(
                ngram_hashes,
                lambda ngram_hash, pos: ngram_hash.bitwiseOR(_MAX_POSITION) - pos,
            )
            minima = F.array_distinct(sliding_reduce(sort_keys, self.window, F.least))
            return let(
                F.transform(
                    minima,
                    lambda key: F.bitwise_not(key)
                    .bitwiseAND(_MAX_POSITION)
                    .cast("int"),
                ),
                lambda positions: F.struct(
                    F.transform(positions, lambda pos: ngram_hashes[pos]).alias(
                        "hashes"
                    ),
                    positions.alias("positions"),
                ),
            )

        return let(hashes, select_minima)

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's selected hashes and their 0-based word offsets, in ascending order of offset.

        A text shorter than an n-gram is treated as one n-gram, and one shorter than a window as one window. A null
        text, or one with no words, has an empty fingerprint.
        """
        return self.select(self.gram_hashes(text))


def with_fingerprints(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Add the fingerprint of each row's text as `output_col`."""
    return documents.withColumn(output_col, winnowing.fingerprint(text_col))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    left_hashes = to_column(left)["hashes"]
    right_hashes = to_column(right)["hashes"]
    intersection_size = F.size(F.array_intersect(left_hashes, right_hashes))
    union_size = F.size(F.array_union(left_hashes, right_hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matched_positions(left: Column | str, right: Column | str) -> Column:
    """Return the sorted positions in the left text of selected hashes that also occur in the right fingerprint."""
    left_fingerprint = to_column(left)
    right_fingerprint = to_column(right)

    def make_entry(ngram_hash: Column, position: Column) -> Column:
        return F.struct(ngram_hash.alias("hash"), position.alias("position"))

    def filter_matches(entries: Column) -> Column:
        """Keep left entries that match the preceding right hash. For equal hashes, right entries sort first."""
        right_hashes = F.transform(
            entries, lambda entry: F.when(entry["position"] < 0, entry["hash"])
        )
        return let(
            prefix_scan(right_hashes, F.greatest),
            lambda running_max: F.filter(
                entries,
                lambda entry, i: (entry["position"] >= 0)
                & (running_max[i] == entry["hash"]),
            ),
        )

    all_entries = F.concat(
        F.zip_with(
            left_fingerprint["hashes"], left_fingerprint["positions"], make_entry
        ),
        F.transform(
            right_fingerprint["hashes"],
            lambda ngram_hash: make_entry(ngram_hash, F.lit(-1)),
        ),
    )
    return F.sort_array(let(F.sort_array(all_entries), filter_matches)["position"])


def as_text(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated `position:hash` entries, with hexadecimal hashes."""
    column = to_column(fingerprint)
    entries = F.zip_with(
        column["positions"],
        column["hashes"],
        lambda pos, ngram_hash: F.concat_ws(":", pos, F.hex(ngram_hash)),
    )
    return F.array_join(entries, ",")
