"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer is a sequence of k consecutive tokens. It is a closed syncmer if its first or last s-mer
has the smallest hash of all its s-mers. Selection depends only on the k-mer itself, so a passage
has the same anchors in any document, and an edit affects only the anchors that overlap it. About
2 in every k - s + 1 k-mers are selected, at most k - s positions apart.

A fingerprint is the array of a text's anchors, each with a token `position` and a `hash`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonpanel.llm.columns import let, ngram_hashes, words

# Thai, Lao, Myanmar, Khmer, kana and Han: scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}]"
)


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection parameters. Tokens are words, or single characters in unspaced scripts."""

    k: int = 5
    s: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.s <= self.k - 2:
            raise ValueError("a k-mer must hold at least three inner runs")

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's anchors in order, or one whole-text anchor if too short to have any."""

        def fingerprint_tokens(tokens: Column) -> Column:
            fallback = F.array(_anchor_struct(F.lit(0), F.xxhash64(tokens)))
            syncmers = let(ngram_hashes(tokens, self.s), self._anchors)
            return let(
                syncmers,
                lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(
                    fallback
                ),
            )

        return let(
            words(F.regexp_replace(text, UNSPACED_SCRIPT_PATTERN, " $0 ")),
            fingerprint_tokens,
        )

    def shared_passages(self, left: Column, right: Column) -> Column:
        """Find shared passages: maximal runs of matching anchors at a constant offset.

        Each passage has a `position` in the left text, an `other_position` in the right text and
        a `length`, all in tokens. Together they cover every occurrence of a shared anchor in either
        text. A passage repeated in both is reported per occurrence, not per pair of occurrences.
        """

        def find_passages(pair: Column) -> Column:
            left_anchors = pair["left"]
            right_anchors = pair["right"]

            def build_passage(
                left_idx: Column, right_idx: Column, num_anchors: Column
            ) -> Column:
                position = left_anchors[left_idx]["position"]
                length = (
                    left_anchors[left_idx + num_anchors - 1]["position"]
                    - position
                    + self.k
                )
                return _match_struct(
                    position, right_anchors[right_idx]["position"]
                ).withField("length", length)

            def extend_seeds(seeds: Column) -> Column:
                swapped_seeds = F.transform(
                    seeds, lambda m: _match_struct(m["other_position"], m["position"])
                )
                left_passages = F.transform(
                    _extend_seed_matches(left_anchors, right_anchors, seeds),
                    lambda run: build_passage(run["at"], run["other_at"], run["count"]),
                )
                right_passages = F.transform(
                    _extend_seed_matches(
                        right_anchors, left_anchors, F.sort_array(swapped_seeds)
                    ),
                    lambda run: build_passage(run["other_at"], run["at"], run["count"]),
                )
                return let(
                    F.sort_array(F.concat(left_passages, right_passages)),
                    _deduplicate_sorted,
                )

            return let(
                anchor_matches(
                    _index_anchors(left_anchors), _index_anchors(right_anchors)
                ),
                extend_seeds,
            )

        passages = let(
            F.struct(left.alias("left"), right.alias("right")), find_passages
        )
        return F.when(
            F.arrays_overlap(left["hash"], right["hash"]), passages
        ).otherwise(F.array())

    def _anchors(self, smer_hashes: Column) -> Column:
        """Select the closed syncmers, given the s-mer hash at each token position."""
        last_offset = self.k - self.s

        def is_closed_syncmer(position: Column) -> Column:
            interior_hashes = [smer_hashes[position + i] for i in range(1, last_offset)]
            return F.least(
                smer_hashes[position], smer_hashes[position + last_offset]
            ) <= (
                F.least(*interior_hashes)
                if len(interior_hashes) > 1
                else interior_hashes[0]
            )

        def build_anchor(position: Column) -> Column:
            covering_offsets = [*range(0, last_offset, self.s), last_offset]
            return _anchor_struct(
                position,
                F.xxhash64(*(smer_hashes[position + i] for i in covering_offsets)),
            )

        positions = F.when(
            F.size(smer_hashes) > last_offset,
            F.sequence(F.lit(0), F.size(smer_hashes) - last_offset - 1),
        )
        return F.transform(F.filter(positions, is_closed_syncmer), build_anchor)


DEFAULT_SYNCMER_CONFIG = SyncmerConfig()


def fingerprint_documents(
    documents: DataFrame, config: SyncmerConfig = DEFAULT_SYNCMER_CONFIG
) -> DataFrame:
    """Add a `fingerprint` column computed from each document's full text, without a shuffle.

    Texts with the same tokens have the same fingerprint, as do all null, empty and blank texts.
    """
    return documents.withColumn("fingerprint", config.fingerprint("text"))


def digest(fingerprint: Column) -> Column:
    """Return a 16-character hex digest of a fingerprint."""
    return F.lower(F.lpad(F.hex(F.xxhash64(fingerprint)), 16, "0"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct anchor hashes, from 0 to 1."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    return intersection_size / F.size(F.array_union(left["hash"], right["hash"]))


def anchor_matches(left: Column, right: Column) -> Column:
    """Match every occurrence of a shared anchor, returning (`position`, `other_position`) pairs.

    Occurrences are paired in order, cycling through the side that has fewer. The two arrays are
    merged and sorted by hash so that matching anchors are adjacent.
    """

    def tag_with_side(fingerprint: Column, side: int) -> Column:
        return F.transform(
            fingerprint,
            lambda anchor: F.struct(
                anchor["hash"].alias("hash"),
                F.lit(side).alias("side"),
                anchor["position"].alias("position"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def is_group_start(idx: Column) -> Column:
            current = F.get(merged, idx)
            previous = F.get(merged, idx - 1)
            key_changed = (current["hash"] != previous["hash"]) | (
                current["side"] != previous["side"]
            )
            return F.coalesce(key_changed, F.lit(True))

        def pair_occurrences(
            left_start: Column, right_start: Column, right_end: Column
        ) -> Column:
            def get_position(n: Column, start: Column, end: Column) -> Column:
                return merged[start + n % (end - start)]["position"]

            pair_indices = F.sequence(
                F.lit(0),
                F.greatest(right_start - left_start, right_end - right_start) - 1,
            )
            pairs = F.transform(
                pair_indices,
                lambda n: _match_struct(
                    get_position(n, left_start, right_start),
                    get_position(n, right_start, right_end),
                ),
            )
            return F.when(
                F.get(merged, left_start)["hash"] == F.get(merged, right_start)["hash"],
                pairs,
            )

        def pair_adjacent_groups(group_starts: Column) -> Column:
            return F.transform(
                group_starts,
                lambda start, i: pair_occurrences(
                    start, F.get(group_starts, i + 1), F.get(group_starts, i + 2)
                ),
            )

        group_starts = F.filter(F.sequence(F.lit(0), F.size(merged)), is_group_start)
        return F.sort_array(
            F.flatten(F.array_compact(let(group_starts, pair_adjacent_groups)))
        )

    return let(
        F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        find_matches,
    )


def _extend_seed_matches(
    anchors: Column, other_anchors: Column, seeds: Column
) -> Column:
    """Cover all seeds with runs of `count` matching anchors starting at `at` and `other_at`.

    Seeds are index pairs in ascending order. An anchor covered by the previous run keeps that
    run's offset. Any other seed starts a new run, which is extended in both directions.
    """

    def add_seed(runs: Column, seed: Column) -> Column:
        idx = seed["position"]
        other_idx = seed["other_position"]
        last_run = F.get(runs, F.size(runs) - 1)
        new_run = let(
            _count_matching_anchors(anchors, other_anchors, idx, other_idx, -1),
            lambda num_preceding: F.struct(
                (idx - num_preceding).alias("at"),
                (other_idx - num_preceding).alias("other_at"),
                (
                    num_preceding
                    + 1
                    + _count_matching_anchors(anchors, other_anchors, idx, other_idx, 1)
                ).alias("count"),
            ),
        )
        return F.when(idx < last_run["at"] + last_run["count"], runs).otherwise(
            F.concat(runs, F.array(new_run))
        )

    initial_runs = F.array().cast("array<struct<at: int, other_at: int, count: int>>")
    return F.aggregate(seeds, initial_runs, add_seed)


def _count_matching_anchors(
    anchors: Column,
    other_anchors: Column,
    idx: Column,
    other_idx: Column,
    direction: int,
) -> Column:
    """Count consecutive matching anchors past a matched pair in `direction`, by binary search."""
    offset = other_anchors[other_idx]["position"] - anchors[idx]["position"]

    def matches_at(n: Column) -> Column:
        anchor = F.get(anchors, idx + direction * n)
        other_anchor = F.get(other_anchors, other_idx + direction * n)
        is_match = (anchor["hash"] == other_anchor["hash"]) & (
            anchor["position"] + offset == other_anchor["position"]
        )
        return F.coalesce(is_match, F.lit(False))

    def advance(count: Column, step: Column) -> Column:
        all_match = matches_at(count + step) & F.forall(
            F.sequence(count + 1, count + step), matches_at
        )
        return F.when(all_match, count + step).otherwise(count)

    steps = F.filter(
        F.lit([2**n for n in range(30, -1, -1)]), lambda step: step < F.size(anchors)
    )
    return F.aggregate(steps, F.lit(0), advance)


def _index_anchors(fingerprint: Column) -> Column:
    """Replace each anchor's token position with its array index."""
    return F.transform(
        fingerprint, lambda anchor, idx: _anchor_struct(idx, anchor["hash"])
    )


def _deduplicate_sorted(sorted_items: Column) -> Column:
    return F.filter(
        sorted_items, lambda item, idx: ~item.eqNullSafe(F.get(sorted_items, idx - 1))
    )


def _match_struct(position: Column, other_position: Column) -> Column:
    return F.struct(position.alias("position"), other_position.alias("other_position"))


def _anchor_struct(position: Column, anchor_hash: Column) -> Column:
    return F.struct(position.alias("position"), anchor_hash.alias("hash"))
