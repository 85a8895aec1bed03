"""Shortest-pack-first histogram packing (SPFHP).

Implements the algorithm from Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). It works
on a length histogram and represents all sequences with the same layout as one pattern with a count, so time and
memory depend on the sequence length rather than the corpus size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

SLOT_COLUMNS = """
    chunk_length long, first_rank long, sequences long, skip long, length long,
    first_sequence long, offset long, sequence_length long"""


class Part(NamedTuple):
    """A slice of ``length`` tokens at offset ``skip`` in each chunk of ``chunk_length``, starting at ``first_rank``."""

    length: int
    chunk_length: int
    first_rank: int = 0
    skip: int = 0

    def after(self, num_chunks: int) -> Part:
        return self._replace(first_rank=self.first_rank + num_chunks)


class PackPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``length`` tokens. Sequence n uses the n-th chunk of each part."""

    length: int
    parts: tuple[Part, ...]
    count: int

    def after(self, num_sequences: int) -> PackPattern:
        return PackPattern(
            self.length,
            tuple(part.after(num_sequences) for part in self.parts),
            self.count - num_sequences,
        )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[PackPattern]:
    """Assign each chunk in ``histogram`` (length: count) to the shortest pack, longest chunks first.

    A chunk that does not fit opens a new pack, provided the overall padding fraction stays within ``max_padding``.
    Otherwise the chunk is split to fill the shortest pack and its remainder is requeued.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    pack_budget = max(
        -(-total_tokens // capacity), int(total_tokens / (capacity * (1 - max_padding)))
    )
    queue = sorted(
        (-length, Part(length, length), count) for length, count in histogram.items()
    )
    packs: list[PackPattern] = []
    while queue:
        _, part, count = heapq.heappop(queue)
        if pack_budget and (not packs or packs[0].length + part.length > capacity):
            pack = PackPattern(0, (), min(count, pack_budget))
            pack_budget -= pack.count
        else:
            pack = heapq.heappop(packs)
        num_packed = min(count, pack.count)
        fit_length = min(part.length, capacity - pack.length)
        heapq.heappush(
            packs,
            PackPattern(
                pack.length + fit_length,
                (*pack.parts, part._replace(length=fit_length)),
                num_packed,
            ),
        )
        if num_packed < pack.count:
            heapq.heappush(packs, pack.after(num_packed))
        if num_packed < count:
            heapq.heappush(
                queue, (-part.length, part.after(num_packed), count - num_packed)
            )
        if fit_length < part.length:
            remainder = part._replace(
                length=part.length - fit_length, skip=part.skip + fit_length
            )
            heapq.heappush(queue, (-remainder.length, remainder, num_packed))
    return sorted(packs, reverse=True)


def slots(patterns: list[PackPattern]) -> Iterator[dict]:
    """Yield one ``SLOT_COLUMNS`` record per part of each pattern. Sequences are numbered from 0."""
    first_sequence = 0
    for pattern in patterns:
        base_record = {
            "sequences": pattern.count,
            "first_sequence": first_sequence,
            "sequence_length": pattern.length,
        }
        offset = 0
        for part in pattern.parts:
            yield {**part._asdict(), **base_record, "offset": offset}
            offset += part.length
        first_sequence += pattern.count
