"""Canonical, length-limited Huffman coding of token ids, vectorized across documents."""

from functools import cached_property

import numpy as np

from postroom.llm.batches import offsets, positions_within_groups

# A code must fit in a 32-bit window when it starts at any bit offset within a byte.
MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits`. Unused ids get length 0.

    Uses the package-merge algorithm. Each level pairs the previous level's items into packages and
    merges them with the leaves (token ids) by weight. An id's code length is the number of levels
    at which the minimum-weight selection includes it.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_frequency]
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(weights) - 2
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanBlockCodec:
    """A canonical Huffman codec that assigns codes in order of code length, then token id.

    Documents are byte-aligned and written most significant bit first. A document's *checkpoints*
    are the bit offsets of every `block_tokens`-th token, so blocks can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_tokens = block_tokens
        self._width = int(self.lengths.max(initial=1))

    def _canonical_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the used ids in code order and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each token id, left-aligned in a uint64."""
        ids, range_sizes = self._canonical_ranges()
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = offsets(range_sizes)[:-1].astype(np.uint64) << (64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each `_width`-bit pattern to its first id and code length."""
        ids, range_sizes = self._canonical_ranges()
        entries = np.repeat(
            (ids << _LENGTH_BITS | self.lengths[ids]).astype(np.int32), range_sizes
        )
        return np.pad(entries, (0, (1 << self._width) - len(entries)))

    def blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of blocks (and checkpoints) per document, given its token count."""
        return -(-n_tokens // self.block_tokens)

    def encode(
        self, ids: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Encode concatenated documents and return the bytes, document sizes and checkpoints."""
        if not len(ids):
            return b"", np.zeros_like(n_tokens), np.zeros(0, np.int64)
        bit_offsets = offsets(self.lengths[ids])
        doc_offsets = offsets(n_tokens)
        sizes = (np.diff(bit_offsets[doc_offsets]) + 7) // 8
        n_blocks = self.blocks(n_tokens)
        doc_starts = np.repeat(doc_offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[
                doc_starts + positions_within_groups(n_blocks) * self.block_tokens
            ]
            - bit_offsets[doc_starts]
        )

        # OR together codes that start in the same 32-bit word, carrying overflow into the next word.
        bit_pos = bit_offsets[:-1] + np.repeat(
            (8 * offsets(sizes) - bit_offsets[doc_offsets])[:-1], n_tokens
        )
        word_indices = bit_pos >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_pos & 31).view(np.uint64), group_starts
        )
        words = np.zeros(word_indices[-1] + 2, np.uint32)
        words[word_indices[group_starts]] = word_pairs >> 32
        words[word_indices[group_starts] + 1] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes()[: sizes.sum()], sizes, checkpoints

    def decode(
        self,
        content: bytes,
        sizes: np.ndarray,
        checkpoints: np.ndarray,
        n_tokens: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode`, vectorized across blocks with one table lookup per id."""
        n_blocks = self.blocks(n_tokens)
        bit_pos = checkpoints + np.repeat(8 * offsets(sizes)[:-1], n_blocks)
        remaining = (
            np.repeat(n_tokens, n_blocks)
            - positions_within_groups(n_blocks) * self.block_tokens
        )
        n_steps = min(self.block_tokens, int(remaining.max(initial=0)))
        strided_view = np.ndarray(
            len(content) + 1, ">u4", content + bytes(4), strides=1
        )
        lookahead = strided_view.astype(np.uint32)
        entries = np.empty((n_steps, len(bit_pos)), np.int32)
        for step in range(n_steps):
            window = lookahead.take(bit_pos >> 3, mode="clip") << (bit_pos & 7).astype(
                np.uint32
            )
            entries[step] = self._table.take(window >> (32 - self._width))
            bit_pos += entries[step] & ((1 << _LENGTH_BITS) - 1)
        return entries.T[np.arange(n_steps) < remaining[:, None]] >> _LENGTH_BITS
