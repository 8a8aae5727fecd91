"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one partition of the suffixes.

Both phases are vectorised across all groups with NumPy to avoid a per-group Python loop.
"""

import numpy as np

from tabloom.llm.arrays import distinct, to_uint64_words

SHALLOW_DEPTH = 32
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def build_suffix_array(
    suffixes: np.ndarray, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of equal-length byte rows.

    Multikey quicksort sorts by the first ``shallow_depth`` bytes, and blind tries break the
    remaining ties. Each LCP value counts the leading bytes shared with the previous sorted row.
    """
    shuffled = np.random.default_rng(0).permutation(len(suffixes))
    ranks = _multikey_quicksort(to_uint64_words(suffixes[:, :shallow_depth]), shuffled)
    tied = shuffled[np.bincount(ranks)[ranks[shuffled]] > 1]
    if len(tied) and suffixes.shape[1] > shallow_depth:
        ranks[tied] += _BlindTries(suffixes[tied, shallow_depth:], ranks[tied]).ranks()

    order = np.argsort(ranks)
    lcp = np.zeros(len(order), np.int64)
    sorted_suffixes = suffixes[order]
    lcp[1:] = _first_different_bit(sorted_suffixes[:-1], sorted_suffixes[1:]) // 8
    return order, lcp


def _multikey_quicksort(words: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Return each row's rank, defined as the number of strictly smaller rows.

    Rows with the same current rank form a group. Each pass partitions every group three ways,
    using one member's current word as the pivot. Only the equal partition advances to the next word.
    """
    ranks = np.zeros(len(words), np.int64)
    pivots = np.zeros(len(words), np.uint64)
    depth = np.zeros(len(active), np.int64)
    while len(active):
        group, word = ranks[active], words[active, depth]
        pivots[group] = word
        is_equal = word == pivots[group]
        is_greater = word > pivots[group]
        partition = 3 * group + is_equal + 2 * is_greater
        sizes = np.bincount(partition, minlength=3 * group.max() + 3)
        offset = (is_equal | is_greater) * sizes[3 * group] + is_greater * sizes[
            3 * group + 1
        ]
        ranks[active] = group + offset
        depth += is_equal
        is_active = (sizes[partition] > 1) & (depth < words.shape[1])
        active = active[is_active]
        depth = depth[is_active]
    return ranks


def _first_different_bit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the first differing bit position per row pair, or the bit length if they are equal."""
    rows = np.arange(len(left))
    byte_idx = (left != right).argmax(axis=1)
    difference = left[rows, byte_idx] ^ right[rows, byte_idx]
    return np.where(
        difference > 0, 8 * byte_idx + _LEADING_ZEROS[difference], 8 * left.shape[1]
    )


class _BlindTries:
    """One binary blind trie per group of strings. Each node stores only its branching bit position.

    String ``i`` is leaf ``i``, and inserting it creates internal node ``n + i``. A node's edges are
    ``2 * node`` and ``2 * node + 1``. An edge of each trie's first leaf points to the trie's root.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray):
        n, self.end = len(strings), 8 * strings.shape[1]
        self.strings = strings
        self.founders, trie_ids = distinct(groups)
        self.top_edge = 2 * self.founders[trie_ids]
        self.branch_bit = np.full(2 * n, self.end)
        self.target = np.zeros(4 * n, np.int64)
        self.target[2 * self.founders] = self.founders
        self.leaf = np.arange(n)

        pending = np.delete(np.arange(n), self.founders)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank in its trie: the number of leaves to the left of its leaf."""
        levels, nodes = [], self.target[2 * self.founders]
        while len(nodes := nodes[nodes >= len(self.strings)]):
            levels.append((nodes, self.target[2 * nodes], self.target[2 * nodes + 1]))
            nodes = np.concatenate(levels[-1][1:])
        leaf_counts = np.ones_like(self.branch_bit)
        offsets = np.zeros_like(self.branch_bit)
        for nodes, left, right in reversed(levels):
            leaf_counts[nodes] = leaf_counts[left] + leaf_counts[right]
        for nodes, left, right in levels:
            offsets[left], offsets[right] = (
                offsets[nodes],
                offsets[nodes] + leaf_counts[left],
            )
        return offsets[self.leaf]

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Insert one ``pending`` string per target edge and return those still pending.

        A blind search reaches a leaf with the longest common prefix, so a single comparison with
        that leaf finds the string's branching bit.
        """
        closest = self.target[self._descend(pending, np.full(len(pending), self.end))]
        bit = _first_different_bit(self.strings[pending], self.strings[closest])
        is_duplicate = bit == self.end
        self.leaf[pending[is_duplicate]] = closest[is_duplicate]
        pending = pending[~is_duplicate]
        bit = bit[~is_duplicate]

        edges, first_idx = np.unique(self._descend(pending, bit), return_index=True)
        nodes = len(self.strings) + pending[first_idx]
        side = self._bit(pending[first_idx], bit[first_idx])
        self.branch_bit[nodes] = bit[first_idx]
        self.target[2 * nodes + side] = pending[first_idx]
        self.target[2 * nodes + 1 - side] = self.target[edges]
        self.target[edges] = nodes
        return np.delete(pending, first_idx)

    def _descend(self, string_ids: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the first edge on each string's path to a node branching at or after ``stop_bit``."""
        edges = self.top_edge[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.target[edges[active]]
            should_descend = self.branch_bit[nodes] < stop_bit[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            edges[active] = 2 * nodes + self._bit(
                string_ids[active], self.branch_bit[nodes]
            )
        return edges

    def _bit(self, string_ids: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return self.strings[string_ids, bit >> 3] >> (7 - (bit & 7)) & 1
