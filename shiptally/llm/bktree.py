"""A BK-tree: a search tree for 64-bit fingerprints under Hamming distance."""

from collections.abc import Iterator, Sequence


class BKTree:
    """A BK-tree stored as flat lists, which are also its serialized form between tasks.
    Node 0 is the root, and node i is a child of `parents[i]` at Hamming distance `edges[i]`.
    """

    def __init__(
        self, fingerprints: Sequence[int], parents: list[int], edges: list[int]
    ):
        self.fingerprints = [_to_unsigned(fingerprint) for fingerprint in fingerprints]
        self.parents, self.edges = parents, edges
        self._children: list[dict[int, int]] = [{} for _ in fingerprints]
        for node in range(1, len(parents)):
            self._children[parents[node]][edges[node]] = node

    @classmethod
    def of(cls, fingerprints: Sequence[int]) -> "BKTree":
        """Build a tree by inserting one or more fingerprints in order."""
        tree = cls(fingerprints, [0], [0])
        for node in range(1, len(fingerprints)):
            tree._insert(node)
        return tree

    def within(self, fingerprint: int, radius: int) -> Iterator[int]:
        """Yield the nodes within Hamming distance `radius` of a fingerprint.

        Every node in a subtree is at the edge's distance from the parent. By the triangle
        inequality, only edges within `radius` of the query's own distance can lead to a match.
        """
        fingerprint = _to_unsigned(fingerprint)
        queue = [0]
        for node in queue:
            distance = (fingerprint ^ self.fingerprints[node]).bit_count()
            if distance <= radius:
                yield node
            for edge, child in self._children[node].items():
                if -radius <= edge - distance <= radius:
                    queue.append(child)

    def _insert(self, node: int) -> None:
        current = 0
        while current != node:
            parent = current
            edge = (self.fingerprints[node] ^ self.fingerprints[parent]).bit_count()
            current = self._children[parent].setdefault(edge, node)
        self.parents.append(parent)
        self.edges.append(edge)


def _to_unsigned(fingerprint: int) -> int:
    return fingerprint & 0xFFFF_FFFF_FFFF_FFFF
