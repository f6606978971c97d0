"""In-memory reachability for one graph tile: the per-task computation of `reachability.reach`.

Strongly connected components identify the nodes on cycles and give a reverse topological order. An
acyclic node with out-degree one derives its metrics from its successor, and a simple cycle with no
outgoing edges derives them from its size. All other nodes use a multi-source breadth-first search
that packs 64 sources into each machine word (Then et al., 2014). Node pairs are never enumerated.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BITS = 64
# Sources are searched in batches, sized so that words per batch times edges stays within this limit.
WORD_BATCH_SIZE = 1 << 21


class Graph(NamedTuple):
    """CSR adjacency list: node n has edges to `targets[starts[n] : starts[n] + degrees[n]]`."""

    starts: np.ndarray
    degrees: np.ndarray
    targets: np.ndarray


def compute_tile_reachability(
    edges: pa.Table, shard_index: int, num_shards: int
) -> pa.Table:
    """Compute reachability metrics for one shard of the sources of (source, target, flagged) edges.

    `edges` must include every edge of the nodes it contains. All shards index the nodes identically.
    """
    edges, nodes, graph = _build_indexed_graph(edges)
    degrees = graph.degrees
    flagged = np.zeros(len(nodes), np.int64)
    flagged[graph.targets] = edges["flagged"].to_numpy()

    component = strongly_connected_components(graph)
    component_size = np.bincount(component)[component]
    is_cyclic = _find_cyclic_nodes(graph, component)
    is_chain_node = (degrees == 1) & ~is_cyclic
    in_sink_cycle = is_cyclic & (
        np.bincount(component, degrees)[component] == component_size
    )
    flagged_peers = (
        np.bincount(component, flagged)[component].astype(np.int64) - flagged
    )
    metrics = (
        np.column_stack([component_size - 1, flagged_peers, component_size - 1])
        * in_sink_cycle[:, None]
    )

    order = np.argsort(component, kind="stable")
    bfs_sources = order[((degrees > 0) & ~is_chain_node & ~in_sink_cycle)[order]]
    node_shard = np.zeros(len(nodes), np.int64)
    node_shard[bfs_sources] = np.arange(len(bfs_sources)) // WORD_BITS % num_shards
    shard_sources = bfs_sources[node_shard[bfs_sources] == shard_index]
    batch_size = WORD_BITS * max(1, WORD_BATCH_SIZE // len(edges))
    for start in range(0, len(shard_sources), batch_size):
        batch = shard_sources[start : start + batch_size]
        metrics[batch] = _multi_source_bfs(graph, batch, flagged)
    for node in order[is_chain_node[order]]:
        successor = graph.targets[graph.starts[node]]
        metrics[node] = metrics[successor] + (1, flagged[successor], 1)
        node_shard[node] = node_shard[successor]

    output_idx = np.flatnonzero((degrees > 0) & (node_shard == shard_index))
    columns = [nodes.take(output_idx), *metrics[output_idx].T, is_cyclic[output_idx]]
    return pa.table(columns, ["source", "reached", "flagged", "farthest", "cyclic"])


def cycles_in_tile(edges: pa.Table) -> pa.Table:
    """Return each `node` on a cycle of (source, target) edges, with its SCC's minimum as `group`."""
    _, nodes, graph = _build_indexed_graph(edges)
    component = strongly_connected_components(graph)
    _, min_node_idx = np.unique(component, return_index=True)
    cyclic_idx = np.flatnonzero(_find_cyclic_nodes(graph, component))
    return pa.table(
        [nodes.take(cyclic_idx), nodes.take(min_node_idx[component[cyclic_idx]])],
        ["node", "group"],
    )


def strongly_connected_components(graph: Graph) -> np.ndarray:
    """Return each node's component id, numbered in reverse topological order (Tarjan, 1972)."""
    next_edge = graph.starts.tolist()
    edge_ends = (graph.starts + graph.degrees).tolist()
    targets = graph.targets.tolist()
    num_nodes = len(edge_ends)
    index = [-1] * num_nodes
    lowlink = [0] * num_nodes
    component = [-1] * num_nodes
    scc_stack, num_components = [], 0
    for root in range(num_nodes):
        dfs_stack = [root] if index[root] < 0 else []
        while dfs_stack:
            node = dfs_stack[-1]
            if index[node] < 0:
                index[node] = lowlink[node] = len(scc_stack)
                scc_stack.append(node)
            if next_edge[node] == edge_ends[node]:
                dfs_stack.pop()
                if lowlink[node] == index[node]:
                    while len(scc_stack) > index[node]:
                        component[scc_stack.pop()] = num_components
                    num_components += 1
            elif index[target := targets[next_edge[node]]] < 0:
                dfs_stack.append(target)
            else:
                if component[target] < 0:
                    lowlink[node] = min(lowlink[node], lowlink[target])
                next_edge[node] += 1
    return np.array(component)


def _build_indexed_graph(edges: pa.Table) -> tuple[pa.Table, pa.Array, Graph]:
    """Return the sorted edges, the sorted nodes, and a `Graph` over the node indices."""
    edges = edges.sort_by([("source", "ascending"), ("target", "ascending")])
    nodes = pc.unique(
        pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    ).sort()
    source, target = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("source", "target")
    )
    degrees = np.bincount(source, minlength=len(nodes))
    return (
        edges,
        nodes,
        Graph(np.cumsum(degrees) - degrees, degrees, target.astype(np.int64)),
    )


def _find_cyclic_nodes(graph: Graph, component: np.ndarray) -> np.ndarray:
    is_cyclic = np.bincount(component)[component] > 1
    sources = np.repeat(np.arange(len(component)), graph.degrees)
    is_cyclic[sources[sources == graph.targets]] = True
    return is_cyclic


def _multi_source_bfs(
    graph: Graph, sources: np.ndarray, flagged: np.ndarray
) -> np.ndarray:
    """Return each source's reachable node count, flagged node count and maximum distance.

    The counts exclude the source itself. A *cell* is one word of a node's source bitset. The
    frontier holds only cells with newly set bits, so the cost of an iteration depends on what it
    discovers rather than on the size of the graph.
    """
    num_words = -(-len(sources) // WORD_BITS)
    source_idx = np.arange(len(sources))
    visited = np.zeros(len(graph.degrees) * num_words, np.uint64)
    metrics = np.zeros((num_words, WORD_BITS, 3), np.int64)
    cells = sources * num_words + source_idx // WORD_BITS
    bits = np.uint64(1) << (source_idx % WORD_BITS).astype(np.uint64)
    distance = 0
    while len(cells):
        visited[cells] |= bits
        node, word = np.divmod(cells, num_words)
        metrics[_unpack_bits(_bitwise_or_by_slot(bits, word, num_words)) > 0, 2] = (
            distance
        )
        degrees = graph.degrees[node]
        edge_idx = np.repeat(
            graph.starts[node] + degrees - np.cumsum(degrees), degrees
        ) + np.arange(degrees.sum())
        cells = graph.targets[edge_idx] * num_words + np.repeat(word, degrees)
        bits = np.repeat(bits, degrees) & ~visited[cells]
        cells, slot_idx = np.unique(cells[bits != 0], return_inverse=True)
        bits = _bitwise_or_by_slot(bits[bits != 0], slot_idx, len(cells))
        distance += 1
    for word, column in enumerate(visited.reshape(-1, num_words).T):
        reached = np.flatnonzero(column)
        metrics[word, :, 0] = _unpack_bits(column[reached]).sum(axis=0)
        metrics[word, :, 1] = _unpack_bits(column[reached[flagged[reached] > 0]]).sum(
            axis=0
        )
    self_counts = np.column_stack(
        [np.ones_like(sources), flagged[sources], np.zeros_like(sources)]
    )
    return metrics.reshape(-1, 3)[: len(sources)] - self_counts


def _bitwise_or_by_slot(
    bits: np.ndarray, slot_idx: np.ndarray, num_slots: int
) -> np.ndarray:
    result = np.zeros(num_slots, np.uint64)
    np.bitwise_or.at(result, slot_idx, bits)
    return result


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    as_bytes = words.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")
