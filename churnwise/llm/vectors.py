"""Near-duplicate embeddings through a pruned neighbour graph.

Vectors link when their labels are equal and their cosine is at least the
threshold.  Equal vectors of a label are one node with a count.

* Centres drawn from the data split each label into cells.  A vector looks for its
  links in its nearest cell, and is found in every cell that a vector linked to it can
  have as its nearest, so no link is lost on a cell border.  Where the data has no
  clusters this takes many copies; then fewer centres are used, at last none.
* In a cell, overlapping shards give every node its nearest neighbours; *robust
  pruning* keeps those that lead in different directions, and the shards'
  adjacency lists are united into one flat graph.
* A greedy search from the shards' medoids walks the graph towards each vector, then
  widens over all neighbours inside the range.
* Some searches per cell are audited against all its nodes, which hold all links of
  its vectors; if recall is below ``RECALL`` the cell is searched again with a wider
  beam.  Where a search would touch more nodes than the cell has, as in small or dense
  cells, all of them are compared instead.  Found pairs are verified in double precision.

Nodes and searching vectors of a large cell are both dealt into parts, and every pair
of parts is a task, so one dense cell does not have to fit in one task.

Vectors that are null, zero, or hold null or non-finite components, and vectors
without a label, link with nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.components import connected_components
from churnwise.sources.staging import stage

THRESHOLD = 0.98
CELL_NODES = 8000       # aimed-at nodes of one search task
MAX_CENTRES = 4096      # bounds the table of centres sent to every task
OVERLAP = 4             # most cells a vector is found in, on average
SHARD_NODES = 512
DEGREE, CANDIDATES, ALPHA = 24, 64, 1.2
BEAM, RECALL, AUDITED = 32, 0.99, 64
AUDITED_LINKS = 200      # real links that a recall is measured by, if the cell has as many
QUERIES = 256


def usable(vector: Column) -> Column:
    """True for vectors that have a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors) -> np.ndarray:
    """Rows of length one in double precision."""
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def shard_edges(x: np.ndarray) -> np.ndarray:
    """Robustly pruned edges (from, to) among the vectors of one shard."""
    near = x @ x.T
    np.fill_diagonal(near, -2)
    k = min(CANDIDATES, len(x) - 1)
    if k < 1:
        return np.zeros((2, 0), dtype=np.int64)
    some = np.argpartition(-near, k - 1, axis=1)[:, :k]
    some = np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1), 1)
    distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, some, 1), 0))
    open_, rows, edges = np.ones(some.shape, dtype=bool), np.arange(len(x)), []
    for _ in range(min(DEGREE, k)):
        has = open_.any(axis=1)
        pick = some[rows, open_.argmax(axis=1)]
        edges.append(np.stack((rows[has], pick[has])))
        # A candidate much nearer to the picked neighbour is reached through it.
        through = np.sqrt(np.maximum(2 - 2 * near[pick[:, None], some], 0))
        open_ &= (ALPHA * through > distance) & (some != pick[:, None])
    return np.concatenate(edges, axis=1)


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adjacency table (padded with -1) and entry points of a cell's flat graph."""
    n = len(x)
    shards = -(-n // SHARD_NODES)
    centres = x[np.linspace(0, n - 1, shards).astype(int)]
    closeness = x @ centres.T
    two = np.argsort(-closeness, axis=1)[:, :2]       # overlapping shards
    edges, medoids = [], []
    for s in range(shards):
        members = np.flatnonzero((two == s).any(axis=1))
        if not len(members):
            continue
        medoids.append(members[np.argmax(x[members] @ x[members].mean(axis=0))])
        for part in np.array_split(members, -(-len(members) // (4 * SHARD_NODES))):
            edges.append(part[shard_edges(x[part])])
    a, b = np.concatenate(edges, axis=1)
    chain = np.arange(n - 1)                          # keeps the graph in one piece
    a, b = np.concatenate((a, b, chain)), np.concatenate((b, a, chain + 1))
    pairs = np.unique(a * n + b)
    a, b = pairs // n, pairs % n
    place = np.arange(len(a)) - np.searchsorted(a, a)
    table = np.full((n, 3 * DEGREE), -1, dtype=np.int64)
    fits = place < table.shape[1]
    table[a[fits], place[fits]] = b[fits]
    return table, np.unique(medoids)


def range_search(queries: np.ndarray, x: np.ndarray, table: np.ndarray, entries: np.ndarray,
                 threshold: float, beam: int) -> np.ndarray:
    """Boolean table (query, node) of the nodes found inside the range."""
    q, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((q, len(x) + 1), dtype=bool)
    seen[:, -1] = True                                # the padding is never visited
    near = np.zeros((q, len(x)), dtype=bool)
    seen[:, entries] = True
    nodes = np.tile(entries, (q, 1))
    close = queries @ x[entries].T
    near[:, entries] = close >= threshold
    done = np.zeros(nodes.shape, dtype=bool)
    while True:                                       # greedy: open the best node not opened
        waiting = np.where(done, -3.0, close)
        best = waiting.argmax(axis=1)
        active = waiting[rows, best] > -2.5
        if not active.any():
            break
        done[rows, best] = True
        found = np.where(active[:, None], table[nodes[rows, best]], -1)
        fresh = ~seen[rows[:, None], found]
        seen[rows[:, None], found] = True
        value = np.full(found.shape, -2.9)
        i, j = np.nonzero(fresh)
        value[i, j] = np.einsum("ij,ij->i", queries[i], x[found[i, j]])
        inside = value[i, j] >= threshold
        near[i[inside], found[i, j][inside]] = True
        nodes, close = np.hstack((nodes, found)), np.hstack((close, value))
        done = np.hstack((done, ~fresh))
        if nodes.shape[1] > beam:
            top = np.argpartition(-close, beam - 1, axis=1)[:, :beam]
            nodes, close, done = (np.take_along_axis(v, top, 1) for v in (nodes, close, done))
    i, node = np.nonzero(near)                        # widen over everything inside the range
    while len(i):
        found = table[node]
        i, found = np.repeat(i, found.shape[1]), found.ravel()
        fresh = ~seen[i, found]
        pairs = np.unique(i[fresh] * len(x) + found[fresh])
        i, found = pairs // len(x), pairs % len(x)
        seen[i, found] = True
        inside = np.einsum("ij,ij->i", queries[i], x[found]) >= threshold
        i, node = i[inside], found[inside]
        near[i, node] = True
    return near


def audit(queries: np.ndarray, x: np.ndarray, query_id: np.ndarray, node_id: np.ndarray,
          threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Queries to measure recall by, and all their real links to other nodes.

    ``AUDITED`` queries, and as many again until ``AUDITED_LINKS`` links are among them.
    """
    order = np.random.default_rng(len(x)).permutation(len(queries))
    end, found = 0, []
    while end < len(order) and sum(map(np.count_nonzero, found)) < AUDITED_LINKS:
        some = order[end:end + AUDITED]
        found.append((queries[some] @ x.T >= threshold) & (query_id[some][:, None] != node_id))
        end += AUDITED
    return order[:end], np.concatenate(found)


def search_cell(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the cell's own vectors: copies linked to, and edges that connect groups."""
    nodes, own = rows[rows["is_node"]], rows[~rows["is_node"]]
    empty = pd.DataFrame({"node": [], "links": [], "other": []}, dtype=np.int64)
    if not len(own) or not len(nodes):
        return empty
    x, queries = unit(nodes["vector"]), unit(own["vector"])
    node_id, weight = nodes["node"].to_numpy(), nodes["copies"].to_numpy()
    query_id = own["node"].to_numpy()
    loose = threshold - 1e-9
    beam = BEAM
    audited, truth = audit(queries, x, query_id, node_id, loose)
    if truth.sum() * DEGREE >= truth.size:
        beam = len(x)
    width = 3 * DEGREE                                # neighbours of an opened node
    searched = width * beam < len(x)
    table, entries = build_graph(x) if searched else (None, None)
    while width * beam < len(x):
        found = sum(int((range_search(queries[audited[k:k + QUERIES]], x, table, entries, loose, beam)
                         & truth[k:k + QUERIES]).sum()) for k in range(0, len(audited), QUERIES))
        if found >= RECALL * truth.sum():
            break
        beam *= 4
    searched = width * beam < len(x)
    order = np.argsort(node_id)
    itself = order[np.searchsorted(node_id[order], query_id).clip(max=len(x) - 1)]
    group = np.arange(len(x))
    out = []
    for k in range(0, len(own), QUERIES):
        block = queries[k:k + QUERIES]
        if searched:
            near = range_search(block, x, table, entries, loose, beam)
            i, j = np.nonzero(near)
        else:
            value = block @ x.T
            near = value >= threshold
            i, j = np.nonzero(np.abs(value - threshold) < 1e-9)
        near[i, j] = np.einsum("ij,ij->i", block[i], x[j]) >= threshold
        place, at = np.arange(len(block)), itself[k:k + QUERIES]
        near[place, at] &= node_id[at] != query_id[k:k + QUERIES]
        links = near @ weight
        for r in np.flatnonzero(links).tolist():
            linked = np.flatnonzero(near[r])
            # One link into each group so far connects as much as all of them.
            groups = group[linked]
            first = [0] if (groups == groups[0]).all() else np.unique(groups, return_index=True)[1]
            out += [(query_id[k + r], 0, node_id[linked[f]]) for f in first]
            out.append((query_id[k + r], links[r], -1))
            if len(first) > 1:
                group[np.isin(group, groups[first])] = groups.min()
    return pd.DataFrame(out, columns=["node", "links", "other"], dtype=np.int64)


def cells_of(x: np.ndarray, centres: np.ndarray, threshold: float
             ) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centre, and a table of all cells it has to be found in.

    A linked vector lies within sqrt(1 - threshold^2) of any plane it is parted by, so
    a cell counts if the plane between its centre and the nearest one is that close.
    """
    reach = np.sqrt(1 - threshold ** 2) if threshold > 0 else 1.0
    close = x @ centres.T
    home = close.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
    return home, close.max(axis=1)[:, None] - close <= reach * apart + 1e-6


def choose_centres(drawn: np.ndarray, threshold: float) -> np.ndarray:
    """Centres from every other drawn vector, few enough for ``OVERLAP`` by the others."""
    centres, tried = drawn[::2], drawn[1::2]
    # Two centres inside one group of links would only copy the group.
    open_, kept = np.ones(len(centres), dtype=bool), []
    for i in range(len(centres)):
        if open_[i]:
            kept.append(i)
            open_ &= centres @ centres[i] < 2 * threshold ** 2 - 1
    centres = centres[kept]
    while len(centres) > 1 and len(tried):
        copies = sum(cells_of(tried[k:k + QUERIES], centres, threshold)[1].sum()
                     for k in range(0, len(tried), QUERIES))
        if copies <= OVERLAP * len(tried):
            break
        centres = centres[::2]
    return centres


def _cells(nodes: DataFrame, cell_nodes: int, threshold: float) -> DataFrame:
    """Every node in its nearest cell (``home``) and all others it has to be found in."""
    total = nodes.count()
    aimed = max(cell_nodes, -(-total // MAX_CENTRES))
    draw = F.pmod(F.xxhash64(F.lit("centre"), "node"), F.lit(1 << 30)) / float(1 << 30)
    drawn = (nodes.where(draw < 2.0 / aimed).select("label", "vector").collect()
             if total > aimed else [])
    by_label: dict = {}
    for r in drawn:
        by_label.setdefault((r["label"], len(r["vector"])), []).append(r["vector"])
    by_label = {k: choose_centres(unit(v), threshold) for k, v in by_label.items()}

    def place(batches):
        for b in batches:
            keys = pd.Series(list(zip(b["label"], b["vector"].map(len))), index=b.index)
            for key, part in b.groupby(keys):
                centres = by_label.get(key)
                if centres is None or len(centres) == 1:
                    yield part.assign(cell=0, home=True)
                    continue
                for k in range(0, len(part), QUERIES):
                    some = part.iloc[k:k + QUERIES]
                    home, cells = cells_of(unit(some["vector"]), centres, threshold)
                    i, cell = np.nonzero(cells)
                    yield some.iloc[i].assign(cell=cell, home=cell == home[i])

    return nodes.mapInPandas(place, "node long, label string, vector array<double>, copies long, "
                                    "cell int, home boolean")


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id",
                 embedding: str = "embedding", label: str = "label",
                 cell_nodes: int = CELL_NODES) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    A null id takes part in links but never names a component.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.col(label).cast("string").alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    good = F.col("label").isNotNull() & usable(F.col("vector"))
    nodes = stage(rows.where(good).groupBy("label", "vector")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
                  .withColumn("node", F.xxhash64("label", "vector")), "vectors")
    placed = stage(_cells(nodes.select("node", "label", "vector", "copies"), cell_nodes,
                          threshold), "cells")
    width = F.size("vector")
    # Large cells are dealt into parts: nodes meet every part of the searching vectors.
    held = 2.0 * OVERLAP * cell_nodes
    parts = placed.groupBy("label", width.alias("width"), "cell").agg(
        F.ceil(F.count(F.lit(1)) / held).cast("int").alias("parts"),
        F.ceil(F.count_if("home") / held).cast("int").alias("searches")).where("searches > 0")

    def role(is_node: bool, part: Column, search: Column) -> Column:
        return F.struct(part.alias("part"), search.alias("search"), F.lit(is_node).alias("is_node"))

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(count), "node"), F.col(count)).cast("int")

    as_node = F.transform(F.sequence(F.lit(0), F.col("searches") - 1),
                          lambda s: role(True, own("parts"), s))
    as_query = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda p: role(False, p, own("searches")))
    dealt = (placed.withColumn("width", width).join(parts, ["label", "width", "cell"])
             .withColumn("r", F.explode(F.when(F.col("home"), F.concat(as_node, as_query))
                                        .otherwise(as_node)))
             .select("label", "width", "cell", "r.part", "r.search", "node", "vector", "copies",
                     "r.is_node"))
    found = stage(dealt.groupBy("label", "width", "cell", "part", "search").applyInPandas(
        lambda pdf: search_cell(pdf, threshold), "node long, links long, other long"), "near")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other <> -1"), "node", "other").select(
        "node", F.col("component_id").alias("g"))
    grouped = (nodes.join(links, "node", "left").join(groups, "node", "left")
               .select("label", "vector", "first_id", F.coalesce("g", "node").alias("g"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = grouped.groupBy("g").agg(F.min("first_id").alias("component_id"))
    per_vector = grouped.join(smallest, "g").select("label", "vector", "n_links", "component_id")
    linked = rows.where(good).join(per_vector, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id")
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                     F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
