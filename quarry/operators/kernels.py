"""Per-batch numeric kernels run inside Spark tasks through ``mapInArrow``.

Spark partitions the points and shuffles only the small partial results;
these kernels do the dense arithmetic of one Arrow batch with NumPy: the
distance from each point to its group's few centers, and the per-batch
partial sums and race winners that Spark then combines.  Distances are
computed from coordinate differences, and a tie goes to the lowest
center_id because centers are kept sorted by id and ``argmin`` returns the
first minimum.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship these kernels to Python workers by value, so that executors need
# NumPy and PyArrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CenterLookup = dict[tuple, tuple[np.ndarray, np.ndarray]]


def build_lookup(rows: Sequence[tuple]) -> CenterLookup:
    """From (key tuple, center_id, center) rows, the sorted ids and matrix per group."""
    groups: dict[tuple, list[tuple[int, list[float]]]] = {}
    for key, cid, center in rows:
        groups.setdefault(tuple(key), []).append((int(cid), list(center)))
    out: CenterLookup = {}
    for key, items in groups.items():
        items.sort(key=lambda t: t[0])
        out[key] = (np.array([i for i, _ in items], dtype=np.int32),
                    np.array([c for _, c in items], dtype=np.float64))
    return out


def _groups(batch: pa.RecordBatch, keys: Sequence[str]) -> list[tuple[tuple, np.ndarray]]:
    """Row indices of each distinct key tuple in the batch (one factorize and one sort)."""
    if not keys:
        return [((), np.arange(batch.num_rows))]
    cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
    if len(cols) == 1:
        codes, uniq = pd.factorize(cols[0])
        values = [(u.item() if hasattr(u, "item") else u,) for u in uniq]
    else:
        codes, uniq = pd.factorize(pd.MultiIndex.from_arrays(cols))
        values = [tuple(v.item() if hasattr(v, "item") else v for v in u) for u in uniq]
    order = np.argsort(codes, kind="stable")
    bounds = np.cumsum(np.bincount(codes, minlength=len(values)))[:-1]
    return list(zip(values, np.split(order, bounds)))


def _matrix(vecs: pa.Array, idx: np.ndarray, dim: int) -> np.ndarray:
    taken = pc.take(vecs, pa.array(idx))
    lengths = pc.list_value_length(taken).to_numpy(zero_copy_only=False)
    if taken.null_count or (lengths != dim).any():
        raise ValueError(f"every point must have {dim} coordinates, like its group's centers")
    return taken.flatten().to_numpy(zero_copy_only=False).reshape(len(idx), dim)


def nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and distance of the nearest row of ``centers`` for each row of ``x``."""
    best = np.full(len(x), np.inf)
    arg = np.zeros(len(x), dtype=np.int64)
    for j, c in enumerate(centers):
        diff = x - c
        d = np.einsum("ij,ij->i", diff, diff)
        closer = d < best
        best[closer] = d[closer]
        arg[closer] = j
    return arg, np.sqrt(best)


def assign_batches(lookup: CenterLookup, keys: Sequence[str], vec_col: str):
    """mapInArrow body: append ``center_id`` and ``dist`` to every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            cid = np.full(n, -1, dtype=np.int32)
            dist = np.full(n, np.nan)
            valid = np.zeros(n, dtype=bool)
            vecs = batch.column(vec_col)
            for key, idx in _groups(batch, keys):
                if key not in lookup:
                    continue
                ids, cmat = lookup[key]
                arg, d = nearest(_matrix(vecs, idx, cmat.shape[1]), cmat)
                cid[idx], dist[idx], valid[idx] = ids[arg], d, True
            mask = ~valid
            yield batch.append_column("center_id", pa.array(cid, mask=mask)).append_column(
                "dist", pa.array(dist, mask=mask)
            )

    return run


def by_shared_key(lookup: CenterLookup, positions: Sequence[int]) -> dict[tuple, list[tuple]]:
    """Regroup a lookup by the key values the points carry (``positions`` of the full key).

    Center sets that differ only in further (variant) keys, such as k, share
    the points of their group; the kernel then reads each point once for all
    variants instead of once per variant.
    """
    out: dict[tuple, list[tuple]] = {}
    for full, (ids, cmat) in lookup.items():
        out.setdefault(tuple(full[i] for i in positions), []).append((full, ids, cmat))
    return out


def _accumulate(acc: dict, key: tuple, cmat: np.ndarray, x: np.ndarray, w: np.ndarray) -> None:
    """Add the per-center totals of rows ``x`` (weights ``w``) to ``acc[key]``."""
    kc = len(cmat)
    arg, d = nearest(x, cmat)
    onehot = np.zeros((len(x), kc))
    onehot[np.arange(len(x)), arg] = 1.0
    dmax = np.full(kc, -np.inf)
    np.maximum.at(dmax, arg, d)
    part = [np.bincount(arg, minlength=kc).astype(np.int64), np.bincount(arg, w, kc),
            np.bincount(arg, d, kc), np.bincount(arg, w * d, kc), dmax, onehot.T @ (w[:, None] * x)]
    if key in acc:
        a = acc[key]
        for i in (0, 1, 2, 3, 5):
            a[i] = a[i] + part[i]
        a[4] = np.maximum(a[4], part[4])
    else:
        acc[key] = part


def partial_sum_batches(lookup: CenterLookup, keys: Sequence[str], vec_col: str, weight_col: str | None,
                        schema: pa.Schema, point_keys: Sequence[str] | None = None):
    """mapInArrow body: per task, group and nearest center, the partial sums.

    Sums are accumulated over all batches of the task and emitted once, so
    the shuffle carries at most one row per task, group and center: keys,
    center_id, n, w (total weight), d (total distance), wd (total
    weight*distance), dmax, and s (weighted coordinate sums).  With
    ``point_keys`` (the key columns the points carry) every variant of a
    group's centers is measured from the same rows.
    """
    shared_keys = list(point_keys) if point_keys is not None else list(keys)
    shared = by_shared_key(lookup, [list(keys).index(k) for k in shared_keys])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple, list[np.ndarray]] = {}
        for batch in batches:
            vecs = batch.column(vec_col)
            weights = (batch.column(weight_col).to_numpy(zero_copy_only=False).astype(np.float64)
                       if weight_col else None)
            for skey, idx in _groups(batch, shared_keys):
                variants = shared.get(skey, [])
                if not variants:
                    continue
                x = _matrix(vecs, idx, variants[0][2].shape[1])
                w = weights[idx] if weights is not None else np.ones(len(idx))
                for key, _, cmat in variants:
                    _accumulate(acc, key, cmat, x, w)
        out: dict[str, list] = {k: [] for k in keys}
        for name in ("center_id", "n", "w", "d", "wd", "dmax", "s"):
            out[name] = []
        for key, (n, w, d, wd, dmax, s) in acc.items():
            served = np.flatnonzero(n > 0)
            ids = lookup[key][0]
            for k, v in zip(keys, key):
                out[k].extend([v] * len(served))
            out["center_id"].extend(ids[served].tolist())
            out["n"].extend(n[served].tolist())
            out["w"].extend(w[served].tolist())
            out["d"].extend(d[served].tolist())
            out["wd"].extend(wd[served].tolist())
            out["dmax"].extend(dmax[served].tolist())
            out["s"].extend(s[served].tolist())
        yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def pull_batches(lookup: CenterLookup, reach: dict[tuple, float], keys: Sequence[str], vec_col: str, schema: pa.Schema):
    """mapInArrow body: per task, group and center, what its points contribute to their geometric median.

    Emits keys, center_id, n, n_at (points at the center, or within its ``reach``),
    d (total distance), and over the other points w (sum of 1/d) and s (sum of x/d).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, idx in _groups(batch, keys):
                if key not in lookup:
                    continue
                cmat = lookup[key][1]
                x = _matrix(batch.column(vec_col), idx, cmat.shape[1])
                arg, d = nearest(x, cmat)
                beyond = d > np.array([reach.get((key, i), 0.0) for i in lookup[key][0].tolist()])[arg]
                inverse = np.divide(1.0, d, out=np.zeros_like(d), where=beyond)
                parts = np.column_stack([np.ones_like(d), ~beyond, d, inverse, inverse[:, None] * x])
                served = np.zeros((len(x), len(cmat)))
                served[np.arange(len(x)), arg] = 1.0
                sums[key] = sums.get(key, 0.0) + served.T @ parts
        out: dict[str, list] = {name: [] for name in schema.names}
        for key, total in sums.items():
            for center_id, row in zip(lookup[key][0].tolist(), total):
                values = (*key, center_id, int(row[0]), int(row[1]), *row[2:4].tolist(), row[4:].tolist())
                for name, value in zip(schema.names, values, strict=True):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def race_batches(lookup: CenterLookup | None, keys: Sequence[str], id_col: str, vec_col: str,
                 weight_col: str | None, u_col: str, k_col: str | None, step: int, schema: pa.Schema):
    """mapInArrow body: per task and group, the row with the smallest (race key, id).

    Without centers the key is the uniform ``u`` itself (a uniform pick);
    with centers it is -ln(u) / (w * d), d the distance to the nearest
    center, over rows with positive mass.  Emits keys, id, key, vec.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, tuple[float, int, list[float]]] = {}
        for batch in batches:
            vecs = batch.column(vec_col)
            u = batch.column(u_col).to_numpy(zero_copy_only=False)
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            weights = (batch.column(weight_col).to_numpy(zero_copy_only=False).astype(np.float64)
                       if weight_col else None)
            limits = batch.column(k_col).to_numpy(zero_copy_only=False) if k_col else None
            for key, idx in _groups(batch, keys):
                if limits is not None:
                    idx = idx[limits[idx] > step]
                if len(idx) == 0:
                    continue
                if lookup is None:
                    score = u[idx]
                else:
                    if key not in lookup:
                        continue
                    cmat = lookup[key][1]
                    _, d = nearest(_matrix(vecs, idx, cmat.shape[1]), cmat)
                    w = weights[idx] if weights is not None else 1.0
                    mass = w * d
                    with np.errstate(divide="ignore"):
                        score = np.where(mass > 0, -np.log(u[idx]) / np.where(mass > 0, mass, 1.0), np.inf)
                j = int(np.lexsort((ids[idx], score))[0]) if len(idx) > 1 else 0
                if not np.isfinite(score[j]):
                    continue
                found = (float(score[j]), int(ids[idx[j]]))
                if key not in best or found < best[key][:2]:
                    best[key] = (*found, pc.take(vecs, pa.array([idx[j]])).to_pylist()[0])
        out: dict[str, list] = {k: [key[i] for key in best] for i, k in enumerate(keys)}
        for i, name in enumerate(("_key", id_col, vec_col)):
            out[name] = [found[i] for found in best.values()]
        yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def candidate_batches(lookup: CenterLookup, starts: dict[tuple, int], keys: Sequence[str], id_col: str, vec_col: str,
                      weight_col: str | None, u_col: str, first: int, keep: int, schema: pa.Schema):
    """mapInArrow body: per task, group and coming step, the ``keep`` rows with the smallest race keys.

    ``u_col`` holds a row's uniforms for the steps from ``first`` on; ``starts``
    gives the step that each group has reached.  The race key of every step is
    -ln(u) / (w * d) with d the distance to the nearest center chosen so far.
    Emits keys, step, race key, id, d and vec.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, list[np.ndarray]] = {}
        for batch in batches:
            us = batch.column(u_col)
            us = us.flatten().to_numpy().reshape(len(us), -1)
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            weights = (batch.column(weight_col).to_numpy(zero_copy_only=False).astype(np.float64)
                       if weight_col else None)
            for key, idx in _groups(batch, keys):
                if key not in starts:
                    continue
                cmat = lookup[key][1]
                x = _matrix(batch.column(vec_col), idx, cmat.shape[1])
                d = nearest(x, cmat)[1]
                mass = d if weights is None else weights[idx] * d
                some = mass > 0
                x, d, mass, idx = x[some], d[some], mass[some], idx[some]
                for step in range(starts[key], first + us.shape[1]):
                    score = -np.log(us[idx, step - first]) / mass
                    top = np.lexsort((ids[idx], score))[:keep] if len(score) <= keep else np.argpartition(score, keep - 1)[:keep]
                    found = [score[top], ids[idx[top]], d[top], x[top]]
                    if (key, step) in best:
                        found = [np.concatenate(pair) for pair in zip(best[key, step], found)]
                        order = np.lexsort((found[1], found[0]))[:keep]
                        found = [part[order] for part in found]
                    best[key, step] = found
        counts = [len(found[0]) for found in best.values()]
        out = {c: [key[i] for (key, _), n in zip(best, counts) for _ in range(n)] for i, c in enumerate(keys)}
        out["step"] = [step for (_, step), n in zip(best, counts) for _ in range(n)]
        for i, name in enumerate(("_key", id_col, "_d", vec_col)):
            out[name] = [value for found in best.values() for value in found[i].tolist()]
        yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def seed_rows(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator, share: float = 0.0) -> np.ndarray:
    """Up to ``k`` rows of ``x`` as centers: one uniformly, each next by weight times distance to the nearest so far.

    The farthest ``share`` of the weight is never drawn from.
    """
    centers = x[[rng.integers(len(x))]]
    dist = nearest(x, centers)[1]
    while len(centers) < k and (total := (mass := trim(w, dist, share) * dist).sum()) > 0:
        centers = np.vstack([centers, x[rng.choice(len(x), p=mass / total)]])
        dist = np.minimum(dist, nearest(x, centers[-1:])[1])
    return centers


def refine_rows(x: np.ndarray, w: np.ndarray, centers: np.ndarray, iters: int, carry: bool) -> tuple[np.ndarray, np.ndarray]:
    """Move ``centers`` to weighted means ``iters`` times; returns them with the weight that each serves.

    A center that serves no weight stays.  ``carry`` adds the previous center to
    the sum from the second step on.
    """
    centers = centers.copy()
    for step in range(iters):
        served = np.zeros((len(x), len(centers)))
        served[np.arange(len(x)), nearest(x, centers)[0]] = w
        mass, sums = served.sum(axis=0), served.T @ x
        moved = mass > 0
        before = centers[moved] if carry and step else 0.0
        centers[moved] = (before + sums[moved]) / mass[moved, None]
    return centers, np.bincount(nearest(x, centers)[0], w, len(centers))


def cluster_groups(keys: Sequence[str], ks: Sequence[int], own_k: str | None, spare: int, iters: int, seed: int,
                   carry: bool, idle: bool, schema: pa.Schema):
    """applyInArrow body: the centers of one group's weighted rows, or of one piece of a group.

    A group with ``left`` = 1 piece gets its final centers, once per number in
    ``ks`` or as many as its key ``own_k`` says; 0 marks one that has them already.
    A piece of several is reduced to ``spare`` centers.  ``idle`` keeps final
    centers that serve nothing.
    """

    def run(group: pa.Table) -> pa.Table:
        left = group["left"][0].as_py()
        if left == 0:
            return group.select(schema.names)
        group = group.sort_by("row_id")  # draws do not depend on the order of arrival
        vecs = group["vec"].combine_chunks()
        x, w = _matrix(vecs, np.arange(len(group)), len(vecs[0])), group["weight"].to_numpy().astype(np.float64)
        if (w < 0).any():
            raise ValueError("weights must not be negative")
        key = {c: group[c][0].as_py() for c in keys}
        piece = group["piece"][0].as_py()
        wanted = [spare] if left > 1 else [key[own_k]] if own_k else ks
        drawn_by = repr(([v for c, v in key.items() if c != own_k], piece, left))  # the same draws for every k
        rng = np.random.default_rng([seed, zlib.crc32(drawn_by.encode())])
        seeds = seed_rows(x, w, max(wanted), rng)
        tables = []
        for k in wanted:
            centers, mass = refine_rows(x, w, seeds[:k], iters, carry)
            kept = np.flatnonzero((mass > 0) | (idle and left == 1))
            columns = {c: [v] * len(kept) for c, v in key.items()} | {"piece": [piece] * len(kept), "left": [left if left > 1 else 0] * len(kept)}
            columns |= {"row_id": kept, "vec": centers[kept].tolist(), "weight": mass[kept].round().astype(np.int64)}
            tables.append(pa.table(({"k": [k] * len(kept)} | columns), schema=schema))
        return pa.concat_tables(tables)

    return run


def trim(w: np.ndarray, dist: np.ndarray, share: float) -> np.ndarray:
    """The weights left once the farthest ``share`` of all weight is taken away."""
    if share == 0:
        return w
    order = np.argsort(-dist, kind="stable")
    before = np.cumsum(w[order]) - w[order]
    left = w.astype(np.float64)
    left[order] -= np.clip(share * w.sum() - before, 0.0, w[order])
    return left


def cluster_inliers(keys: Sequence[str], k: int, share: float, iters: int, tries: int, seed: int, schema: pa.Schema):
    """applyInArrow body: centers of one group's weighted rows, without the farthest ``share`` of their weight.

    Each step leaves out what lies farthest at the moment and moves the centers to
    the means of the rest.  The best of several ``tries`` counts.
    """

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("row_id")
        vecs = group["vec"].combine_chunks()
        x, w = _matrix(vecs, np.arange(len(group)), len(vecs[0])), group["weight"].to_numpy().astype(np.float64)
        key = {c: group[c][0].as_py() for c in keys}
        rng = np.random.default_rng([seed, zlib.crc32(repr(list(key.values())).encode())])
        best = (np.inf, x[:1])
        for _ in range(tries):
            centers = seed_rows(x, w, k, rng, share)
            for _ in range(iters):
                centers, _ = refine_rows(x, trim(w, nearest(x, centers)[1], share), centers, 1, False)
            dist = nearest(x, centers)[1]
            best = min(best, ((trim(w, dist, share) * dist).sum(), centers), key=lambda found: found[0])
        columns = {c: [v] * len(best[1]) for c, v in key.items()} | {"center_id": range(len(best[1])), "center": best[1].tolist()}
        return pa.table(columns, schema=schema)

    return run


def _sparse(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and value of all entries with a term below ``size``."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    entries = vectors.flatten()
    terms = pc.struct_field(entries, "term").to_numpy(zero_copy_only=False)
    used = terms < size
    values = pc.struct_field(entries, "value").to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(vectors)), lengths)[used], terms[used], values[used]


def _sparse_far(centers: np.ndarray):
    """Function of (vectors, rows, terms, values): per vector and center, the squared distance less the vector's own squared length.

    It is infinite for a center that is not a number.
    """
    squares = np.einsum("ij,ij->j", centers, centers)
    gone = np.isnan(squares)

    def far(n: int, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        products = np.take(centers, terms, axis=0) * values[:, None]
        # Entries are added one by one, so a vector gets the same result in any batch.
        dots = np.stack([np.bincount(rows, column, n) for column in products.T], axis=1)
        return np.where(gone, np.inf, squares - 2 * dots)

    return far


def sparse_nearest(centers: np.ndarray):
    """Body of an Arrow function: the nearest column of ``centers`` for each vector, by the terms below its length."""
    size, far = len(centers), _sparse_far(centers)

    def run(vectors: pa.Array) -> pa.Array:
        return pa.array(far(len(vectors), *_sparse(vectors, size)).argmin(1).astype(np.int32))

    return run


def sparse_sum_batches(before: np.ndarray | None, centers: np.ndarray):
    """mapInArrow body: per task and term, the sums of the vectors nearest to each column of ``centers``.

    Two more rows follow the terms: the vectors nearest to each center, and (first
    place) those that lie nearer to another of ``centers`` than to the one that was
    nearest ``before``.
    """
    size, k = centers.shape
    now, then = _sparse_far(centers), None if before is None else _sparse_far(before)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 2) * k)
        for batch in batches:
            n = batch.num_rows
            rows, terms, values = _sparse(batch.column("vector"), size)
            far = now(n, rows, terms, values)
            near = far.argmin(1)
            sums[: size * k] += np.bincount(terms * k + near[rows], values, size * k)
            sums[size * k : size * k + k] += np.bincount(near, minlength=k)
            if then is not None:
                was = then(n, rows, terms, values).argmin(1)
                sums[size * k + k] += np.sum(far.min(1) < far[np.arange(n), was])
        sums = sums.reshape(-1, k)
        used = np.flatnonzero(sums.any(1))
        lists = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * k, pa.array(sums[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), lists], ["term", "sums"])

    return run
