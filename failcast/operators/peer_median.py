"""Lower median of "all peers that ended before I started", exact and split into bounded tasks.

For every query job ``j`` of a peer key ``G`` the answer is the
``ceil(n/2)``-th smallest run time among the ``n`` other peers of ``G`` whose
end lies strictly before ``j``'s start. A single key may hold a large share
of all jobs, so no step keeps a whole key in one task:

1. Per key, approximate quantiles (a bounded sketch) cut the end times into
   about ``sqrt(N)`` time blocks and the run times into about ``sqrt(N)``
   value buckets. Every cut value gets a point block (bucket) of its own and
   the open ranges between cut values form the others, so repeated values
   never inflate an open range.
2. Peer counts per (key, time block, value bucket) are summed over time
   blocks into dense prefix counts: ``O(N)`` cells per key in total.
3. Coarse step, one task per (key, time block): a query starting inside open
   block ``h`` sees every earlier block through the prefix counts and the
   peers of block ``h`` itself directly; that locates the value bucket
   holding its answer and the rank inside it. Point buckets answer at once.
4. Fine step, one task per (key, open value bucket): the bucket's peers are
   swept in end order through a Fenwick tree over their value ranks, which
   answers each query's rank exactly.

Blocks and buckets hold about ``sqrt(N)`` peers each (cut values taken from
an approximate sketch, whose rank error is far smaller).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failcast.session import ship_package

QUANTILES = [i / 1024 for i in range(1, 1024)]
SALT = 32


def block_of(value: Column, cuts: Column) -> Column:
    """Ordered block id: ``2i`` for the i-th cut value, odd ids for the open ranges between."""
    below = F.size(F.filter(cuts, lambda b: b < value))
    return F.when(F.array_contains(cuts, value), 2 * below).otherwise(2 * below - 1).cast("int")


def _salted(df: DataFrame, per_key: DataFrame, keys: Sequence[str], salt_of: Column) -> DataFrame:
    """Join one row per key onto many rows per key without putting a hot key in one task."""
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(SALT)).cast("int"))
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
    return salted.join(copies.hint("merge"), [*keys, "_salt"], "left").drop("_salt")


_COARSE_OUT = (
    "g string, jid string, n_history long, answer double, fine_bucket int, s double, k long, "
    "self_in_bucket boolean, r_self double"
)
_FINE_OUT = "g string, jid string, answer double"
_COARSE_COLS = ("g", "jid", "n_history", "answer", "fine_bucket", "s", "k", "self_in_bucket", "r_self")


def _groups(pdf: pd.DataFrame, by: list[str]):
    """Row order and slice bounds of every sub-group of ``pdf`` by ``by``."""
    codes, _ = pd.MultiIndex.from_frame(pdf[by]).factorize()
    order = np.argsort(codes, kind="stable")
    bounds = np.flatnonzero(np.diff(codes[order])) + 1
    starts = np.concatenate([[0], bounds]).astype("int64")
    ends = np.concatenate([bounds, [len(order)]]).astype("int64")
    return order, starts, ends


def _coarse(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per (key, time block): locate each query's value bucket and the rank inside it.

    A query sees the prefix counts of all earlier blocks plus the peers of
    its own block that ended before it started. All sub-groups of a hash
    bucket are handled in one call on numpy slices.
    """
    out = {k: [] for k in _COARSE_COLS}
    if len(pdf):
        order, starts, ends = _groups(pdf, ["g", "h"])
        kind = pdf["kind"].to_numpy()[order]
        g = pdf["g"].to_numpy(dtype=object)[order]
        jid = pdf["jid"].to_numpy(dtype=object)[order]
        s = pdf["s"].to_numpy(dtype="float64", na_value=np.nan)[order]
        r = pdf["r"].to_numpy(dtype="float64", na_value=np.nan)[order]
        e = pdf["e"].to_numpy(dtype="float64", na_value=np.nan)[order]
        vb = pdf["vb"].to_numpy(dtype="float64", na_value=np.nan)[order]
        cnt = pdf["cnt"].to_numpy(dtype="float64", na_value=np.nan)[order]
        self_peer = pdf["self_peer"].to_numpy(dtype=object)[order]
        self_vb = pdf["self_vb"].to_numpy(dtype="float64", na_value=np.nan)[order]
        for a, b in zip(starts, ends):
            k_ = kind[a:b]
            qi = np.flatnonzero(k_ == 0) + a
            if not len(qi):
                continue
            pi = np.flatnonzero(k_ == 1) + a
            ci = np.flatnonzero(k_ == 2) + a
            buckets = np.union1d(vb[ci], vb[pi]).astype("int64")
            before = np.zeros(len(buckets), dtype="int64")
            np.add.at(before, np.searchsorted(buckets, vb[ci].astype("int64")), cnt[ci].astype("int64"))
            pv = np.searchsorted(buckets, vb[pi].astype("int64"))
            pe = e[pi]
            # Value of each point (even) bucket, from prefix rows or the block's own peers.
            point = {int(vb[i]): r[i] for i in np.concatenate([ci, pi]) if int(vb[i]) % 2 == 0 and not np.isnan(r[i])}
            for j in qi:
                counts = before.copy()
                if len(pi):
                    counts += np.bincount(pv[pe < s[j]], minlength=len(buckets))
                mine = bool(self_peer[j])
                if mine:
                    counts[int(np.searchsorted(buckets, int(self_vb[j])))] -= 1
                n = int(counts.sum())
                answer, fine, k_in = np.nan, None, None
                if n > 0:
                    k = (n + 1) // 2
                    acc = np.cumsum(counts)
                    pos = int(np.searchsorted(acc, k))
                    bucket = int(buckets[pos])
                    k_in = k - (int(acc[pos - 1]) if pos > 0 else 0)
                    if bucket % 2 == 0:
                        answer = float(point[bucket])
                    else:
                        fine = bucket
                out["g"].append(g[j])
                out["jid"].append(jid[j])
                out["n_history"].append(n)
                out["answer"].append(answer)
                out["fine_bucket"].append(fine)
                out["s"].append(s[j])
                out["k"].append(k_in)
                out["self_in_bucket"].append(bool(mine and fine is not None and int(self_vb[j]) == fine))
                out["r_self"].append(r[j])
    return pd.DataFrame(
        {
            "g": pd.Series(out["g"], dtype=object),
            "jid": pd.Series(out["jid"], dtype=object),
            "n_history": pd.Series(out["n_history"], dtype="int64"),
            "answer": pd.Series(out["answer"], dtype="float64"),
            "fine_bucket": pd.Series(out["fine_bucket"], dtype="Int32"),
            "s": pd.Series(out["s"], dtype="float64"),
            "k": pd.Series(out["k"], dtype="Int64"),
            "self_in_bucket": pd.Series(out["self_in_bucket"], dtype=bool),
            "r_self": pd.Series(out["r_self"], dtype="float64"),
        }
    )


def _kth_sweep(pe, pr, qs, qk, q_self, q_rself):
    """Exact k-th smallest value among peers that ended before each query's start (Fenwick tree)."""
    order = np.argsort(pe, kind="stable")
    pe, pr = pe[order], pr[order]
    values = np.sort(pr)
    size = len(values)
    # Equal values get distinct slots so each peer occupies one Fenwick cell.
    first = np.searchsorted(values, pr, side="left")
    dup = np.zeros(size, dtype="int64")
    seen: dict[float, int] = {}
    for i, v in enumerate(pr.tolist()):
        dup[i] = seen.get(v, 0)
        seen[v] = dup[i] + 1
    slots = first + dup
    tree = np.zeros(size + 1, dtype="int64")
    top = 1 << max(0, size.bit_length() - 1) if size else 0

    def kth(k: int) -> float:
        pos, rem, step = 0, k, top
        while step:
            nxt = pos + step
            if nxt <= size and tree[nxt] < rem:
                pos = nxt
                rem -= tree[nxt]
            step >>= 1
        return float(values[pos])

    answers = np.empty(len(qs))
    i = 0
    for j in np.argsort(qs, kind="stable"):
        while i < size and pe[i] < qs[j]:
            x = int(slots[i]) + 1
            while x <= size:
                tree[x] += 1
                x += x & -x
            i += 1
        v = kth(int(qk[j]))
        if q_self[j] and not v < q_rself[j]:
            v = kth(int(qk[j]) + 1)
        answers[j] = v
    return answers


def _fine(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per (key, open value bucket): exact rank queries over the bucket's peers in end order."""
    out_g, out_j, out_a = [], [], []
    if len(pdf):
        order, starts, ends = _groups(pdf, ["g", "vb"])
        kind = pdf["kind"].to_numpy()[order]
        g = pdf["g"].to_numpy(dtype=object)[order]
        jid = pdf["jid"].to_numpy(dtype=object)[order]
        s = pdf["s"].to_numpy(dtype="float64", na_value=np.nan)[order]
        k = pdf["k"].to_numpy(dtype="float64", na_value=np.nan)[order]
        me = pdf["self_in_bucket"].to_numpy(dtype=object)[order]
        rs = pdf["r_self"].to_numpy(dtype="float64", na_value=np.nan)[order]
        e = pdf["e"].to_numpy(dtype="float64", na_value=np.nan)[order]
        r = pdf["r"].to_numpy(dtype="float64", na_value=np.nan)[order]
        for a, b in zip(starts, ends):
            qi = np.flatnonzero(kind[a:b] == 0) + a
            if not len(qi):
                continue
            pi = np.flatnonzero(kind[a:b] == 1) + a
            ans = _kth_sweep(e[pi], r[pi], s[qi], k[qi], [bool(x) for x in me[qi]], rs[qi])
            out_g.extend(g[qi])
            out_j.extend(jid[qi])
            out_a.extend(ans.tolist())
    return pd.DataFrame(
        {"g": pd.Series(out_g, dtype=object), "jid": pd.Series(out_j, dtype=object), "answer": pd.Series(out_a, dtype="float64")}
    )


def prefix_lower_medians(jobs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per job: number of peers (same ``key``) that ended before it started, and their lower median.

    ``jobs`` has the key columns, ``jid``, ``s`` (start), ``e`` (end) and ``r``
    (run time); ``s`` and ``e`` as comparable doubles. Jobs with a NULL ``e``
    or ``r`` are no peers. Returns the key columns, ``jid``, ``n_history``
    and ``median`` (NULL without peers).
    """
    ship_package(jobs.sparkSession)
    # The key as one exact text value (JSON of the key columns), so groups never merge.
    # Both the job rows and the coarse answers feed several later steps: their
    # lineage is cut with reliable checkpoints (in the session's checkpoint folder).
    keyed = jobs.withColumn("g", F.to_json(F.struct(*key))).checkpoint(eager=True)
    peers = keyed.where(F.col("e").isNotNull() & F.col("r").isNotNull())
    cuts = peers.groupBy("g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("e", QUANTILES, 10_000).alias("_qe"),
        F.percentile_approx("r", QUANTILES, 10_000).alias("_qr"),
    )
    cuts = cuts.select(
        "g",
        _thin(F.col("_qe"), "_n").alias("tcuts"),
        _thin(F.col("_qr"), "_n").alias("vcuts"),
    ).checkpoint(eager=True)

    tagged_peers = _salted(peers.select("g", "jid", "e", "r"), cuts, ["g"], F.xxhash64("jid")).select(
        "g", "jid", "e", "r", block_of(F.col("e"), F.col("tcuts")).alias("tb"), block_of(F.col("r"), F.col("vcuts")).alias("vb")
    ).checkpoint(eager=True)

    # Dense prefix counts: for every time block t and value bucket b of a key, the
    # number of peers in earlier blocks (the block ids of a key are -1 .. 2*len(cuts)).
    counts = tagged_peers.groupBy("g", "tb", "vb").agg(F.count(F.lit(1)).alias("c"))
    grid = (
        cuts.select("g", F.explode(F.sequence(F.lit(-1), 2 * F.size("tcuts"))).alias("tb"))
        .join(counts.select("g", "vb").distinct(), "g")
    )
    running = Window.partitionBy("g", "vb").orderBy("tb").rowsBetween(Window.unboundedPreceding, -1)
    # A point bucket holds one value (its cut); carry it so answers need no cut lists.
    point_values = tagged_peers.where(F.col("vb") % 2 == 0).groupBy("g", "vb").agg(F.max("r").alias("pv"))
    prefix = (
        grid.join(counts, ["g", "tb", "vb"], "left")
        .select("g", "tb", "vb", F.coalesce(F.sum("c").over(running), F.lit(0)).alias("cnt"))
        .where(F.col("cnt") > 0)
        .join(point_values, ["g", "vb"], "left")
    )

    # Queries: every job of a key, homed at the open time block containing its start.
    queries = _salted(keyed.select("g", "jid", "s", "e", "r"), cuts, ["g"], F.xxhash64("jid"))
    queries = queries.select(
        "g",
        "jid",
        "s",
        "r",
        F.when(
            F.col("tcuts").isNull(), F.lit(None)
        ).otherwise(2 * F.size(F.filter(F.col("tcuts"), lambda b: b < F.col("s"))) - 1).cast("int").alias("h"),
        (F.col("e").isNotNull() & F.col("r").isNotNull() & (F.col("e") < F.col("s"))).alias("self_peer"),
        F.when(F.col("vcuts").isNotNull() & F.col("r").isNotNull(), block_of(F.col("r"), F.col("vcuts"))).alias("self_vb"),
    )
    no_peers = queries.where(F.col("h").isNull()).select("g", "jid", F.lit(0).cast("long").alias("n_history"), F.lit(None).cast("double").alias("answer"))
    homed = queries.where(F.col("h").isNotNull())

    schema = "g string, h int, kind int, jid string, s double, r double, self_peer boolean, self_vb int, e double, vb int, cnt long"
    part_q = homed.select("g", "h", F.lit(0).alias("kind"), "jid", "s", "r", "self_peer", "self_vb",
                          F.lit(None).cast("double").alias("e"), F.lit(None).cast("int").alias("vb"), F.lit(None).cast("long").alias("cnt"))
    part_p = tagged_peers.where(F.col("tb") % 2 != 0).select(
        "g", F.col("tb").alias("h"), F.lit(1).alias("kind"), "jid", F.lit(None).cast("double").alias("s"), "r",
        F.lit(None).cast("boolean").alias("self_peer"), F.lit(None).cast("int").alias("self_vb"),
        "e", "vb", F.lit(None).cast("long").alias("cnt"))
    # Prefix rows use ``r`` for the point value of their bucket.
    part_c = prefix.select(
        "g", F.col("tb").alias("h"), F.lit(2).alias("kind"), F.lit(None).cast("string").alias("jid"),
        F.lit(None).cast("double").alias("s"), F.col("pv").alias("r"), F.lit(None).cast("boolean").alias("self_peer"),
        F.lit(None).cast("int").alias("self_vb"), F.lit(None).cast("double").alias("e"), "vb", "cnt")
    coarse_in = part_q.unionByName(part_p).unionByName(part_c)
    n_buckets = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coarse = (
        coarse_in.select(*[f.split()[0] for f in schema.split(", ")])
        .withColumn("_b", F.pmod(F.xxhash64("g", "h"), F.lit(n_buckets)))
        .groupBy("_b")
        .applyInPandas(_coarse, _COARSE_OUT)
        .checkpoint(eager=True)
    )

    fine_q = coarse.where(F.col("fine_bucket").isNotNull()).select(
        "g", F.col("fine_bucket").alias("vb"), F.lit(0).alias("kind"), "jid", "s", "k", "self_in_bucket", "r_self",
        F.lit(None).cast("double").alias("e"), F.lit(None).cast("double").alias("r"))
    fine_p = tagged_peers.where(F.col("vb") % 2 != 0).select(
        "g", "vb", F.lit(1).alias("kind"), "jid", F.lit(None).cast("double").alias("s"), F.lit(None).cast("long").alias("k"),
        F.lit(None).cast("boolean").alias("self_in_bucket"), F.lit(None).cast("double").alias("r_self"), "e", "r")
    fine = (
        fine_q.unionByName(fine_p)
        .withColumn("_b", F.pmod(F.xxhash64("g", "vb"), F.lit(n_buckets)))
        .groupBy("_b")
        .applyInPandas(_fine, _FINE_OUT)
    )

    direct = coarse.where(F.col("fine_bucket").isNull()).select("g", "jid", "n_history", "answer")
    refined = coarse.where(F.col("fine_bucket").isNotNull()).select("g", "jid", "n_history").join(fine, ["g", "jid"])
    answers = direct.unionByName(refined).unionByName(no_peers)
    return keyed.select(*key, "g", "jid").join(answers, ["g", "jid"]).select(*key, "jid", "n_history", F.col("answer").alias("median"))


def _thin(q: Column, n: str) -> Column:
    d = F.array_distinct(F.array_sort(q))
    step = F.greatest(F.lit(1), F.ceil(F.size(d) / F.ceil(F.sqrt(F.col(n)))))
    return F.filter(d, lambda x, i: i % step == 0)


__all__ = ["prefix_lower_medians", "block_of"]
