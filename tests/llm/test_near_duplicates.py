"""Duplicate search over texts and vectors against brute force on small rows."""

from __future__ import annotations

import numpy as np
import xxhash

from transitlake.llm import components, simhash_dedup, vector_dedup


def groups_of(nodes, linked) -> dict:
    """Smallest reachable node of each, by walking all links."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40, 60)] + [(100 + i, 100) for i in range(1, 30)] + [(7, 5), (5, 7), (9, 9)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = groups_of({n for e in edges for n in e}, edges)
    want.pop(9)
    assert got == want
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_fingerprint_is_a_majority_vote_of_shingle_hashes():
    text = "One two\tTWO  two three É"
    shingles = ["one two two", "two two two", "two two three", "two three É"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(text) == want
    assert simhash_dedup.fingerprint("A  b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(" \n") == 0


def test_links_connect_all_close_fingerprints_even_in_crowds(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63, 12)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(25):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            prints.add(int(np.int64(c) ^ np.bitwise_or.reduce(np.int64(1) << flips.astype(np.int64))))
    prints = sorted(prints)
    close = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:]
             if (a ^ b) & (2**64 - 1) and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    want = groups_of(prints, close)
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    for crowd in (2, 2048):
        links = simhash_dedup.fingerprint_links(frame, crowd=crowd).collect()
        assert groups_of(prints, [(r.src, r.dst) for r in links]) == want


def test_documents_keep_one_of_each_group(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "x"), (3, long.upper(), "x"), (9, long + " more", None), (4, "other text here", "x"),
            (8, None, "x"), (7, "", "x"), (4, "other text here", "x"), (None, "alone", "x"), (None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash_dedup.simhash_groups(docs).collect()
    assert len(got) == len(rows)
    of = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert of == {5: 3, 3: 3, 9: 3, 4: 4, 8: 7, 7: 7}
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 3, 4, 7]
    assert simhash_dedup.simhash_groups(docs.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    near = np.concatenate([base, *(base[:6] + rng.normal(size=(6, 16)) * s for s in (0.02, 0.05, 0.08, 0.1, 0.12))])
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(near)]
    rows += [(200 + i, near[0].tolist(), 0, "x") for i in range(5)] + [(300, (near[0] * 3).tolist(), 0, "x")]
    odd = [(400, None, 0, "x"), (401, [0.0] * 16, 0, "x"), (402, [float("nan")] * 16, 0, "x"), (403, [], 0, "x"),
           (404, near[0].tolist(), None, "x"), (405, [None] + [1.0] * 15, 0, "x"), (406, [1.0, 2.0], 0, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, component long".replace(
        "component long", "node string"))
    close = []
    for i, (a, u, k, _) in enumerate(rows):
        for b, v, m, _ in rows[i + 1:]:
            cosine = np.dot(u, v) / np.linalg.norm(u) / np.linalg.norm(v)
            if k == m and cosine >= 0.98:
                close.append((a, b))
    want = groups_of([r[0] for r in rows + odd], close)
    for piece in (4, 4096):
        got = vector_dedup.near_duplicate_vectors(frame, window=32, piece=piece).collect()
        assert {r.vec_id: r.component_id for r in got} == want
        assert {r.vec_id: r.n_links for r in got} == {n: sum(n in e for e in close) for n in want}
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_isolated_pairs_are_found_where_a_label_points_one_way(spark):
    rng = np.random.default_rng(8)
    # Made-up vectors at a mean cosine of 0.9, the last 200 each with one near-duplicate.
    base = rng.normal(size=(4000, 64)) / 8 + 3 * np.eye(64)[0]
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=(200, 64))
    aside -= (aside * base[-200:]).sum(axis=1, keepdims=True) * base[-200:]
    near = base[-200:] + 0.2 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    unit = np.concatenate([base, near / np.linalg.norm(near, axis=1, keepdims=True)])
    close = np.argwhere(np.triu(unit @ unit.T >= 0.98, 1)).tolist()
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    got = vector_dedup.near_duplicate_vectors(frame, window=16, piece=1024).collect()
    assert {r.vec_id: r.component_id for r in got} == groups_of(range(len(unit)), close)
    assert sum(r.n_links for r in got) == 2 * len(close) >= 400
