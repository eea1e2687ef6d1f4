"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import xxhash

from made_documents import documents, empty
from tocsin.llm.exact_dedup import ContentTable, distinct_texts, duplicate_report
from tocsin.llm.simhash import fingerprint, local_links, near_duplicates, near_links, one_of_each


def lowered(text):
    return (text or "").encode().lower()


def groups_of(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[lowered(row.text)].append(row.doc_id)
    return groups


def test_duplicate_report_matches_brute_force(documents):
    rows = documents.collect()
    want = sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text).hexdigest())
        for text, ids in groups_of(rows).items()
        for i in ids
    )
    got = duplicate_report(documents).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len(groups_of(rows))


def test_full_tables_deal_texts_again(documents):
    """With room for a few texts only, several rounds settle every text once."""
    few = distinct_texts(documents, table_bytes=500, fold_bytes=100)
    got = {lowered(r.text): (r.doc_id, r.group_size) for r in few.collect()}
    want = {t: (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups_of(documents.collect()).items()}
    assert got == want and few.count() == len(want)


def test_content_table_compares_whole_texts():
    table = ContentTable(1 << 20)
    texts = [b"%d" % (i % 3000) for i in range(9000)]
    assert [table.place(t) for t in texts] == [i % 3000 for i in range(9000)]


def plain_fingerprint(text):
    words = lowered(text).split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows):
    """Smallest id reachable, by comparing every pair."""
    prints = [plain_fingerprint(r.text) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {x: min((r.doc_id for r, y in zip(rows, label) if y == x and r.doc_id is not None), default=None) for x in label}
    return prints, label, [least[x] for x in label]


def test_near_duplicates_match_all_pairs(documents):
    rows = documents.collect()
    prints, label, least = components(rows)
    got = near_duplicates(documents).collect()
    want = sorted((str(r.doc_id), fp, str(c)) for r, fp, c in zip(rows, prints, least))
    assert sorted((str(r.doc_id), r.fp % (1 << 64), str(r.component_id)) for r in got) == want
    assert all(fingerprint((r.text or "").encode()) == fp for r, fp in zip(rows, prints))
    kept = one_of_each(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(label))


def test_local_links_and_tiles_connect_the_same(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds, (seeds[:, None] ^ flips).ravel(), (seeds[:, None] ^ flips ^ flips[::-1]).ravel()]))

    def parts(links):
        label = {int(p): int(p) for p in prints.view(np.int64)}
        for a, b in links:
            old, new = label[a], label[b]
            label = {k: new if v == old else v for k, v in label.items()}
        return sorted(map(sorted, ({k for k, v in label.items() if v == x} for x in set(label.values()))))

    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    want = parts((int(prints.view(np.int64)[i]), int(prints.view(np.int64)[j])) for i, j in zip(*near.nonzero()) if i < j)
    a, b = local_links(prints, 3)
    assert parts(zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())) == want
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    assert parts((r.a, r.b) for r in near_links(table, tile=8).collect()) == want


def test_empty_tables(empty):
    assert duplicate_report(empty).count() == distinct_texts(empty).count() == 0
    assert near_duplicates(empty).count() == one_of_each(empty).count() == 0
