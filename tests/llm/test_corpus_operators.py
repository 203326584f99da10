"""Corpus operators against plain Python on small made-up texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from recordmatch.llm import mixing, packing, repetition, simhash, token_files
from recordmatch.llm.tokens import Encoder, word_tokenizer_file

SCHEMA = "doc_id long, text string, source string, copy string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: random words, near copies, repeats, odd and empty texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(60)]
    near = [text.replace(text.split()[0], "Changed", 1) for text in base[:25]]
    odd = [
        None, "", " \n\t ", "one", "a b", "a a a a a a a a", "x " * 5000, "It's 5's DON'T we'll ½3² ªº",
        "éte   naïve ΣΑΣ \U0001f600<|endoftext|> z", "same line\nsame line\nother", base[0], base[0],
    ]
    return dict(enumerate(base + near + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "kept") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def true_ids(texts) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_tokenizer_file())
    return {
        i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for i, t in texts.items()
    }


def test_token_files_round_trip(spark, docs, true_ids):
    manifest = token_files.write_tokens(docs, word_tokenizer_file(), length=64)
    start, want = 0, {}
    for i in sorted(true_ids):
        want[i] = (start, len(true_ids[i]), zlib.crc32(true_ids[i].tobytes()))
        start += len(true_ids[i])
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(spark, manifest).collect()}
    assert got == want
    file = manifest.orderBy("start").first()
    reader = token_files.TokenReader(file.tokens)
    every = np.concatenate([true_ids[i] for i in sorted(true_ids)])[: file.n_tokens]
    ids, mask = reader.sequence(1)
    assert ids.tolist() == every[64:128].tolist() and mask.all()
    ids, mask = reader.sequence((file.n_tokens - 1) // 64)
    assert ids[mask].tolist() == every[(file.n_tokens - 1) // 64 * 64 :].tolist()


def test_token_files_of_an_empty_table(spark, docs):
    manifest = token_files.write_tokens(docs.limit(0), word_tokenizer_file())
    assert token_files.read_documents(spark, manifest).count() == 0


def test_encoder_without_pieces_agrees(texts):
    with open(word_tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    every = [t or "" for t in texts.values()]
    # Made-up texts around each character that pieces are split by or made of, control characters included.
    every += [text for c in map(chr, range(256)) for text in (c, f"of{c}e page", f"a {c} 5{c}{c}!")]
    assert Encoder(definition, None).encode(every) == Encoder(definition).encode(every)


def test_packing_is_gapless_and_whole(docs, true_ids):
    rows = packing.pack_documents(docs, word_tokenizer_file(), capacity=256).collect()
    pieces = Counter()
    for row in rows:
        part = true_ids[row.doc_id][row.start : row.start + row.length]
        assert len(part) == row.length and zlib.crc32(part.tobytes()) == row.ids_crc32
        pieces[row.doc_id] += row.length
    assert pieces == {i: len(ids) for i, ids in true_ids.items()}
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(pieces.values()) // 256) + 1


def test_the_fullest_sequence_closes_first():
    sequences = packing.OpenSequences(10, most=2)
    assert [sequences.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: dict[int, int], near) -> dict[int, int]:
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(found[a], found[b])
            changed |= (found[a], found[b]) != (low, low)
            found[a] = found[b] = low
    return found


def test_simhash_groups(docs, texts):
    prints = {i: reference_fingerprint(t) for i, t in texts.items()}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = smallest_reachable(prints, near)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_links_of_a_dense_group(spark, radius):
    """Fingerprints made up around two centres, and some far from any other."""
    draw = random.Random(radius)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for centre in list(prints)[:2]:
        prints |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(60)}
    ids = dict(enumerate(sorted(prints)))
    rows = [(simhash._signed(p), i) for i, p in ids.items()]
    edges = simhash.links(spark.createDataFrame(rows, "fp long, id long"), radius).collect()
    assert all((ids[e.src] ^ ids[e.dst]).bit_count() <= radius for e in edges)
    near = [(a, b) for a, b in combinations(ids, 2) if (ids[a] ^ ids[b]).bit_count() <= radius]
    assert smallest_reachable(ids, [(e.src, e.dst) for e in edges]) == smallest_reachable(ids, near)


def test_every_mask_set_covers_its_radius():
    masks = simhash.covering_masks(2)
    assert all(any(not mask >> a & 1 and not mask >> b & 1 for mask in masks) for a, b in combinations(range(64), 2))


def test_longest_repeats_by_brute_force():
    draw = random.Random(2)
    for n in (0, 1, 2, 5, 40, 90):
        ids = [draw.randint(0, 2) for _ in range(n)]

        def common(i, j, ids=ids):
            k = 0
            while max(i, j) + k < len(ids) and ids[i + k] == ids[j + k]:
                k += 1
            return k

        want = [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        assert repetition.longest_repeats(np.array(ids, dtype=np.int64)).tolist() == want


def test_repetition_counts(docs, texts):
    got = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        words = repetition.WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), len("".join(words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert row.kept <= (not row.base_failed)
    assert got[max(i for i, t in texts.items() if t and "same line" in t)].n_dup_lines == 1


def test_a_pasted_passage_is_dropped_and_clean_text_kept(spark):
    """Made-up texts of distinct words, the second with a third of it pasted again."""
    clean = [f"w{i}" for i in range(300)]
    rows = [(1, " ".join(clean)), (2, " ".join(clean + clean[100:250]))]
    report = repetition.repetition_report(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.kept, r.longest_repeat) for r in report.collect()} == {1: (True, 0), 2: (False, 150)}


def test_mixture_follows_weights(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 < 9 THEN 'small' END AS source", "'c' AS copy"
    )
    weights = {"big": 1.0, "small": 2.0, None: 1.0, "absent": 5.0}
    mixed = mixing.mix_sources(docs, weights, seed=3)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(7500, rel=0.05)
    assert counts["small"] == pytest.approx(15000, rel=0.05)
    assert counts[None] == pytest.approx(7500, rel=0.05)
    again = mixing.mix_sources(docs.repartition(7), weights, seed=3)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    copies = Counter(r.doc_id for r in mixed.where("source = 'small'").collect())
    share = sum(1 for n in copies.values() if n == 2) / 6000
    assert share == pytest.approx(2.5**2 / 2 * np.exp(-2.5), abs=0.03)


def test_mixture_of_an_empty_table(docs):
    assert mixing.mix_sources(docs.limit(0), {"s1": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {})


def test_each_document_has_its_number_of_copies(spark):
    """The number of copies against a Poisson table and the documents' hashes, worked out in Python."""
    docs = spark.range(2_000).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'small', 'big') AS source")
    got = Counter(r.doc_id for r in mixing.mix_sources(docs, {"big": 1.0, "small": 1.5}, seed=5).collect())
    rates = {"small": 2_000 * 1.5 / 2.5 / 500, "big": 2_000 / 2.5 / 1_500}
    seed = xxhash.xxh64_intdigest((5).to_bytes(4, "little"), seed=42)
    for doc_id in range(2_000):
        point = (xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=seed) >> 11) / 2**53
        rate = rates["small" if doc_id % 4 == 0 else "big"]
        copies, below = 0, math.exp(-rate)
        while below <= point:
            copies += 1
            below += math.exp(-rate) * rate**copies / math.factorial(copies)
        assert got[doc_id] == copies
