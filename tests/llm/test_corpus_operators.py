"""Corpus operators against brute force, round trips and odd rows. All texts and data are made up here."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from promosight.llm import (
    benchmark_leaks,
    near_vectors,
    packing,
    page_archive,
    queries,
    repeated_lines,
    repeated_passages,
    similar_texts,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choice("abdeilnorst") for _ in range(rnd.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with exact and edited copies, shared passages, repeated words and odd cases."""
    rnd = random.Random(5)
    base, passage = invented(rnd, 120), invented(rnd, 40)
    rows = [" ".join(base)] * 3
    for edits in (1, 2, 3, 6, 12):
        own = list(base)
        for _ in range(edits):
            own[rnd.randrange(len(own))] = "edited"
        rows.append(" ".join(own))
    rows += [" ".join(invented(rnd, 30) + passage + invented(rnd, 20)) for _ in range(4)]
    rows += [None, "", " \n\t ", "one", "One", "la " * 200, "Straße ÉTÉ <|endoftext|>it's 中文 3.14", "x" * 3000, " ".join(invented(rnd, 2500))]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a column whose name clashes with results, in several partitions."""
    return spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(documents, texts, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(documents, vocabulary).collect()}
    for i, text in texts:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 2048)


def test_packed_pieces_hold_every_id_once(documents, texts, vocabulary):
    from tokenizers import Tokenizer

    library, pieces, sequences = Tokenizer.from_file(vocabulary), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, vocabulary).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0


def test_packing_keeps_all_limits(spark):
    rnd = random.Random(2)
    rows = [(i, n := rnd.randint(0, 90), rnd.randint(0, n)) for i in range(400)] + [(400, None, None), (401, 500, 3)]
    sizes, limits, used = {i: (n or 0, m or 0) for i, n, m in rows}, packing.Limits(100, 4, 60), defaultdict(list)
    frame = spark.createDataFrame(rows, "example_id long, n_tokens long, n_loss_tokens long").coalesce(1)
    placed = packing.pack_examples(frame, limits).collect()
    assert sorted(r.example_id for r in placed) == sorted(sizes)
    for r in placed:
        if r.sequence_id is not None:
            used[r.sequence_id].append(sizes[r.example_id])
    for own in used.values():
        assert len(own) == 1 or (sum(n for n, _ in own) <= 100 and len(own) <= 4 and sum(m for _, m in own) <= 60)


def test_repeated_passages_equal_brute_force(documents, texts):
    size, words = 10, {i: WORD.findall(t or "") for i, t in texts}
    seen = Counter(tuple(w[k:k + size]) for w in words.values() for k in range(len(w) - size + 1))
    for r in repeated_passages.remove_repeated(documents, window=size).collect():
        own, gone = words[r.doc_id], set()
        for k in range(len(own) - size + 1):
            if seen[tuple(own[k:k + size])] > 1:
                gone.update(range(k, k + size))
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_equal_brute_force(documents, texts, size, percent):
    sets, group = {}, {i: i for i, _ in texts}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(documents, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_short_similar_pairs_equal_brute_force(spark, percent):
    """Isolated pairs of 4 to 20 words, one of which has up to three words more."""
    rnd, rows, linked = random.Random(8), [], set()
    for pair in range(400):
        n, more = rnd.randint(4, 20), rnd.randint(0, 3)
        words = [f"w{pair}x{k}" for k in range(n + more)]
        rows += [(2 * pair, " ".join(words[:n])), (2 * pair + 1, " ".join(words))]
        if 100 * n >= percent * (n + more):
            linked.add(pair)
    got = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, percent).collect()
    assert {r.doc_id // 2 for r in got if r.component_id != r.doc_id} == linked


def test_repeated_lines_keep_the_first_copy(spark):
    long = "a line that many pages of one site have in common"
    rows = [(1, f"start\n{long}\nend"), (2, f"other\n  {long} \nmore"), (3, "short one\nof two lines that go\nunlike"),
            (4, "short one\n\nof two lines that go\nagain"), (5, None), (6, ""), (7, "start"), (8, long)]
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), min_words=6).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other\nmore", 1), 3: (rows[2][1], 0), 4: ("again", 3), 5: (None, 0), 6: ("", 0),
                   7: ("start", 0), 8: ("", 1)}


def test_repeated_runs_of_lines_equal_brute_force(spark):
    rnd = random.Random(6)
    pool = [" ".join(invented(rnd, n)) for n in (1, 1, 2, 2, 3, 5, 5, 9, 12)]
    rows = [(i, "\n".join(rnd.choices(pool, k=rnd.randint(1, 9)))) for i in range(60)]
    rows += [(100, "a b c d e\nf g\nh i j k l\nend"), (101, "x\na b c d e\nf g\nh i j k l\ny"),
             (102, "one two three four five six seven eight\nthe tail\nown"), (103, "one two three four five six seven eight\nthe tail\nother")]
    seen, expected = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if len(" ".join(run).split()) >= 8:
                    if run in seen:
                        gone.update(range(a, b))
                    seen.add(run)
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert (expected[101], expected[103]) == ("x\ny", "other")


@pytest.mark.parametrize("front", [True, False])
def test_benchmark_items_without_one_end_are_found(spark, front):
    """Copies whose first or last fifth is rewritten; common words are rare only near the start."""
    rnd = random.Random(9)
    common, items = invented(rnd, 60), []
    for _ in range(100):
        n = rnd.randint(20, 60)
        items.append(invented(rnd, n // 5) + rnd.choices(common, k=n - n // 5))
    rows = []
    for i, item in enumerate(items):
        gone = len(item) // 5
        kept = invented(rnd, gone) + item[gone:] if front else item[:-gone] + invented(rnd, gone)
        rows.append((i, " ".join(invented(rnd, 40) + kept + invented(rnd, 40))))
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    recall = len({r.doc_id for r in found if r.doc_id == r.item_id})
    assert recall >= 98, recall


def test_benchmark_items_are_found_with_edits(spark):
    rnd = random.Random(3)
    items = [invented(rnd, rnd.randint(20, 60)) for _ in range(30)]
    rows = []
    for i, item in enumerate(items):
        edited = [w for k, w in enumerate(item) if k % 12 != 7]
        rows.append((i, " ".join(invented(rnd, 40) + edited + invented(rnd, 15)).upper()))
    rows += [(100, None), (101, ""), (102, " ".join(invented(rnd, 300)))]
    bench = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (90, None), (91, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, bench, benchmark_leaks.Search(items_per_pass=20)).collect()
    assert all(r.doc_id == r.item_id and r.edits <= r.item_words // 5 for r in found)
    assert len({r.doc_id for r in found}) >= 29


def test_vector_links_equal_brute_force(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(6, 16))
    values = [centres[i % 6] + rnd.normal(size=16) * 0.09 for i in range(150)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(values)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [1.0], 0)]
    got = {r.vec_id: r for r in near_vectors.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.98).collect()}
    unit, label = near_vectors.unit(np.array(values)), np.arange(150) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(150)
    for _ in range(150):
        group = np.minimum(group, np.where(linked, group, 999).min(axis=1))
    assert linked.any()
    assert {i: (got[i].n_links, got[i].component_id, got[i].kept) for i in range(150)} == {
        i: (linked[i].sum(), group[i], group[i] == i) for i in range(150)}
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_vectors_are_stored_once_and_linked_across_blocks(spark):
    rnd, n = np.random.default_rng(2), 3 * near_vectors.BLOCK
    values = rnd.normal(size=(n, 12))
    values[n // 2:n // 2 + 900] = values[:900] + rnd.normal(size=(900, 12)) * 0.1
    vectors = spark.createDataFrame([(i, [float(x) for x in v], "ab"[i % 7 == 0]) for i, v in enumerate(values)], "vec_id long, embedding array<double>, label string")
    blocks = near_vectors._blocks(vectors.selectExpr("vec_id id", "label", "embedding v", "12 width"), {12: near_vectors.unit(values[:8])})
    assert sorted(i for r in blocks.collect() for i in np.frombuffer(r.ids, np.int64)) == list(range(n))
    unit, label = near_vectors.unit(values), np.arange(n) % 7 == 0
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert linked.sum() > n + 500
    assert {r.vec_id: r.n_links for r in near_vectors.link_vectors(vectors).collect()} == dict(enumerate(linked.sum(axis=1) - 1))


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0 + i % 2 * 1e-3] * (3 + i // 4), 0) for i in range(12)] + [(20, [1.0, -1.0], 0), (21, [1.0, -1.0], 1), (22, [2.0, -2.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {**{i: (3, i // 4 * 4) for i in range(12)}, 20: (1, 20), 21: (0, 21), 22: (1, 20)}


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "u", "same é"), (2, "u", "same é"), (3, None, None), (4, "u", ""), (5, "u", "long\r\n\r\n" * 900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    page_archive.write_archive(pages, str(tmp_path / "archive"), chunk=1000)
    chunks = page_archive.read_archive(spark, str(tmp_path / "archive")).collect()
    assert all(r.intact for r in chunks)
    assert sorted(r.chunk for r in chunks if r.page_id == 5) == list(range(8))
    got = {r.page_id: r for r in page_archive.archive_pages(pages, str(tmp_path / "second")).collect()}
    for page, _, html in rows:
        raw = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}


def test_archive_files_hold_resolvable_records(spark, tmp_path):
    """The files as a plain gzip and WARC reader sees them: each reference names a record, chunks join to the payload."""
    long = "".join(map(chr, range(1, 3000)))
    rows = [(1, "u", "same"), (2, "u", "same"), (9, "u", long)]
    page_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"), chunk=1000)
    content, found = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "a").glob("part-*")), {}
    while content:
        head, content = content.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        found[fields["WARC-Record-ID"]] = fields, content[:size]
        content = content[size + 4:]
    revisits = [fields for fields, _ in found.values() if fields["WARC-Type"] == "revisit"]
    assert [found[r["WARC-Refers-To"]][1] for r in revisits] == [b"same"]
    parts = sorted((int(fields["WARC-Segment-Number"]), part) for fields, part in found.values() if fields["Page-ID"] == "9")
    assert b"".join(part for _, part in parts).decode() == long and len(parts) > 5


def test_archive_files_are_read_in_splits(spark, tmp_path):
    """Records survive where their file is cut into many pieces; odd ids and repeated rows keep their rows."""
    rnd = random.Random(3)
    rows = [(i, None, "".join(rnd.choices("abc\r\n\x00é\x1f", k=rnd.randint(0, 3000)))) for i in range(300)] + [(None, "u", "x"), (None, "u", "y")]
    rows += rows[:2]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = page_archive.archive_pages(pages, str(tmp_path / "a"), min_bytes=1).collect()
        assert page_archive.read_archive(spark, str(tmp_path / "a")).rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = [(i, base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()) for i, _, html in rows]
    assert sorted(map(str, expected)) == sorted(str((r.page_id, r.payload_digest)) for r in got)
