"""Token files hold what the tokenizer library gives. All texts are made up here."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from promosight.llm.token_files import TokenPart, read_token_files, write_token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, tmp_path, vocabulary):
    rnd, library = random.Random(4), Tokenizer.from_file(vocabulary)
    rows = [(i, " ".join(rnd.choices(["one", "Zwei", "trois", "<|endoftext|>", "4.5"], k=rnd.randint(0, 60)))) for i in range(0, 900, 3)]
    rows += [(1, None), (4, ""), (7, "long " * 60_000), (-5, "below zero"), (None, "no id"), (10, "b"), (10, "a")]
    rnd.shuffle(rows)
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int").repartition(6)
    folder = write_token_files(documents, vocabulary, str(tmp_path / "tokens"))
    expected, start = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert got == expected

    parts = spark.read.parquet(f"{folder}/parts").orderBy("part").collect()
    part = TokenPart(folder, parts[-1].name, parts[-1].width)
    assert part[len(part) - 1].tolist() == [*library.encode(dict(rows)[897], add_special_tokens=False).ids, 2]
    assert sum(r.documents for r in parts) == len(rows)


def test_no_documents(spark, tmp_path, vocabulary):
    folder = write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary, str(tmp_path / "tokens"))
    assert read_token_files(spark, folder).collect() == []
