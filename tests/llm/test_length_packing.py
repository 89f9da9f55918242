"""Packing by length against the tokenizer and against the rule applied one row at a time; all texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kindred.llm import length_packing
from kindred.llm.tokens import default_tokenizer, tokenizer_json


def test_patterns_equal_placing_rows_one_by_one():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = np.sort(rng.integers(1, rng.integers(2, 65), rng.integers(1, 300)))[::-1]
        sequence, offset = length_packing.shortest_pack_first(lengths, 64)
        fills = []
        for length in lengths.tolist():
            emptiest = min(fills, default=64)
            if emptiest + length > 64:
                fills.append(length)
            else:
                fills[fills.index(emptiest)] += length
        assert sorted(np.bincount(sequence, weights=lengths).astype(int)) == sorted(fills)
        for s in range(len(fills)):
            inside = np.argsort(offset[sequence == s])
            sizes = lengths[sequence == s][inside]
            assert offset[sequence == s][inside].tolist() == (np.cumsum(sizes) - sizes).tolist()


@pytest.mark.parametrize("group", [16_384, 50])
def test_every_id_lies_in_one_piece(spark, monkeypatch, group):
    monkeypatch.setattr(length_packing, "GROUP_DOCUMENTS", group)
    rng = random.Random(2)
    texts = [None, "", " ", "word " * 700, *["stone river " * 18] * 150,
             *[" ".join(rng.choices("a cloud, leaf; tree.".split(), k=rng.randrange(80))) for _ in range(200)]]
    rows = [(i if i < 250 else 7, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    definition = tokenizer_json(default_tokenizer("byte_bpe_50k.json"))
    got = length_packing.pack_by_length(docs, definition, 64).toPandas()
    plain = Tokenizer.from_str(definition)
    wanted = [plain.encode(t or "", add_special_tokens=False).ids + [0] for _, t, _ in rows]
    assert got.length.sum() == sum(map(len, wanted))
    for i in range(250):
        if i != 7:
            mine = got[got.doc_id == i].sort_values("start")
            assert [x for ids in mine.ids for x in ids] == wanted[i] and (mine.doc_tokens == len(wanted[i])).all()
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
               for r in got.itertuples())
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == (s.length.cumsum() - s.length).tolist() and s.length.sum() <= 64
    # 150 equal texts of 37 ids fit no two in a sequence; without cuts more than a third would be padding.
    assert got.sequence_id.nunique() * 64 < 1.05 * got.length.sum() + 64 * 2 * -(-len(rows) // group)
    narrow = length_packing.pack_by_length(docs, definition, 64, with_ids=False)
    assert "ids" not in narrow.columns and narrow.count() == len(got)
    assert length_packing.pack_by_length(docs.limit(0), definition).count() == 0
