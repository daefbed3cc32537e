"""Best-fit decreasing against the plain algorithm, and packed pieces against the tokenizer."""

import random
from collections import Counter

import numpy as np

from brisa.llm.bin_packing import best_fit_plan, pack_tightly
from brisa.llm.tokens import tokenizer_file


def plain_best_fit(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(size - length)
    return Counter(rooms)


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for size in (1, 7, 64, 100):
        for _ in range(60):
            lengths = [rng.randint(1, size) for _ in range(rng.randrange(200))]
            plan = best_fit_plan(Counter(lengths).items(), size)
            used, lengths = {}, sorted(lengths, reverse=True)
            for number, length in enumerate(lengths):
                first, each, sequence, offset, own = plan[np.searchsorted(plan[:, 0], number, "right") - 1]
                assert own == length
                ahead = number - first
                used.setdefault(sequence + ahead // each, []).append((offset + ahead % each * length, length))
            for places in used.values():
                end = 0
                for offset, length in sorted(places):
                    assert offset == end
                    end += length
                assert end <= size
            assert Counter(size - sum(n for _, n in p) for p in used.values()) == plain_best_fit(lengths, size)


def test_packed_pieces_hold_all_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [None, "", "one", "one", "a b c " * 100, "long " * 1000, "x" * 32, *("word " * n for n in range(60))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    found = pack_tightly(docs.repartition(5), size=64).collect()
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for p in pieces for x in np.frombuffer(p.ids, np.uint32).tolist()] == ids
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 64)))
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1].tolist()]
        assert all(p.length == 64 for p in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1].tolist()]
        assert sum(p.length for p in pieces) <= 64
    assert pack_tightly(docs.where("false"), size=64).count() == 0
