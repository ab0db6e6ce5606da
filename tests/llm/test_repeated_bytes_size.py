"""What parts tell each other about their strings stays small, whatever the ids."""

from __future__ import annotations

import numpy as np

from sheetmend.llm import repeated_bytes


def test_first_documents_take_no_more_room_for_large_ids():
    random = np.random.default_rng(5)
    strings = np.sort(random.integers(1 << 62, size=20_000).astype(np.uint64))
    places = random.integers(500, size=len(strings))
    for ids in (np.arange(500), np.sort(random.integers(-(1 << 62), 1 << 62, size=500))):
        firsts = ids[places].astype(np.int64)
        told = repeated_bytes._notices(0, 2, 1, strings, firsts).to_pylist()[0]
        assert len(told["firsts"]) < 2 * len(strings)
        assert len(told["strings"]) < 7 * len(strings)
        answer = repeated_bytes._answered(repeated_bytes._table([tuple(told.values())], repeated_bytes._NOTICE)).to_pylist()[0]
        assert np.unpackbits(np.frombuffer(answer["first"], np.uint8), count=len(strings)).all()
