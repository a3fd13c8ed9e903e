from collections import Counter

import numpy as np
import pyarrow as pa

from kassa.llm.frequencies import shared_values
from kassa.llm.textscan import mix64


def test_counts_are_exact_however_many_values_there_are(spark):
    """Half a million values that one row has, a few that two rows have, and one that all have."""
    rows, own = 250, 2000

    def sets(batch):
        for k in range(batch.num_rows):
            row = batch["id"][k].as_py()
            numbers = np.array([*range(row * own, (row + 1) * own), 10**9 + row, 10**9 + (row + 1) % rows, 2 * 10**9])
            yield pa.RecordBatch.from_pydict({"id": [row], "n": [len(numbers)]}), np.sort(mix64(numbers.astype(np.uint64))), np.array([0, len(numbers)])

    got = {r.id: r for r in shared_values(spark.range(rows), sets, "id bigint, n bigint", 0, 20).collect()}
    names = {int(v): k for k, v in zip([*range(10**9, 10**9 + rows), 2 * 10**9], mix64(np.array([*range(10**9, 10**9 + rows), 2 * 10**9], np.uint64)).tolist())}
    assert len(got) == rows
    for row, r in got.items():
        found = {names[v]: n for v, n in zip(np.frombuffer(r.shared, np.uint64).tolist(), np.frombuffer(r.often, np.uint32).tolist())}
        assert found == {10**9 + row: 2, 10**9 + (row + 1) % rows: 2, 2 * 10**9: rows} and r.n == own + 3


def test_rows_of_one_slice(spark):
    sets = [[1, 2, 3], [], [2, 3, 9], [3, 4, 5, 6]]

    def describe(batch):
        own = [sets[k] for k in batch["id"].to_pylist()]
        size = np.array([len(s) for s in own])
        values = [np.sort(mix64(np.array(s, np.uint64))) for s in own]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(size)], ["id", "n"]), np.concatenate(values), np.append(0, np.cumsum(size))

    often = Counter(v for s in sets for v in s)
    got = {r.id: r for r in shared_values(spark.range(0, 4, 1, 1), describe, "id bigint, n bigint", 50, 3).collect()}
    for k, s in enumerate(sets):
        known = [v for v in s if often[v] > 1]
        if s and 2 * len(known) >= len(s):
            want = sorted((int(mix64(np.array([v], np.uint64))[0]), often[v]) for v in known)
            assert list(zip(np.frombuffer(got[k].shared, np.uint64).tolist(), np.frombuffer(got[k].often, np.uint32).tolist())) == want
        else:
            assert got[k].shared is None and got[k].often is None
