import json

import pytest

from kassa.functions.jsonf import entries_of


def test_entries_keep_numbers_as_written():
    # made-up row image for the test
    doc = '{"a": "x", "b": 1.50, "big": 12345678.91, "n": null, "o": {"k": [1, 2.0]}, "t": true, "e": 1e5}'
    got = {e["key"]: (e["value_type"], e["value_text"], e["value_json"]) for e in entries_of(doc)}
    assert got["a"] == ("string", "x", '"x"')
    assert got["b"] == ("number", "1.50", "1.50")
    assert got["big"] == ("number", "12345678.91", "12345678.91")
    assert got["n"] == ("null", None, "null")
    assert got["o"][0:2] == ("object", None) and json.loads(got["o"][2]) == {"k": [1, 2.0]}
    assert got["t"] == ("boolean", "true", "true")
    assert got["e"] == ("number", "1e5", "1e5")
    assert entries_of("[1, 2]") is None and entries_of("not json") is None and entries_of(None) is None
