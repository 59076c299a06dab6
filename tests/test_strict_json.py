"""Strict per-value decoding: validity, scalar text and ordered sets."""

import pytest

from tillwise.functions.strict_json import decode_flat_object, decode_ordered_set

NAMES = ("idTrasaccion", "plu")


@pytest.mark.parametrize(
    "raw, status, values",
    [
        (b'{"idTrasaccion":"t1","plu":"121"}', "ok", ("t1", "121")),
        (b"{}", "ok", (None, None)),
        (b'{"plu":121}', "ok", (None, "121")),
        (b'{"plu":true}', "ok", (None, "true")),
        (b'{"plu":false,"idTrasaccion":null}', "ok", (None, "false")),
        (b'{"plu":"1"} x', "ok", (None, "1")),
        (b'{"plu":"1","plu":"2"}', "ok", (None, "2")),
        (b'{"plu":1.50}', "ok", (None, "1.50")),
        (b'{"plu":-2e3}', "ok", (None, "-2e3")),
        (b'  {"plu":" 121 "}\n', "ok", (None, " 121 ")),
        (b'{"\\u0070lu":"\\u00e9A"}', "ok", (None, "éA")),
        (b" null ", "null", None),
        (b"null", "null", None),
    ],
)
def test_valid_objects(raw, status, values):
    got_status, got = decode_flat_object(raw, NAMES)
    assert got_status == status
    assert got == values


@pytest.mark.parametrize(
    "raw",
    [
        b"",
        b"   ",
        b'{"plu":',
        b'[{"plu":"1"}]',
        b'{"plu":"1","x":2}',
        b'{"PLU":"1"}',
        b'{"plu":[1]}',
        b'{"plu":{"a":1}}',
        b"{'plu':'1'}",
        b"ERR scanner buffer overflow",
        b'{"plu":"\xff"}',
        b'{"plu":NaN}',
        b'{"plu":01}',
        b"null x",
        b'{"plu":"a\nb"}',
    ],
)
def test_invalid_objects(raw):
    status, values = decode_flat_object(raw, NAMES)
    assert status not in ("ok", "null")
    assert values is None


def test_sets_keep_first_occurrence_by_kind_and_value():
    status, plus = decode_ordered_set(b'["4011", 4011, "4011", null, true, null, [1, "a"], {"k": "v"}, 4011]')
    assert status == "ok"
    assert plus == ['"4011"', "4011", "null", "true", '[1,"a"]', '{"k":"v"}']


def test_sets_escape_only_quote_backslash_and_controls():
    status, plus = decode_ordered_set('["a\\"b", "c\\\\d", "\\u00e9", "t\\tx"]'.encode())
    assert status == "ok"
    assert plus == ['"a\\"b"', '"c\\\\d"', '"é"', '"t\\tx"']


@pytest.mark.parametrize("raw, status", [(b"[]", "ok"), (b"null", "null"), (b'["1"] tail', "ok")])
def test_set_shapes(raw, status):
    assert decode_ordered_set(raw)[0] == status


@pytest.mark.parametrize("raw", [b'{"a":1}', b'["1"', b"", b"7"])
def test_invalid_sets(raw):
    assert decode_ordered_set(raw)[0] not in ("ok", "null")


def test_sets_take_integers_of_any_length():
    digits = "7" * 5_000
    status, plus = decode_ordered_set(f"[{digits}, {digits}, -0, 0, 1.0, 1.00]".encode())
    assert status == "ok"
    assert plus == [digits, "-0", "1.0"]


def test_sets_take_deeply_nested_elements():
    deep = "[" * 600 + "1" + "]" * 600
    assert decode_ordered_set(f'[{deep}, {deep}, "x"]'.encode()) == ("ok", [deep, '"x"'])


def test_objects_are_one_element_whatever_the_order_of_their_members():
    status, plus = decode_ordered_set(b'[{"a":1,"b":[2]}, {"b":[2],"a":1}, {"a":"1","b":[2]}, {"a":0,"a":1,"b":[2]}]')
    assert status == "ok"
    assert plus == ['{"a":1,"b":[2]}', '{"a":"1","b":[2]}']


def test_reasons_name_the_whole_field():
    name = "q" * 200
    assert name in decode_flat_object(f'{{"{name}":1}}'.encode(), NAMES)[0]
