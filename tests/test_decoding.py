"""Which records the decoders accept; all messages here are made up for the tests."""

import json
from decimal import Decimal

import pytest

from helpers import records, rows_of
from tidemark.operators import canal, debezium, history
from tidemark.plans import canal_views as cv, debezium_views as dv

USER = {"type": "INSERT", "database": "shop", "table": "tb_user", "pkNames": ["user_id"], "data": [{"user_id": "1"}]}
NOT_ONE_OBJECT = ["{0} xyz", "{0}{0}", "{0},{0}", "[{0}]", "{0}]}}"]


def statuses(decoded):
    return [status for _, status in rows_of(decoded, "src_offset", "decode_status")]


def test_text_beside_the_object_is_malformed(spark):
    event = {"op": "c", "after": {"id": 1}, "source": {"db": "crm"}}
    row = {"op": "+I", "data": {"user_id": 1}}
    for good, decode in ((USER, canal.decode_messages), (event, debezium.decode_events)):
        text = json.dumps(good)
        values = [text, f" {text}\n", *[x.format(text) for x in NOT_ONE_OBJECT]]
        assert statuses(decode(records(spark, values))) == ["ok", "ok"] + ["malformed"] * len(NOT_ONE_OBJECT)
    text = json.dumps(row)
    found = history.decode_records(records(spark, [text, *[x.format(text) for x in NOT_ONE_OBJECT]]))
    assert [x for _, x in rows_of(found, "offset", "decode_status")] == ["ok"] + ["malformed"] * len(NOT_ONE_OBJECT)


def test_side_fields_of_other_types_keep_the_message(spark):
    odd = [{"es": "1"}, {"id": "x"}, {"old": 7}, {"sqlType": {"user_id": "text"}}, {"ts": [1]}]
    decoded = canal.decode_messages(records(spark, [USER | x for x in odd]))
    assert statuses(decoded) == ["ok"] * len(odd)
    assert decoded.filter("src_offset = 0").first().es == 1


def test_data_that_is_no_array_of_rows(spark):
    values = [USER | {"data": x} for x in (None, "[text]", {"user_id": "1"}, [{"user_id": "1"}, 3], [{"user_id": "5\n"}])]
    assert statuses(canal.decode_messages(records(spark, values))) == ["no_data"] * 3 + ["bad_key"] * 2


def test_order_amounts_are_exact_or_set_aside(spark):
    amounts = ["12.34", "12.340", "-7", "12.345", "1e2", " 7 "]
    order = USER | {"table": "tb_order", "pkNames": ["order_id"]}
    log = records(spark, [order | {"data": [{"order_id": str(i), "amount": x}]} for i, x in enumerate(amounts)])
    assert rows_of(cv.order_changes(log), "order_id", "amount") == [(0, Decimal("12.34")), (1, Decimal("12.34")), (2, Decimal("-7.00"))]
    assert rows_of(cv.order_conversion_quarantine(log), "src_offset") == [(3,), (4,), (5,)]


def test_payment_values_are_exact_or_set_aside(spark):
    images = ['{"id":1,"amount":7.10}', '{"id":2,"amount":"7.1"}', '{"id":3,"amount":null}', '{"id":4,"amount":1.005}', '{"id":1.9}']
    log = records(spark, [f'{{"op":"c","after":{x}}}' for x in images], topic=dv.PAYMENTS_TOPIC)
    expected = {1: Decimal("7.10"), 2: Decimal("7.10"), 3: None}
    assert {r.id: r.amount for r in dv.payment_changes(log).collect()} == expected
    assert {r.id: r.amount for r in dv.latest_payments(log).collect()} == expected
    assert rows_of(dv.payment_conversion_quarantine(log), "src_offset") == [(3,), (4,)]


def test_history_keeps_an_old_row_without_a_usable_key(spark):
    change = USER | {"type": "UPDATE", "old": [{"user_id": "none"}]}
    found = cv.to_history(records(spark, [change]))
    assert rows_of(found, "step", "op") == [(0, "-U"), (1, "+U")]
    assert json.loads(found.filter("step = 0").first().value)["data"]["user_id"] is None


@pytest.mark.parametrize("behind", ['],"x":[1', ']]],"x":[[[1', ' ] ] ] , "x":[[[{}', ']]],"only":[[[{}', "]]]", "{}", ",{}"])
def test_text_that_closes_the_reader_s_brackets_is_no_object(spark, behind):
    """Made-up values: a good message with text behind it."""
    good = json.dumps({"data": [{"user_id": "1"}], "type": "INSERT", "database": "shop", "table": "tb_user", "pkNames": ["user_id"], "note": "]]]"})
    rows = canal.decode_messages(records(spark, [good, good + behind])).orderBy("src_offset").collect()
    assert [r.decode_status for r in rows] == ["ok", "malformed"]
