"""Published documents: cutting them into members, and setting up from scratch. All feeds here are made up for the test."""

from __future__ import annotations

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cardledger.plans import jobs, published
from cardledger.sources.documents import document_members, members, pieces, read_documents
from cardledger.sources.feeds import read_catalog_feed, read_price_feed
from cardledger.sources.store import TableStore

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(alphabet='a"\\{}[],:é\n', max_size=6),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(alphabet='k"\\}', max_size=3), inner, max_size=3),
    max_leaves=8,
)


def cut(text: bytes, size: int) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.sampled_from(["meta", "data", "more"]), st.dictionaries(st.text(max_size=4), VALUES, max_size=4)), st.integers(1, 30))
def test_members_are_those_of_the_parsed_document(document, size):
    text = json.dumps(document, ensure_ascii=False).encode()
    assert [(k, json.loads(v)) for k, v in members(cut(text, size))] == list(document.get("data", {}).items())


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 60), st.sampled_from([b"", b"}", b",", b'"', b"x", b"]", b":"]))
def test_only_valid_documents_are_read(place, added):
    text = b'{"meta": {"v": [1, "a,b"]}, "data": {"X": {"c": [{}]}, "Y": 2}}'
    text = text[:place] + added + text[place + 1 :]
    try:
        json.loads(text)
        list(members(cut(text, 7)))
    except ValueError:
        with pytest.raises(ValueError):
            list(members(cut(text, 7)))


def test_a_member_is_there_before_the_rest_is_read():
    def document():
        yield b'{"data": {"first": {"cards": []}, '
        raise AssertionError("read on before the first member was taken")

    assert next(members(document())) == ("first", ' {"cards": []}')


def test_archives_with_several_parts_are_read_to_the_end():
    packed = gzip.compress(b"ab" * 2_000_000) + gzip.compress(b"end")
    assert b"".join(pieces(packed)) == b"ab" * 2_000_000 + b"end"


def card(number: int, **fields) -> dict:
    return {"uuid": f"u{number}", "name": f"Card {number}", "number": str(number), "manaValue": 1.5, "colors": ["W"]} | fields


SETS = {
    "BBB": {"code": "BBB", "name": "Second", "cards": [card(1), card(2, manaValue="unknown", power=3, colors="none", edhrecRank={"r": 1})]},
    "AAA": {"name": None, "cards": [card(3, legalities="none"), card(1, name="Last wins"), {"name": "no uuid"}, card(4, extra=[1])]},
    "CCC": {"code": "CCC"},
}
PRICES = {
    "u1": {"paper": {"tcgplayer": {"retail": {"normal": {"2026-12-01": 1.0, "2026-12-02": 2.0}}}}},
    "u2": {"paper": None}, "u9": {"paper": {"tcgplayer": {"retail": {"normal": {"2026-12-01": 9.0}}}}},
}


def write_feeds(folder) -> None:
    for name, data in (("catalog/all.json.gz", SETS), ("prices/p.json", PRICES)):
        path = folder / "published" / name
        path.parent.mkdir(parents=True)
        text = json.dumps({"meta": {"data": {"not": "this"}}, "data": data}).encode()
        path.write_bytes(gzip.compress(text) if name.endswith("gz") else text)
    (folder / "published/catalog/broken.json.gz").write_bytes(gzip.compress(b'{"data": {"X": {"cards": []}}}' * 9)[:-12])


def test_fresh_setup_replaces_both_tables(spark, tmp_path):
    write_feeds(tmp_path)
    store = TableStore(spark, str(tmp_path / "tables"))
    store.publish({"cards": store.stage(spark.createDataFrame([("old",)], "uuid string"), "cards")})
    report = published.fresh_setup_load(store, read_documents(spark, str(tmp_path)), "2026-12-10").first()
    assert (report["total_cards"], report["total_prices"]) == (4, 1)
    cards = {r.uuid: r for r in store.read("cards").collect()}
    assert set(cards) == {"u1", "u2", "u3", "u4"}
    assert (cards["u1"]["name"], cards["u1"].set_code, cards["u1"].set_name) == ("Last wins", "", "")
    assert (cards["u2"].mana_value, cards["u2"].power, cards["u2"].colors, cards["u2"].edhrecRank) == (None, "3", None, None)
    assert cards["u3"].legalities is None and cards["u3"].mana_value == 1.5
    assert [(r.uuid, r.average_price) for r in store.read("prices").collect()] == [("u1", 1.5)]
    assert [r.reject_reason for r in store.read("rejected_cards").collect()] == ["missing uuid"]
    assert [r.path for r in store.read("skipped_documents").collect()] == ["published/catalog/broken.json.gz"]


def test_a_failed_fresh_setup_leaves_the_old_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.publish({"cards": store.stage(spark.createDataFrame([("old",)], "uuid string"), "cards")})
    for text in (b'{"data": {"A": {"cards": [{"uuid": "u1"}}}}', b'{"data": {}}', b"[]"):
        documents = spark.createDataFrame([("published/catalog/a.json", bytearray(text))], "path string, content binary")
        with pytest.raises((ValueError, PySparkException)):
            published.fresh_setup_load(store, documents, "2026-12-10")
    assert [r.uuid for r in store.read("cards").collect()] == ["old"]


def test_a_document_and_its_records_as_lines_load_alike(spark, tmp_path):
    tables = []
    for name, write in (("whole", lambda data: json.dumps({"data": data})), ("lines", lambda data: "\n".join(json.dumps({"data": {k: v}}) for k, v in data.items()) + "\n\n")):
        for feed, data in (("catalog", SETS), ("prices", PRICES)):
            (tmp_path / f"{name}-{feed}.json").write_text(write(data), encoding="utf-8")
        store = TableStore(spark, str(tmp_path / name))
        sets = read_catalog_feed(spark, str(tmp_path / f"{name}-catalog.json"), name == "whole")
        feed = read_price_feed(spark, str(tmp_path / f"{name}-prices.json"), name == "whole")
        jobs.setup_load(spark, store, sets, feed, "2026-12-10")
        tables.append([sorted(map(str, store.read(table).collect())) for table in ("cards", "prices")])
    assert tables[0] == tables[1] and len(tables[0][0]) == 4


def test_lines_that_are_not_json_fail_the_read(spark, tmp_path):
    (tmp_path / "bad.json").write_text('{"data": {"A": {"cards": []}}}\n{"data": {"B": \n')
    with pytest.raises(PySparkException, match="not a JSON object"):
        read_catalog_feed(spark, str(tmp_path / "bad.json")).collect()
    (tmp_path / "cut.json.gz").write_bytes(gzip.compress(b'{"data": {"A": {"cards": []}}}' * 50)[:-10])
    with pytest.raises(PySparkException, match="broken archive"):
        read_catalog_feed(spark, str(tmp_path / "cut.json.gz"), whole_documents=True).collect()


def test_members_of_empty_tables(spark):
    assert document_members(spark.createDataFrame([], "path string, content binary")).count() == 0
