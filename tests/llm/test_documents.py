"""Archives, licences, secrets and languages on small documents made up for the tests."""

import random
import textwrap

import pytest
from pyspark.sql import functions as F

from quarry.llm import language, licenses, warc
from quarry.llm.license_texts import APACHE_NOTICE, BSD_3_TEXT, MIT_TEXT, TEMPLATES


def test_archives_round_trip(spark, tmp_path):
    page = b"<html>" + b"same payload " * 100
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://c/ d", b"tiny"), (4, "u", b"tiny"), (5, "u", None)]
    rows += [(i, f"http://x/{i}", f"<p>page {i} ".encode() * i) for i in range(10, 400)]
    pages = spark.createDataFrame(rows, "id long, url string, payload binary")
    warc.write_archives(warc.mark_revisits(pages.coalesce(2)), f"{tmp_path}/archives")
    found = {int(r["record_id"][10:-1]): r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert len(found) == len(rows) and not any(r["problem"] for r in found.values())
    assert (found[1]["record_type"], found[1]["refers_to"], found[1]["payload"]) == ("revisit", "<urn:page:2>", None)
    assert found[1]["payload_bytes"] == len(page) and found[1]["payload_digest"] == found[2]["payload_digest"]
    for i, _, payload in rows[1:]:
        assert found[i]["record_type"] == "response" and bytes(found[i]["payload"]) == (payload or b"")


def test_damage_is_reported():
    row = {"id": 1, "url": "u", "payload": b"abc", "sha1": "00" * 20, "size": 3, "refers_to": None}
    good = warc.record(row, "2026-01-01T00:00:00Z")
    assert warc.parse_record(good)["problem"] == "payload digest"
    assert warc.parse_record(good[:-1])["problem"] == "record length"
    assert warc.parse_record(good.replace(b"WARC-Date", b"X"))["problem"] == "headers"
    for broken in (b"plain text", warc.DICTIONARY_FRAME + b"\xff\0\0\0", warc.FRAME + b"\0"):
        with pytest.raises((ValueError, warc.zstandard.ZstdError)):
            list(warc.read_frames(memoryview(broken)))


def foreign_record(kind: str, body: bytes, **fields: str) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:x>", "WARC-Date": "2026-01-01T00:00:00Z", "Content-Length": str(len(body))}
    head |= {name.replace("_", "-"): value for name, value in fields.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def test_records_of_other_writers():
    """Made-up records without HTTP headers, with several digests, one of them malformed."""
    from base64 import b32encode
    from hashlib import sha1, sha256

    text = b"First part.\r\n\r\nSecond part."
    read = warc.parse_record(foreign_record("conversion", text, Content_Type="text/plain"))
    assert (read["payload"], read["payload_bytes"], read["problem"], read["payload_digest"]) == (text, len(text), None, None)
    for digest in (f"sha1:{b32encode(sha1(text).digest()).decode()}", f"sha256:{sha256(text).hexdigest()}", "other:0f"):
        assert warc.parse_record(foreign_record("resource", text, WARC_Payload_Digest=digest))["problem"] is None
    for digest in ("sha1:" + "1" * 32, "sha1:abc", "sha1:", f"sha1:{'0' * 40}", f"md5:{'0' * 32}"):
        assert warc.parse_record(foreign_record("resource", text, WARC_Payload_Digest=digest))["problem"] == "payload digest"
    http = foreign_record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok", Content_Type="application/http; msgtype=response")
    assert (warc.parse_record(http)["payload"], warc.parse_record(http)["problem"]) == (b"ok", None)


def test_compressed_dictionary_frame():
    record = foreign_record("resource", b"some text that the dictionary knows")
    dictionary = warc.zstandard.ZstdCompressionDict(b"some text that the dictionary knows" * 4)
    content = warc.zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    archive = warc.DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content
    archive += warc.zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
    assert [found for _, found in warc.read_frames(memoryview(archive))] == [record]


def test_archives_are_whole_whatever_the_session_says(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"<p>page {i} ".encode() * 9) for i in range(900)], "id long, url string, payload binary")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    try:
        warc.write_archives(warc.mark_revisits(pages), f"{tmp_path}/archives")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert warc.read_archives(spark, f"{tmp_path}/archives").where("problem is null").count() == 900


def test_licences_by_dice(spark):
    rows = [
        (1, "Copyright 2020\n" + MIT_TEXT), (2, "code\nReleased under the MIT license\nmore"), (3, "licensed to no one"),
        (4, None), (5, ""), (6, "Licensed under the Apache License, version 2.0 !"), (6, "Licensed under the Apache License, version 2.0 !"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = {(r["doc_id"], r["line"]): (r["license"], r["similarity"]) for r in licenses.find_licenses(docs).collect()}
    assert found.keys() == {(1, 0), (2, 2), (6, 0)}
    assert found[2, 2] == ("MIT", 1.0) and found[6, 0][0] == "Apache-2.0" and 0.9 <= found[1, 0][1] < 1


def test_licences_within_longer_texts(spark):
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, {i})  # step {i}" for i in range(120))
    notice = "This tool is released under the MIT License and comes with a manual."
    both = "Take it as you like: licensed under the Apache License, Version 2.0, or released under the MIT License, at your choice."
    rows = [
        (1, f"# Copyright 2020\n{MIT_TEXT.strip()}\n{code}"), (2, f"{code}\n{APACHE_NOTICE.strip()}\n{code}"), (3, f"First line.\n{notice}\nLast line."),
        (4, both), (5, f"{code}\n{MIT_TEXT.strip()}\n{code}\n{MIT_TEXT.strip()}"), (6, code), (7, MIT_TEXT.replace("\n", " ") + code.replace("\n", " ")),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lines = MIT_TEXT.strip().count("\n") + 1
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in found) == [
        (1, 2, "MIT"), (2, 121, "Apache-2.0"), (3, 2, "MIT"), (4, 1, "Apache-2.0"), (4, 1, "MIT"), (5, 121, "MIT"), (5, 241 + lines, "MIT"), (7, 1, "MIT"),
    ]
    assert min(r["similarity"] for r in found) > 0.98


def test_whole_licence_files(spark):
    """Whole files, as they are and wrapped anew below a heading of a longer text."""
    long = {name: text for name, text in TEMPLATES if len(text) > 5000}
    wanted = {"Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"}
    assert wanted <= long.keys()
    regents = BSD_3_TEXT.replace("the copyright holder", "the University").replace("THE COPYRIGHT HOLDERS", "THE REGENTS")
    whole = {name: f"Copyright 2020 The Authors\n\n{text}" for name, text in {**long, "BSD-3-Clause": regents}.items()}
    other = " ".join(f"chapter{i} tells of thing{i}" for i in range(3000))
    rows = [(name, text) for name, text in whole.items()]
    rows += [(f"within {name}", f"{other}\n{textwrap.fill(long[name], 60)}\n{other}") for name in ("GPL-2.0-only", "MPL-2.0")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in found if r["line"] == 0} == {name: name for name in whole}
    assert {(r["doc_id"], r["line"], r["license"]) for r in found if r["doc_id"].startswith("within")} == {
        ("within GPL-2.0-only", 2, "GPL-2.0-only"), ("within MPL-2.0", 2, "MPL-2.0"),
    }


def test_size_bounds_lose_no_match():
    for size in range(1, 60):
        bounds = licenses.size_bounds(size, 0.8)
        for other in range(1, 200):
            assert (other in bounds) == (2 * min(size, other) / (size + other) >= 0.8 - 1e-12)


def test_languages_from_all_evidence(spark):
    draw = random.Random(6)
    vocabulary = {"en": "the and with from this that which have".split(), "de": "der und mit von dies das welche haben".split()}
    text = lambda lang, n=30: " ".join(draw.choice(vocabulary[lang]) for _ in range(n))
    labelled = [(text(lang), lang) for lang in vocabulary for _ in range(100)] + [(None, "en"), ("x", None)]
    model = language.TrigramModel.fit(spark.createDataFrame(labelled, "text string, lang string"))
    pages = [(i, text(lang), lang, "org", f"{lang}.example.org", lang) for i, lang in enumerate(["en", "de"] * 40)]
    pages += [(100, None, None, "org", "de.example.org", "de"), (101, "", "en-GB", None, None, "en"), (102, text("de"), "en", None, "en.example.org", "de")]
    pages += [(103, "4711 0815 ### 2222 %%%% 9999 ==== 0000 ++++ 1234 &&&& 8888", None, None, None, "und")]
    rows = spark.createDataFrame(pages, "page_id int, text string, declared string, suffix string, host string, want string")
    found = language.identify(rows, model).collect()
    assert len(found) == len(pages)
    assert [r["page_id"] for r in found if r["language"] != r["want"]] == []
    assert language.identify(rows.where("false"), model).count() == 0


def test_rare_languages_stay_in_the_model(spark):
    rows = [(f"the text number {i}", "en") for i in range(3000)] + [("der Text", "de"), ("le texte", "fr"), ("el texto", "es")]
    rows += [("una copia", "it")] * 3000 + [("un altro testo", "it")]
    model = language.TrigramModel.fit(spark.createDataFrame(rows, "text string, lang string"), rows=20)
    assert model.languages == ["de", "en", "es", "fr", "it", "und"]
    bucket = language.trigram_buckets("altro")[2]
    assert model.table[bucket, 4] > model.table[:, 4].min()


def test_visible_text(spark):
    html = "<p>one</p><script>var t='</p>';</script><!-- two --><STYLE>x</STYLE>three"
    row = spark.createDataFrame([(html,)], "html string").select(language.visible_text(F.col("html"))).first()
    assert row[0].split() == ["one", "three"]
