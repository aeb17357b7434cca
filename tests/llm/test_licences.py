"""Licence scans against a plain version. The texts are made up for the test."""

import re

import pytest

from marketfold.llm import licences
from tests.llm.conftest import rows

TEXTS = [
    ("CC-BY and cc by by CC by", ["cc-by"], 1.0),
    ("All rights reserved. all, rights; reserved! General_Public License", ["gpl", "reserved"], 1.0),
    ("Intro. Licensed under the Apache License, Version 2.0.", ["apache-2.0"], 1.0),
    ("rights reserved all general public", [], 0.0),
    ("Permission is hereby granted, totally free of charge, to any person obtaining a copy of this software and associated documentation files", ["mit"], None),
    ("software obtaining documentation associated", [], 0.0),
    ("This work is licensed under the GNU General Public License, version 3", ["gpl", "gpl-3.0"], 1.0),
    ("cc by ccé by", [], 0.0), ("all rights reserved " * 3000, ["reserved"], 1.0),
]


def _plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(k, label) for label, phrase in licences.PHRASES.items() for k in range(len(found)) if found[k : k + phrase.count(" ") + 1] == phrase.split(" ")]
    starts = [k for k, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_plain_version(spark, docs):
    table = spark.createDataFrame([(k, t[0]) for k, t in enumerate(TEXTS)], "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = licences.scan_licences(table).collect()
    assert len(found) == len(TEXTS) + len(rows())
    for row in found:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == _plain(row.text)
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("counts", [{}, {"license": 9, "apache": 1, "software": 5, "gnu": 3}])
def test_notices_are_found_whatever_words_are_rare(spark, monkeypatch, counts):
    monkeypatch.setattr(licences, "document_counts", lambda *_: counts)
    table = spark.createDataFrame([(k, t[0], "own", 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, found string, Score int")
    for row in licences.scan_licences(table).collect():
        _, labels, score = TEXTS[row.doc_id]
        assert row.labels == ",".join(labels) and (score is None or row.score == score) and row["found"] == "own"


def test_no_rows(no_docs):
    assert licences.scan_licences(no_docs).count() == 0
