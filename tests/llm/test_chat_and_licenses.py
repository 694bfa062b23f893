"""Chat round trips and licence digests.  All turns and documents here are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import re
import textwrap
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies as st

from touchline.llm import chat, licenses

PIECES = st.lists(st.sampled_from(["\\", "<text>", "</turn>", "<turn>", "\n", " ", "a", "é", ":"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_any_turns_read_back_the_same(turns):
    formatted = "".join(chat.format_turn(*turn) for turn in turns)
    assert [turn[:2] for turn in chat.parse(formatted)] == turns
    assert all(chat.unescape(formatted[s:e]) == text for _, text, s, e in chat.parse(formatted))


def test_conversations(spark):
    hostile = "\\</turn>\n<text> end\n</turn>\n"
    rows = [(1, 1, "assistant", hostile), (1, 0, "user", None), (1, 2, "assistant", "b"), (2, 0, None, "x"),
            (2, 0, None, "x"), (None, None, "assistant", "é"), (3, 0, "assistant", "long " * 50_000)]
    turns = spark.createDataFrame([(*r, 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, formatted int")
    out = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert out[1].turns_sha256 == sha(f"user\n\nassistant\n{hostile}\nassistant\nb\n")
    assert (out[1].loss_chars, out[1].loss_sha256) == (len(hostile) + 1, sha(hostile + "b"))
    assert (out[2].n_turns, out[2].turns_sha256, out[2].loss_chars) == (2, sha("\nx\n" * 2), 0)
    assert (out[None].n_turns, out[None].loss_chars) == (1, 1)
    assert out[3].loss_chars == 250_000
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_licenses(spark):
    known = spark.createDataFrame([("Own-1", "Use of this software is granted, under this License."),
                                   ("Own-2", "Licensed under the Own License, version 2.")], "license string, text string")
    texts = ["USE of this software\nis granted -- under this licence!",
             "Copyright (c) 2020 Somebody\n© 2021 Other\nUse of this software is granted, under this License.",
             "Some code.\n\n# Licensed under the Own licence, version 2\nMore.", "Use of this software is granted.",
             None, "", "Copyright 2020 Nobody", "use of this software\nis granted under this license\n\nother text"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string, license string"), known).collect()}
    assert [out[i].license for i in range(8)] == ["Own-1", "Own-1"] + [None] * 6
    assert [list(out[i].notices) for i in range(8)] == [["Own-1"], ["Own-1"], ["Own-2"], [], [], [], [], ["Own-1"]]
    assert out[4].text_sha256 is None and out[6].text_sha256 is None
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string"), known).count() == 0
    assert licenses.known_licenses(spark).count() > 20


def test_whole_licenses_are_known(spark):
    texts = json.loads(Path(licenses.__file__).with_name("licenses.json").read_text(encoding="utf-8"))
    whole = {name: max(forms, key=len) for name, forms in texts.items() if name.startswith(("Apache", "GPL", "LGPL", "MPL", "CC0", "GFDL"))}
    assert len(whole) == 12 and min(map(len, whole.values())) > 6000
    rows = [(name, text) for name, text in whole.items()]
    rows += [(name, "\n\n".join(" ".join(p.split()) for p in text.split("\n\n"))) for name, text in whole.items() if name in ("Apache-2.0", "MPL-2.0")]
    rows.append(("GPL-3.0", whole["GPL-3.0"].split("How to Apply These Terms")[0]))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    out = {r.doc_id: r.license for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [out[i] for i in range(len(rows))] == [name for name, _ in rows]


@pytest.mark.parametrize("width", [60, 71, 84, 98])
def test_line_breaks_do_not_hide_a_license(spark, width):
    texts = json.loads(Path(licenses.__file__).with_name("licenses.json").read_text(encoding="utf-8"))

    def wrap(paragraph):
        owner = re.match(r"\s*copyright [(<\[]", paragraph, re.I)
        return paragraph if owner else textwrap.fill(" ".join(paragraph.split()), width, break_long_words=False, break_on_hyphens=False)

    whole = {name: max(forms, key=len) for name, forms in texts.items() if max(map(len, forms)) > 500}
    rows = [(name, "\n\n".join(wrap(p) for p in re.split(r"\n[ \t]*\n", text))) for name, text in whole.items()]
    # Rows with one id and text stay two rows.
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)] + [(0, rows[0][1])], "doc_id long, text string")
    found = [(r.doc_id, r.license) for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()]
    assert sorted(found) == sorted([(i, name) for i, (name, _) in enumerate(rows)] + [(0, rows[0][0])])
