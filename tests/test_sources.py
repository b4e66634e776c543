"""Readers on small files written by the tests themselves."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from ledgerline.sources.text import text_lines


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def export_line(values):
    cells = [""] * 24
    for i, v in values.items():
        cells[i] = v
    return ";".join(cells)


def test_text_lines_keep_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="ledgerline-text-")
    write(os.path.join(folder, "articles"), "one.txt", "first line\n\n   \nlast\ttab \n")
    write(os.path.join(folder, "articles"), "two.txt", "x\n")
    write(os.path.join(folder, "lyrics"), "song.txt", "not read\n")
    lines = sorted(r["line"] for r in text_lines(spark, f"{folder}/articles/*").collect())
    assert lines == sorted(["first line", "", "   ", "last\ttab ", "x"])


def test_text_lines_list_a_folder_once(spark):
    folder = tempfile.mkdtemp(prefix="ledgerline-text-")
    for i in range(5):
        write(os.path.join(folder, "articles"), f"{i}.txt", f"{i}\n")
    write(os.path.join(folder, "articles"), "notes.md", "not read\n")
    found = text_lines(spark, f"{folder}/articles/*.txt")
    assert "InMemoryFileIndex(1 paths)" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["line"] for r in found.collect()) == list("01234")
    assert text_lines(spark, f"{folder}/*").count() == 6  # a folder that matches is read as well
