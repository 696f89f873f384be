from meteoflow.llm import boilerplate
from meteoflow.llm.boilerplate import drop_boilerplate
from meteoflow.llm.licenses import scan_licenses
from meteoflow.llm.queries import pages_without_boilerplate


def test_frequent_lines_go_per_host(spark, monkeypatch):
    rows = [(i, "a", f"Menu\nstory {i}\n\n  Menu \nshared {i % 10}") for i in range(40)]
    rows += [(100 + i, "b", f"Menu {i}\nMenu" if i < 2 else f"other {i}") for i in range(40)]
    rows += [(200, None, "Menu"), (201, "a", None), (202, "a", ""), (203, "c", "Menu"), (204, "a", "Menu"), (205, "a", "x" * 1_000_000 + "\nMenu")]
    pages = spark.createDataFrame([(*r, "kept") for r in rows], "page_id long, host string, text string, lines string")
    want = {i: f"story {i}\n\nshared {i % 10}" for i in range(40)} | {100: "Menu 0\nMenu", 200: "Menu", 201: None, 202: "", 203: "Menu", 204: "", 205: "x" * 1_000_000}
    for limit in (1_000_000, 0):
        monkeypatch.setattr(boilerplate, "BROADCAST_LINES", limit)
        result = drop_boilerplate(pages, ratio=0.2, least=5)
        assert result.columns == pages.columns
        got = {r.page_id: r.text for r in result.collect()}
        assert len(got) == len(rows) and {k: got[k] for k in want} == want
    assert drop_boilerplate(pages.limit(0)).count() == 0


def test_licences_are_matched_and_inherited(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/COPYING.txt", "intro\nThis work is licensed under the GNU General Public License, version 3.\n"),
        ("a/b/c/x.py", "# Licensed under the Apache License, Version 2.0 (the License)\ncode of the day"),
        ("a/b/c/y.py", "the license of a dog is under the version of the day"),
        ("ab/y.py", None),
        ("z.py", ""),
        ("z.py", ""),
        (None, "All rights reserved"),
        ("e/notes", "word " * 500_000 + "\nAll rights reserved."),
    ]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, license int")
    got = {(r.path, r.license, r.license_from) for r in scan_licenses(files).collect()}
    assert got == {
        ("LICENSE", "MIT", "LICENSE"),
        ("a/COPYING.txt", "GPL-3.0", "a/COPYING.txt"),
        ("a/b/c/x.py", "Apache-2.0", "a/b/c/x.py"),
        ("a/b/c/y.py", "GPL-3.0", "a/COPYING.txt"),
        ("ab/y.py", "MIT", "LICENSE"),
        ("z.py", "MIT", "LICENSE"),
        (None, "Proprietary", None),
        ("e/notes", "Proprietary", "e/notes"),
    }
    assert scan_licenses(files).count() == len(rows)
    assert scan_licenses(files.limit(0)).count() == 0


def test_wrapped_notices_and_similar_licences(spark):
    # Files made up for the test around the usual wording of the licences.
    bsd = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    notice = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
    texts = {
        "BSD-2-Clause": bsd + "\nTHIS SOFTWARE IS PROVIDED AS IS",
        "BSD-3-Clause": bsd + third + "\nTHIS SOFTWARE IS PROVIDED AS IS",
        "GPL-2.0": notice + "import os",
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nEveryone is permitted to copy",
        "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    files = spark.createDataFrame([(f"{name}/x", text) for name, text in texts.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {f"{name}/x": name for name in texts}


def test_inline_tags_do_not_end_a_line(spark, scratch):
    html = "<title>x</title><article><p>See <a href='/y'>story {0}</a> and <B>note<!-- z --></B> {0}.</p><aside>by<br/>me {0}</aside></article>"
    rows = [(i, "http://a.example/", html.format(i)) for i in range(20)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r.text.strip() for r in pages_without_boilerplate(spark, scratch).collect()}
    assert got == {i: f"See story {i} and note {i}.\nme {i}" for i in range(20)}
