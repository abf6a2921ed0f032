"""Licence scan: own headers, licence files and inheritance."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from skein.llm.licenses import STATEMENTS, TEMPLATES, match_headers, scan_licenses

APACHE, MIT = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
FILES = [
    ("a/LICENSE", MIT),
    ("a/b/c/code.py", "x = 1"),
    ("a/b/own.py", "first line\n" * 2000 + f"# {APACHE}\nrest"),
    ("a/b/d/COPYING.txt", APACHE),
    ("a/b/d/e.py", None),
    ("a/b/deep.py", "this text has a driving licence in it"),
    ("ab/other.py", ""),
    ("top.py", "nothing"),
    (None, f"{MIT} by someone"),
    ("/abs/license", APACHE),
    ("/abs/file", "text"),
]
WANT = {
    "a/LICENSE": ("MIT", None),
    "a/b/c/code.py": ("MIT", "a"),
    "a/b/own.py": ("Apache-2.0", None),
    "a/b/d/COPYING.txt": ("Apache-2.0", None),
    "a/b/d/e.py": ("Apache-2.0", "a/b/d"),
    "a/b/deep.py": ("MIT", "a"),
    "ab/other.py": (None, None),
    "top.py": (None, None),
    None: ("MIT", None),
    "/abs/license": ("Apache-2.0", None),
    "/abs/file": ("Apache-2.0", "/abs"),
}


def test_own_and_inherited(spark):
    files = spark.createDataFrame([(*file, "x") for file in FILES + FILES[:2]], "path STRING, text STRING, license STRING")
    rows = scan_licenses(files).collect()
    assert len(rows) == len(FILES) + 2
    assert {row.path: (row.license, row.inherited_from) for row in rows} == WANT
    assert scan_licenses(files.limit(0)).count() == 0


#: The MIT licence as projects carry it; the name is made up.
FULL_MIT = """MIT License

Copyright (c) 2021 Jo Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_full_texts(spark):
    full = {name: text for name, text in TEMPLATES if len(text) > 1000} | {"MIT": FULL_MIT}
    # Made up for the test: the plain text under the name of the non-commercial licence.
    full["CC-BY-NC-4.0"] = full["CC-BY-4.0"].replace("Attribution", "Attribution-NonCommercial")
    files = [(f"top/{name}/{file}", text) for name, text in full.items() for file, text in (("LICENSE", text), ("a/b.py", "x"))]
    rows = scan_licenses(spark.createDataFrame([("top/LICENSE", APACHE), *files], "path STRING, text STRING")).collect()
    found = {row.path: row.license for row in rows}
    assert {name: found[f"top/{name}/a/b.py"] for name in full} == {name: name for name in full}


GPL_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""


def test_wrapped_notices(spark):
    full = dict(TEMPLATES)
    notices = {
        "GPL-3.0-or-later": GPL_NOTICE.format(3),
        "GPL-2.0-or-later": GPL_NOTICE.format(2),
        "MIT": FULL_MIT.removeprefix("MIT License\n\n"),
        "BSD-2-Clause": full["BSD-2-Clause"],
        "BSD-3-Clause": full["BSD-3-Clause"],
    }
    code = "import os\nprint(os.name)\n" * 50
    files = []
    for name, notice in notices.items():
        marked = "".join(f"# {line}".rstrip() + "\n" for line in notice.splitlines())
        files += [(f"{name}/marked.py", marked + code), (f"{name}/plain.py", f'"""\n{notice}"""\n\n{code}')]
        files += [(f"{name}/starred.c", "/*\n" + marked.replace("#", " *") + " */\n" + code)]
    rows = scan_licenses(spark.createDataFrame(files, "path STRING, text STRING")).collect()
    assert {row.path: row.license for row in rows} == {path: path.split("/")[0] for path, _ in files}


def test_exact_identifiers_and_similar_names(spark):
    want = {
        "# SPDX-License-Identifier: MIT\nx = 1": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0+ */": "GPL-2.0-or-later",
        "// SPDX-License-Identifier: GPL-2.0\n": "GPL-2.0-only",
        "# SPDX-License-Identifier: BSD-2-Clause\n# Released under the MIT License": "BSD-2-Clause",
        "# SPDX-License-Identifier: MPL-2.0 OR Apache-2.0": "MPL-2.0 OR Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": "GPL-2.0-only WITH Classpath-exception-2.0",
        "Licensed under the Eclipse Public License, version 2.0": None,
        "Licensed under the Acme Commercial License, Version 2.0": None,
        "Licensed under the GNU Affero General Public License, version 3": None,
        "Licensed under the GNU General Public License, version 2": "GPL-2.0-only",
        "Licensed under the GNU General Public License, version 3 of the License, or any later version": "GPL-3.0-or-later",
        "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial": "CC-BY-NC-4.0",
        "Use of this source code is governed by a BSD-style license": "BSD-3-Clause",
    }
    files = [(f"{i}.txt", text) for i, text in enumerate(want)]
    rows = scan_licenses(spark.createDataFrame(files, "path STRING, text STRING")).collect()
    assert {row.text: row.license for row in rows} == want


def test_similarities_match_plain_cosines(spark):
    texts = [text for _, text in STATEMENTS] + [f"# {APACHE} Also released under the MIT License", "all rights reserved", FULL_MIT]
    counts = {text: i % 3 + 1 for i, text in enumerate(dict.fromkeys(texts))}
    headers = [(i, text, n) for i, (text, n) in enumerate(counts.items())]

    def terms(text):
        return Counter(re.findall(r"[^\W_]+", text.lower()))

    seen = Counter()
    for text, n in counts.items():
        seen.update({term: n for term in terms(text)})

    def vector(text):
        return {t: tf * (1 + math.log((1 + sum(counts.values())) / (1 + seen[t]))) for t, tf in terms(text).items()}

    def cosine(a, b):
        return sum(x * b.get(t, 0) for t, x in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    # Licences without a known name have no other condition than similarity.
    templates = [(f"licence {i}", text) for i, (_, text) in enumerate(TEMPLATES)]
    want = {}
    for i, text, _ in headers:
        best = max(cosine(vector(text), vector(template)) for _, template in templates)
        if best >= 0.5:
            want[i] = best
    frame = spark.createDataFrame(headers, "header LONG, text STRING, n LONG")
    got = {row.header: row.similarity for row in match_headers(frame, templates).collect()}
    assert got == pytest.approx(want, rel=1e-9)
