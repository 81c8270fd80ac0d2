from pyspark.sql import functions as F

from landfall.llm import license_scan
from tests.llm.corpora import frame, odd_rows

MIT = """Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL3_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
GPL2_HEADER = GPL3_HEADER.replace("software: you", "software; you").replace("Foundation, either version 3", "Foundation; either version 2")
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""
HEADERS = {"Apache-2.0": APACHE_HEADER, "GPL-3.0": GPL3_HEADER, "GPL-2.0": GPL2_HEADER, "MPL-2.0": MPL_HEADER}

CASES = [
    (MIT, ["MIT"]),
    ("\n\n".join(reversed(MIT.split("\n\n"))), []),
    (BSD, ["BSD-2-Clause"]),
    (BSD + NAMES, ["BSD-3-Clause"]),
    ("Some prose.\nReleased under the MIT License.", ["MIT"]),
    ("LICENSED under the Apache License, Version 2.0. All rights reserved.", ["Apache-2.0", "proprietary"]),
    ("Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0", "CC-BY-NC-4.0"]),
    ("The MIT License is a licence.", []),
    *[(header, [name]) for name, header in HEADERS.items()],
    *[("/*\n" + "\n".join(f" * {line}".rstrip() for line in header.split("\n")) + "\n */\nint x;", [name]) for name, header in HEADERS.items()],
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE file.", ["MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT.", ["Apache-2.0", "MIT"]),
    ("The code is available under the terms of the GNU GPL v3, the texts are licensed under a\nCreative Commons Attribution 4.0 International License.", ["GPL-3.0", "CC-BY-4.0"]),
    ("It is not licensed under the MIT License. The book was published under MIT supervision.", []),
    (BSD + NAMES.replace("the copyright holder", "Nobody Inc."), ["BSD-3-Clause"]),
]


def test_known_ids_are_told_from_published_headers(spark):
    found = {r["doc_id"]: r["sentence_ids"] for r in license_scan.scan_licenses(frame(spark, [(1, APACHE_HEADER, None, None, 0, None, None)])).collect()}
    assert found == {1: ["apache-statement", "apache-comply", "apache-copy", "apache-as-is"]}


def test_texts(spark):
    rows = [(i, text, None, None, 0, None, None) for i, (text, _) in enumerate(CASES)]
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    assert found == {i: want for i, (_, want) in enumerate(CASES)}


def test_odd_rows(spark):
    docs = frame(spark, odd_rows())
    assert [r["licenses"] for r in license_scan.scan_licenses(docs).collect()] == [[]] * len(odd_rows())
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_documents_table_states_what_its_lines_say(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = license_scan.scan_licenses(docs).join(docs, "doc_id")
    for name, line in {"MIT": "Released under the MIT License.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3."}.items():
        said = found.filter(F.array_contains(F.split("text", "\n"), line))
        assert said.count() > 0
        assert said.filter(~F.array_contains("licenses", name)).isEmpty()
