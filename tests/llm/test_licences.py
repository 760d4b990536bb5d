"""Licence recognition in made-up documents."""

from gwasflow.llm import licences

MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_licences(spark):
    cases = [
        (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]), (BSD + NAMES, ["BSD-3-Clause"]), (NAMES + BSD, ["BSD-2-Clause"]),
        ("no stop before\nLicensed under CC BY-NC 4.0.\nmore text", ["CC-BY-NC-4.0"]), ("A b. Released under the MIT License. C d.", ["MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under the Apache License, Version 2.0.\nLicensed under the Apache License, Version 2.0.\n" + MIT, ["Apache-2.0", "MIT"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]), ("He has a driving license. Permission denied.", []),
        (None, []), ("", []), ("word " * 50_000 + "released under the MIT license", []), ("x. " * 50_000 + "Released under the MIT license", ["MIT"]),
    ]
    docs = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "doc_id int, text string, licences string")
    out = {r.doc_id: r.licences for r in licences.add_licences(docs).collect()}
    assert out == {i: c[1] for i, c in enumerate(cases)}
    assert licences.add_licences(docs.limit(0)).count() == 0


GNU = """
 * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {} Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


def test_parts_that_vary(spark):
    """Holders' names are made up."""
    holders = ["Example Inc.", "the University", "the University of Somewhere, Ltd.", "Some One"]
    cases = [(BSD + NAMES.replace("the copyright holder", holder), ["BSD-3-Clause"]) for holder in holders]
    adverts = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement:\nThis product includes software by Some One.\n"
    cases += [
        (BSD + adverts + NAMES.replace("3.", "4."), ["BSD-4-Clause"]), (ISC.replace("and/or", "and"), ["ISC"]), (ISC.split(",\n")[0].split(", provided")[0] + ".", ["0BSD"]),
        ("Licensed under the MIT License or the Apache License.", ["Apache-2.0", "MIT"]),
        ("Available under the terms of the GPLv2 or later and the Mozilla Public License 2.0.", ["GPL-2.0", "MPL-2.0"]),
        ("We compare the MIT license and the Apache License.", []), ("The mit is licensed", []), ("Copyright 2020 Example Inc. Released under the MIT License.", ["MIT"]),
    ]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id int, text string")
    out = {r.doc_id: r.licences for r in licences.add_licences(docs).collect()}
    assert out == {i: c[1] for i, c in enumerate(cases)}


def test_official_notices(spark):
    cases = [
        (GNU.format(";", "General", 2), "GPL-2.0"), (GNU.format(":", "General", 3), "GPL-3.0"), (GNU.format(":", "Lesser General", 3), "LGPL-3.0"),
        (GNU.format(":", "Affero General", 3), "AGPL-3.0"), (MPL, "MPL-2.0"), (APACHE, "Apache-2.0"),
        ("To the extent possible under law, A. Author has waived all copyright and related or neighboring rights to This Work.", "CC0-1.0"),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", "MIT"),
        ("Released under the terms of the MIT licence.", "MIT"), ("Licensed under the BSD 2-Clause License.", "BSD-2-Clause"),
        ('Licensed under a BSD 3-Clause "New" or "Revised" License.', "BSD-3-Clause"), ("Licensed under the Mozilla Public License, v. 2.0.", "MPL-2.0"),
        ("Licensed under the GNU General Public License v3.0.", "GPL-3.0"), ("Licensed under the terms of the GNU General Public License v2.0.", "GPL-2.0"),
        (GNU.format(";", "Lesser General", "2.1"), "LGPL-2.1"), ("Licensed under the GNU Lesser General Public License v2.1.", "LGPL-2.1"), ("This project is MIT licensed.", "MIT"),
        ("Licensed under the Eclipse Public License 2.0.", "EPL-2.0"), ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"), (ISC, "ISC"),
        ("Released under the zlib license.", "Zlib"), ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"), ("This software is licensed under the GPLv3 or later.", "GPL-3.0"), ("This work is licensed under CC BY-SA 4.0. To view a copy, ask.", "CC-BY-SA-4.0"),
    ]
    forms = {"": "BY", "-ShareAlike": "BY-SA", "-NonCommercial": "BY-NC", "-NoDerivatives": "BY-ND", "-NonCommercial-ShareAlike": "BY-NC-SA", "-NonCommercial-NoDerivatives": "BY-NC-ND"}
    for article in ("a", "the"):
        notice = "This work is licensed under {} Creative Commons Attribution{} 4.0 International License. To view a copy of this license, visit us."
        cases += [(notice.format(article, form), f"CC-{name}-4.0") for form, name in forms.items()]
    assert {name for _, name in cases} == set(licences.NAMES)
    cases += [("This work is not licensed under the MIT License.", None), ("Licensed under a licence of our own.", None)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    out = {r.doc_id: r.licences for r in licences.add_licences(docs).collect()}
    assert out == {i: [name] if name else [] for i, (_, name) in enumerate(cases)}
