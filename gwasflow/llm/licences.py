"""Licences stated in document texts, by known sentences and their order.

Texts are cut into sentences, which are normalised and looked up among known
licence sentences.  The identifiers found, in text order, are matched against
ordered rules: full licence texts come before short ones that they contain, and
a sentence that served one rule doesn't serve a later one.

Everything is expressed in built-in column functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.sources.tables import load


def _gnu(name: str, short: str, version: str) -> list[str]:
    versions = [f"{v}{end}" for v in (f"version {version}", f"v{version}", f"v {version}", version) for end in (("",) if " " in version else ("", " 0"))]
    full = [f"{gnu}{name} {v}" for gnu in ("gnu ", "") for v in versions]
    return full + [f"{gnu}{short}{gap}{v}" for gnu in ("gnu ", "") for gap in (" ", "") for v in versions]


def _creative_commons(short: str, name: str) -> list[str]:
    titles = [f"creative commons {name} 4 0 international", f"{name} 4 0 international", f"cc {short} 4 0", f"creative commons {short} 4 0"]
    return [title + end for title in titles for end in ("", " license", f" cc {short} 4 0", f" cc {short} 4 0 license", f" license cc {short} 4 0")]


# Ways to name a licence after "licensed under" and the like.
NAMES = {
    "MIT": ["mit license", "mit", "expat license"],
    "Apache-2.0": ["apache license version 2 0", "apache license v2 0", "apache license v 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0", "apache license"],
    "ISC": ["isc license", "isc"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause simplified license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "bsd 3 clause new or revised license"],
    "GPL-2.0": _gnu("general public license", "gpl", "2"),
    "GPL-3.0": _gnu("general public license", "gpl", "3"),
    "LGPL-2.1": _gnu("lesser general public license", "lgpl", "2 1"),
    "LGPL-3.0": _gnu("lesser general public license", "lgpl", "3"),
    "AGPL-3.0": _gnu("affero general public license", "agpl", "3"),
    "EPL-2.0": [f"{name} {version}" for name in ("eclipse public license", "epl") for version in ("version 2 0", "v2 0", "v 2 0", "2 0")],
    "BSL-1.0": [f"boost software license {version}" for version in ("version 1 0", "v1 0", "1 0")],
    "Zlib": ["zlib license"],
    "Unlicense": ["unlicense"],
    "MPL-2.0": [f"{name} {version}" for name in ("mozilla public license", "mpl") for version in ("version 2 0", "v2 0", "v 2 0", "2 0")],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal", "cc0 1 0 universal license", "creative commons cc0 1 0 universal license", "creative commons zero v1 0 universal license"],
    "CC-BY-4.0": _creative_commons("by", "attribution"),
    "CC-BY-SA-4.0": _creative_commons("by sa", "attribution sharealike"),
    "CC-BY-NC-4.0": _creative_commons("by nc", "attribution noncommercial"),
    "CC-BY-ND-4.0": _creative_commons("by nd", "attribution noderivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("by nc sa", "attribution noncommercial sharealike"),
    "CC-BY-NC-ND-4.0": _creative_commons("by nc nd", "attribution noncommercial noderivatives"),
}
SUBJECTS = ["this work is ", "this software is ", "this project is ", "this text is ", "this document is ", "the code is "]
VERBS = ["licensed under ", "released under ", "distributed under ", "available under ", "published under "]
# What statements of the same kind differ in, and what stands for it in known sentences.
FORMS = [
    (r"\blicence\b", "license"),
    (rf"^(?:{'|'.join(SUBJECTS)})?(?:{'|'.join(VERBS)})(?:the terms of )?(?:the |an? )?", "under "),
    (r"^(?:\w+ ){0,4}?(?:is |are )?(mit|isc|apache 2 0|bsd [23] clause|[al]?gpl ?v?[23](?: [01])?) licensed$", "under $1 license"),
    (r"^this (?:program|library|software) is free software (?=you can redistribute it)", ""),
    (r"^neither the names? of .* nor the names of (?:its|their|any|the|other) (?:other )?contributors may", "neither the name of the copyright holder nor the names of its contributors may"),
    (r"^permission to use copy modify and (?:or )?distribute", "permission to use copy modify and or distribute"),
    (r"^.* has waived all copyright and related or neighboring rights to .*$", "cc0 waiver"),
]
# What may follow the name in a statement.
ENDING = (r"^(under .*?)(?: or (?:any )?later(?: version)?| only)?(?: see (?:the )?license.*)?$", "$1")
# Between two licences that one statement names.
_NEXT_NAME = (
    r",? (?:and|or)(?: at your option)?(?: under)?(?: the terms of)?(?: the| an?)? (?=(?:mit|apache|bsd|isc|expat|new bsd|modified bsd|simplified bsd|[23] clause bsd|gnu"
    r"|[al]?gpl\w*|general public|lesser general|affero|mozilla|mpl|eclipse|epl|boost|zlib|unlicense|cc0?|creative commons)\b)"
)

_GNU_GRANT = (
    "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software"
    " foundation either version {} of the license or at your option any later version"
)
# Sentences of full licence texts and of official notices, normalised.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the"
    " software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to"
    " permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other"
    " materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific"
    " prior written permission",
    "bsd-adverts": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and"
    " this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the"
    " following restrictions",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-grant": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "gpl-2-grant": _GNU_GRANT.format("general", "2"),
    "gpl-3-grant": _GNU_GRANT.format("general", "3"),
    "lgpl-2-1-grant": _GNU_GRANT.format("lesser general", "2 1"),
    "lgpl-3-grant": _GNU_GRANT.format("lesser general", "3"),
    "agpl-3-grant": _GNU_GRANT.format("affero general", "3"),
    "mpl-notice": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "mpl-old-notice": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "cc0-waiver": "cc0 waiver",
}

# Licence and the sentences that state it, in their order; earlier rules go first.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-grant"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("GPL-2.0", ["gpl-2-grant"]),
    ("GPL-3.0", ["gpl-3-grant"]),
    ("LGPL-2.1", ["lgpl-2-1-grant"]),
    ("LGPL-3.0", ["lgpl-3-grant"]),
    ("AGPL-3.0", ["agpl-3-grant"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("MPL-2.0", ["mpl-old-notice"]),
    ("CC0-1.0", ["cc0-waiver"]),
    *((name, [f"named-{name}"]) for name in NAMES),
]
# Every known sentence holds one of these.
_HINTS = "(?i)licen[cs]|permi|redistribut|released under|distributed under|available under|published under|copy of the mpl|advertising materials|unencumbered|waived all copyright"


def _known_sentences() -> dict[str, str]:
    """Identifier of each known sentence, statements of a licence's name included."""
    named = {f"under {name}": f"named-{licence}" for licence, names in NAMES.items() for name in names}
    tags = {
        f"spdx license identifier {licence.lower().replace('-', ' ').replace('.', ' ')}{end}": f"named-{licence}"
        for licence in NAMES for end in (("", " only", " or later") if "GPL" in licence else ("",))
    }
    texts = {re.sub(*FORMS[1], text): name for name, text in SENTENCES.items()}
    return named | tags | texts


def _identifiers(sentences: Column) -> Column:
    """Identifiers of the known ones among the sentences, in order, as ``,a,b,``."""
    known = _known_sentences()
    texts, names = F.lit(list(known)), F.lit(list(known.values()))
    normal = F.transform(F.filter(sentences, lambda s: s.rlike(_HINTS)), lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    # List marks such as "1." or "(a)" aren't part of a sentence.
    forms = [(r"^(?:\d{1,2}|[a-z]) (?=redistributions|neither|all advertising)", ""), *FORMS]
    formed = F.transform(normal, lambda s: reduce(lambda text, form: F.regexp_replace(text, *form), forms, s))
    single = F.flatten(F.transform(formed, lambda s: F.when(s.startswith("under "), F.split(F.regexp_replace(s, _NEXT_NAME, "\nunder "), "\n")).otherwise(F.array(s))))
    places = F.transform(single, lambda s: F.array_position(texts, F.regexp_replace(s, *ENDING)))
    return F.concat(F.lit(","), F.array_join(F.transform(F.filter(places, lambda at: at > 0), lambda at: F.element_at(names, at.cast("int"))), ","), F.lit(","))


def _licences(found: Column) -> Column:
    """Licences whose rules match, each rule using up its sentences."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("," + ",".join(ids) + ",").alias("ids")) for name, ids in RULES))
    start = F.struct(found.alias("left"), F.array().cast("array<string>").alias("names"))
    return F.aggregate(rules, start, lambda done, rule: F.struct(
        F.replace(done["left"], rule["ids"], F.lit(",")).alias("left"),
        F.when(F.contains(done["left"], rule["ids"]), F.array_append(done["names"], rule["name"])).otherwise(done["names"]).alias("names"),
    ), lambda done: done["names"])


def add_licences(docs: DataFrame) -> DataFrame:
    """Add ``licences``, the sorted names of all licences that each whole text states.

    Sentences may run over several lines or have a line of their own, so the
    text is read both ways; the stops in "v. 2.0" and "Example Inc. nor" end no
    sentence.  A statement may name several licences.  "Apache License" without a
    version means 2.0.  Null texts and texts without a licence get an empty list."""
    text = F.coalesce(F.col("text"), F.lit(""))
    running = F.split(text, r"(?<=[.!?:])(?<!\b[vV]\.)(?!(?<=\b(?:Inc|Ltd|Co|Corp|Univ|U)\.)\s+[a-z])[\"')\]]*\s+|\n\s*\n")
    by_line = F.split(text, r"\n|(?<=[.!?])(?<!\b[vV]\.)\s+")
    both = F.array_union(_licences(_identifiers(running)), _licences(_identifiers(by_line)))
    return docs.withColumn("licences", F.when(text.rlike(_HINTS), F.array_sort(both)).otherwise(F.array().cast("array<string>")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return add_licences(load(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licences")
