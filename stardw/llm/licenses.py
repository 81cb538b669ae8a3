"""License notices in texts, by ordered signature rules in column expressions.

A text is compared as its words, in lower case and joined by single spaces.
Three base phrases are counted wherever they stand.  Beyond them, rules find
sentences of the license texts themselves, SPDX tags by their identifiers, and
names of licenses with their versions.  A rule is tried only on texts that have
its keyword, which is a part of all that it can match.  Where detections overlap, one that
lies inside another is dropped, and of two that cross the one of higher
priority stays.

Everything runs on a row by itself: no rows are joined or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: any run of ASCII characters but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword, name as a pattern over words, versions ("" for none).
FAMILIES = [
    ("apache", " apache", "apache(?: software)? license", ["1.0", "1.1", "2.0", ""]),
    ("mit", " mit license", "mit license", [""]),
    ("mit", " expat license", "expat license", [""]),
    ("mit", " x11 license", "x11 license", [""]),
    ("bsd", "bsd", "(?:(?:2|two|3|three|4|four) clause )?bsd(?: (?:2|3|4) clause)?(?: style)? license", [""]),
    ("isc", " isc license", "isc license", [""]),
    ("gpl", " gpl", "(?:gnu )?gpl", ["1", "2", "3", "1.0", "2.0", "3.0", ""]),
    ("gpl", " general public license", "(?:gnu )?general public license", ["1", "2", "3", "1.0", "2.0", "3.0", ""]),
    ("lgpl", " lgpl", "(?:gnu )?lgpl", ["2", "2.1", "3", "2.0", "3.0", ""]),
    ("lgpl", " general public license", "(?:gnu )?(?:lesser|library) general public license", ["2", "2.1", "3", "2.0", "3.0", ""]),
    ("agpl", " agpl", "(?:gnu )?agpl", ["3", "3.0", ""]),
    ("agpl", " affero", "(?:gnu )?affero general public license", ["1", "3", "1.0", "3.0", ""]),
    ("gfdl", " free documentation license", "(?:gnu )?free documentation license", ["1.1", "1.2", "1.3", ""]),
    ("mpl", " mozilla public license", "mozilla public license", ["1.0", "1.1", "2.0", ""]),
    ("mpl", " mpl", "mpl", ["1.0", "1.1", "2.0"]),
    ("epl", " eclipse public license", "eclipse public license", ["1.0", "2.0", ""]),
    ("epl", " epl", "epl", ["1.0", "2.0"]),
    ("cddl", " cddl", "cddl", ["1.0", "1.1", ""]),
    ("eupl", " eupl", "eupl", ["1.0", "1.1", "1.2", ""]),
    ("artistic", " artistic license", "artistic license", ["1.0", "2.0", ""]),
    ("bsl", " boost software license", "boost software license", ["1.0", ""]),
    ("ofl", " open font license", "(?:sil )?open font license", ["1.0", "1.1", ""]),
    ("odbl", " open database license", "open database license", ["1.0", ""]),
    ("unlicense", " unlicense", "(?:the )?unlicense", [""]),
    ("wtfpl", " wtfpl", "wtfpl", [""]),
    ("zlib", " zlib", "zlib(?: libpng)? license", [""]),
    ("cc0", " cc0", "cc0", ["1.0", ""]),
    ("public-domain", " public domain", "public domain", [""]),
]
#: Creative Commons terms: tag and full name.
TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
for _tag, _name in TERMS.items():
    _versions = ["1.0", "2.0", "2.5", "3.0", "4.0", ""]
    FAMILIES.append((f"cc-{_tag}", " cc by", f"cc {_tag.replace('-', ' ')}", _versions))
    FAMILIES.append((f"cc-{_tag}", " creative commons", f"creative commons {_name}", _versions))

#: SPDX license identifiers; those of the GNU licenses also stand with -only and -or-later.
SPDX = """
0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0
Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8 Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause
BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSL-1.0 BUSL-1.1
bzip2-1.0.6 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0
CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0
CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0
CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1
CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0
CPL-1.0 curl ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.0 EUPL-1.1 EUPL-1.2 FSFAP FTL HPND
ICU IJG Intel IPL-1.0 ISC JSON Libpng libpng-2.0 libtiff LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a
LPPL-1.3c MirOS MIT MIT-0 MIT-CMU MIT-Modern-Variant MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL MS-RL
MulanPSL-1.0 MulanPSL-2.0 NASA-1.3 NCSA NPL-1.0 NPL-1.1 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OLDAP-2.8 OpenSSL OSL-1.0
OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 RPL-1.1 RPL-1.5 Ruby SISSL
Sleepycat SMLNJ SSPL-1.0 TCL Unicode-DFS-2015 Unicode-DFS-2016 Unicode-3.0 Unlicense UPL-1.0 Vim W3C WTFPL X11 Xnet
Zend-2.0 Zlib zlib-acknowledgement ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()
GNU = "AGPL-1.0 AGPL-3.0 GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0".split()

#: Label, keyword, and a sentence of the license's own text or of the notice that it asks for.
SENTENCES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge(?: to any person obtaining a copy(?: of this software)?)?"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy(?: of the software)?"),
    ("ofl", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution and use in source", "redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("isc", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("hpnd", "permission to use copy modify", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose"),
    ("zlib", "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to", "you just do what the fuck you want to"),
    ("apache-2.0", "http www apache org licenses license 2 0", "http www apache org licenses license 2 0"),
    ("mpl-2.0", "this source code form is subject to", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc0", "has dedicated the work to the public domain", "has dedicated the work to the public domain"),
    ("artistic-2.0", "this license establishes the terms under which", "this license establishes the terms under which a given free software package may be copied"),
    ("gpl", "free copyleft license for software", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2", "intended to guarantee your freedom to share", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("agpl-3", "free copyleft license for software", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
]
for _label, _kind, _versions in [("gpl", "", "123"), ("lgpl", "(?:lesser|library) ", ["2", "2.1", "3"]), ("agpl", "affero ", "3")]:
    for _version in _versions:
        _published = f"gnu {_kind}general public license as published by the free software foundation (?:either )?version {_version.replace('.', ' ')}"
        SENTENCES.append((f"{_label}-{_version}", "as published by the free software foundation", _published))

HITS = "array<struct<start:int,end:int,priority:int,label:string,confidence:double>>"

#: Letters between an SPDX tag and the last identifier of its expression, at most.
EXPRESSION = 500

#: Ways to state a license around its name: pattern, priority, confidence.
FORMS = [
    (r"(?:licensed|released|distributed|published|available|covered|provided) under (?:the )?(?:terms of )?(?:the )?{}", 3, 0.95),
    (r"{}", 1, 0.6),
]


def _spdx_rules() -> list[tuple[str, str, str, int, float]]:
    """A rule per SPDX identifier, which stands behind the tag or later in the tag's expression."""
    labels = {x: "bsd" if x.startswith("BSD-") else "mit" if x == "X11" else x.lower() for x in SPDX}
    labels |= {x + end: x.lower() for x in GNU for end in ("", "-only", "-or-later")}
    out = []
    for name, label in labels.items():
        words, tag = name.lower().replace("-", " ").replace(".", " "), "spdx license identifier"
        later = f"{words}(?<= {tag} (?:(?!copyright|spdx)[a-z0-9 ]){{1,{EXPRESSION}}} (?:or|and) {words})"
        out.append((label, " spdx license identifier ", f"(?<= )(?:{tag} {words}|{later})(?= )", 9, 1.0))
    return out


def rules() -> list[tuple[str, str, str, int, float]]:
    """(label, keyword, pattern, priority, confidence) of every rule."""
    out = _spdx_rules() + [(label, keyword, f"(?<= ){sentence}(?= )", 8, 1.0) for label, keyword, sentence in SENTENCES]
    for label, keyword, name, versions in FAMILIES:
        for version in versions:
            number = version.replace(".", " ")
            numbered = f"{name}(?:(?: license)?(?: version| v)?(?: | v)|v?){number}(?: international)?" if version else name
            for form, priority, confidence in FORMS:
                full = label + (f"-{version}" if version else "")
                out.append((full, keyword, f"(?<= ){form.format(numbered)}(?= )", 2 * priority + bool(version), confidence))
    return out


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Array of (start, end, priority, label, confidence) of a rule's matches; start and end count words."""
    marked = F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02"))
    parts = F.split(marked, "\x01")
    found = F.struct(
        F.lit(0).alias("before"),
        F.array().cast(HITS).alias("hits"),
    )

    def step(state: Column, part: Column) -> Column:
        inside = F.substring_index(part, "\x02", 1)
        start = state["before"] - 1
        hit = F.struct(
            start.alias("start"), (start + _spaces(inside) + 1).alias("end"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["confidence"].alias("confidence"),
        )
        hits = F.when(F.contains(part, F.lit("\x02")), F.concat(state["hits"], F.array(hit))).otherwise(state["hits"])
        return F.struct((state["before"] + _spaces(part)).alias("before"), hits.alias("hits"))

    return F.aggregate(parts, found, step, lambda state: state["hits"])


def _resolved(hits: Column) -> Column:
    """Detections in text order: of two that cross the one of higher priority, then none that lies inside another."""
    by_priority = F.array_sort(F.transform(hits, lambda h: F.struct((-h["priority"]).alias("p"), h["start"], (-h["end"]).alias("e"), h["label"], h.alias("hit"))))

    def settle(kept: Column, item: Column) -> Column:
        hit = item["hit"]

        def crosses(other: Column) -> Column:
            over = (other["start"] < hit["start"]) & (hit["start"] < other["end"]) & (other["end"] < hit["end"])
            return over | ((hit["start"] < other["start"]) & (other["start"] < hit["end"]) & (hit["end"] < other["end"]))

        return F.when(F.exists(kept, crosses), kept).otherwise(F.concat(kept, F.array(hit)))

    def outermost(kept: Column, item: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return F.when(last.isNull() | (item["hit"]["start"] >= last["end"]), F.concat(kept, F.array(item["hit"]))).otherwise(kept)

    none = F.array().cast(HITS)
    settled = F.transform(F.aggregate(by_priority, none, settle), lambda h: F.struct(h["start"], (-h["end"]).alias("e"), (-h["priority"]).alias("p"), h["label"], h.alias("hit")))
    return F.aggregate(F.array_sort(settled), none, outermost)


def license_scan(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row (doc, n_words, n_base, first_word, last_word, base_labels, detections) per row of ``docs``.

    ``doc`` is the whole row.  ``n_base`` counts the places of base phrases,
    ``first_word`` and ``last_word`` are their smallest and largest start, in
    words from 0, null if there is none, and ``base_labels`` is the sorted array
    of their labels.  ``detections`` has (start, end, priority, label,
    confidence) of the notices that the rules find.  A null text counts as empty.
    """
    table = rules()
    text = F.concat(F.lit(" "), F.coalesce(F.col(text_column), F.lit("")), F.lit(" "))
    scanned = docs.select(F.struct("*").alias("doc"), F.lower(F.regexp_replace(text, GAP, " ")).alias("words"))
    scanned = scanned.withColumn("n_words", (_spaces(F.col("words")) - 1).cast("long"))

    parts = F.split(F.concat(F.lit("#"), F.col("words")), "|".join(f"(?= {p} )" for p in BASE_PHRASES))
    scanned = scanned.withColumn("parts", parts).withColumn("n_base", F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long"))
    some = F.col("n_base") > 0
    labels = [F.when(F.contains("words", F.lit(f" {phrase} ")), label) for phrase, label in BASE_PHRASES.items()]
    rule = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("label", "keyword", "pattern", "priority", "confidence"), r, strict=True)]) for r in table])
    keywords = F.array(*[F.lit(k) for k in sorted({keyword for _, keyword, *_ in table})])
    tried = F.filter(rule, lambda r: F.array_contains("present", r["keyword"]))
    hits = F.flatten(F.transform(tried, lambda r: _places(F.col("words"), r)))
    return (
        scanned.withColumn("first_word", F.when(some, _spaces(F.col("parts")[0])).cast("long"))
        .withColumn("last_word", F.when(some, F.col("n_words") - _spaces(F.element_at("parts", -1)) + 1).cast("long"))
        .withColumn("base_labels", F.when(some, F.array_sort(F.array_compact(F.array(*labels)))).otherwise(F.array().cast("array<string>")))
        .withColumn("present", F.filter(keywords, lambda k: F.contains(F.col("words"), k)))
        .withColumn("hits", F.when(F.size("present") > 0, hits))
        .withColumn("detections", _resolved(F.coalesce("hits", F.array().cast(HITS))))
        .select("doc", "n_words", "n_base", "first_word", "last_word", "base_labels", "detections")
    )
