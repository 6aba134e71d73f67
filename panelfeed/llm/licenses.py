"""Licences stated in a text, recognised from known sentences in order.

A text is normalised to lower-case words; the known licence sentences in it
become a sequence of identifiers, and ordered rules name the licence of each
run of identifiers. Line breaks and punctuation do not matter. Lines with an
SPDX-License-Identifier name their licences themselves. Everything runs as
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Sentences of public licence notices and texts, normalised, with the identifier each stands for.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-2.0-notice",
    "you may not use this file except in compliance with the license": "apache-2.0-compliance",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-2.0-address",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-condition",
    "the software is provided as is without warranty of any kind": "mit-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "may be used to endorse or promote products derived from this software without specific prior written "
    "permission": "bsd-endorse",
    "licensed under the gnu general public license version 3": "gpl-3.0-notice",
    "licensed under the gnu general public license version 2": "gpl-2.0-notice",
    "under the terms of the gnu general public license as published by the free software foundation either version 3 "
    "of the license or at your option any later version": "gpl-3.0-later",
    "under the terms of the gnu general public license as published by the free software foundation either version 2 "
    "of the license or at your option any later version": "gpl-2.0-later",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0-notice",
    "licensed under cc by 4 0": "cc-by-4.0-notice",
}
#: Sentences that state a licence by themselves, normalised.
NOTICES = {
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "0BSD",
    "licensed under the isc license": "ISC",
    "released under the isc license": "ISC",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "MPL-2.0",
    "contributor means each individual or legal entity that creates contributes to the creation of or owns covered "
    "software": "MPL-2.0",
    "the contents of this file are subject to the mozilla public license version 1 1": "MPL-1.1",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "licensed under the unlicense": "Unlicense",
    "released under the unlicense": "Unlicense",
    "has waived all copyright and related or neighboring rights to": "CC0-1.0",
    "creative commons legal code cc0 1 0 universal": "CC0-1.0",
    "creativecommons org publicdomain zero 1 0": "CC0-1.0",
    "licensed under cc0": "CC0-1.0",
    "released under cc0": "CC0-1.0",
}


def _gnu_notices() -> dict[str, str]:
    """The notices of the GNU licences, for one version or any later one."""
    out = {}
    for kind, code, version in (("general", "GPL", "2.0"), ("general", "GPL", "3.0"), ("library general", "LGPL", "2.0"),
                                ("lesser general", "LGPL", "2.1"), ("lesser general", "LGPL", "3.0"),
                                ("affero general", "AGPL", "3.0")):
        name, full, short = f"gnu {kind} public license", version.replace(".", " "), version.removesuffix(".0").replace(".", " ")
        terms, only, later = f"under the terms of the {name}", f"{code}-{version}-only", f"{code}-{version}-or-later"
        out[f"{terms} as published by the free software foundation either version {short} of the license or at your "
            "option any later version"] = later
        out[f"{terms} as published by the free software foundation version {short} of the license"] = only
        out[f"{terms} version {short} as published by the free software foundation"] = only
        for number in {f"version {short}", f"version {full}", f"v{short}", f"v{full}"}:
            for start in ("licensed under the", "released under the"):
                out[f"{start} {name} {number}"] = only
                out[f"{start} {name} {number} or later"] = later
                out[f"{start} {name} {number} or any later version"] = later
    return out


def _eclipse_notices() -> dict[str, str]:
    """The notice of the Eclipse licence in its spellings, and the start of its text."""
    name, out = "eclipse public license", {}
    for version in ("1.0", "2.0"):
        number = version.replace(".", " ")
        for spelled in (f"v {number}", f"v{number}", f"version {number}", number):
            for start in ("made available under the terms of the", "licensed under the"):
                out[f"{start} {name} {spelled}"] = f"EPL-{version}"
        out[f"{name} v {number} the accompanying program is provided under the terms of this {name}"] = f"EPL-{version}"
    return out


def _creative_commons_notices() -> dict[str, str]:
    """The full, short and linked notices of the six Creative Commons licences."""
    out = {}
    kinds = {"BY": ["attribution"], "BY-SA": ["attribution sharealike", "attribution share alike"],
             "BY-NC": ["attribution noncommercial", "attribution non commercial"],
             "BY-ND": ["attribution noderivatives", "attribution noderivs", "attribution no derivatives"],
             "BY-NC-SA": ["attribution noncommercial sharealike", "attribution non commercial share alike"],
             "BY-NC-ND": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs",
                          "attribution non commercial no derivatives"]}
    for kind, names in kinds.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            code = f"{kind} {version}".lower().replace("-", " ").replace(".", " ")
            starts = [f"licensed under cc {code}", f"creativecommons org licenses {code}"]
            starts += [f"under {article} creative commons {name} {version.replace('.', ' ')}"
                       for name in names for article in ("a", "the")]
            out |= dict.fromkeys(starts, f"CC-{kind}-{version}")
    return out


NOTICES |= _gnu_notices() | _eclipse_notices() | _creative_commons_notices()
#: Runs of identifiers and the licence they state; an earlier rule takes its identifiers away from later ones.
RULES = (
    (("mit-grant", "mit-condition", "mit-warranty"), "MIT"),
    (("mit-notice",), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-2.0-notice", "apache-2.0-compliance", "apache-2.0-address"), "Apache-2.0"),
    (("apache-2.0-notice",), "Apache-2.0"),
    (("gpl-3.0-later",), "GPL-3.0-or-later"),
    (("gpl-2.0-later",), "GPL-2.0-or-later"),
    (("gpl-3.0-notice",), "GPL-3.0-only"),
    (("gpl-2.0-notice",), "GPL-2.0-only"),
    (("cc-by-nc-4.0-notice",), "CC-BY-NC-4.0"),
    (("cc-by-sa-4.0-notice",), "CC-BY-SA-4.0"),
    (("cc-by-4.0-notice",), "CC-BY-4.0"),
)
#: Words of which every known sentence has one; other texts are not normalised.
HINT = r"(?i)licen[sc]e|permission|redistribution|warranty|covered\s+software|public\s*domain|creative\s*commons|neighboring|under\s+cc0"
#: An SPDX line; its first group is the licence expression.
SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)"


def literal_map(pairs: dict[str, str]) -> Column:
    """A constant map."""
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])


def notice_id(name: str) -> str:
    """The identifier of the sentences that state a licence by themselves."""
    return f"{name.lower()}-notice"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order, repeats included."""
    words = F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")
    ids = {sentence: notice_id(name) for sentence, name in NOTICES.items()} | SENTENCES
    known = "|".join(sorted(ids, key=len, reverse=True))
    starts = "|".join(sorted({sentence.split()[0] for sentence in ids}))
    found = F.regexp_extract_all(words, F.lit(rf"\b(?=(?:{starts})\b)({known})\b"), F.lit(1))
    none = F.array().cast("array<string>")
    return F.when(text.rlike(HINT), F.transform(found, lambda s: F.element_at(literal_map(ids), s))).otherwise(none)


def spdx_names(text: Column) -> Column:
    """Licences named in the SPDX lines of a text, without exceptions; known ones in their usual spelling."""
    usual = {name.lower(): name for name in [*NOTICES.values(), *(name for _, name in RULES)]}
    for name in list(usual.values()):
        if name.endswith("-only"):
            short = name.removesuffix("-only")
            usual |= {short.lower(): name, f"{short}+".lower(): f"{short}-or-later"}
    lines = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    plain = F.transform(lines, lambda x: F.regexp_replace(F.regexp_replace(x, r"(?i)\s+WITH\s+[^\s()]+", ""), r"[()]", ""))
    names = F.flatten(F.transform(plain, lambda x: F.split(x, r"(?i)\s+(?:AND|OR)\s+")))
    named = F.filter(names, lambda x: ~F.upper(x).isin("NONE", "NOASSERTION"))
    found = F.transform(named, lambda x: F.coalesce(F.try_element_at(literal_map(usual), F.lower(x)), x))
    return F.when(text.rlike("(?i)SPDX-License-Identifier:"), found).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find the licences that each row of ``docs`` (doc_id, text) states.

    Returns doc_id, sentence_ids (the known sentences in order), licenses (each
    licence once: in the order of the rules, then of the other notices, then of the SPDX
    lines) and open_ids (sentences that state no licence, such as those of an
    incomplete text). NULL and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.select("doc_id", sentence_ids(text).alias("sentence_ids"), spdx_names(text).alias("spdx"))
    out = out.withColumn("rest", F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")))
    names = []
    for i, (run, name) in enumerate(RULES):
        run_text = F.lit(" " + "  ".join(run) + " ")
        out = out.withColumn(f"rule_{i}", F.when(F.col("rest").contains(run_text), F.lit(name)))
        out = out.withColumn("rest", F.replace("rest", run_text, F.lit("")))
        names.append(f"rule_{i}")
    stated = literal_map({notice_id(name): name for name in NOTICES.values()})
    out = out.withColumn("rest", F.filter(F.split(F.trim("rest"), " +"), lambda x: x != ""))
    noticed = F.transform("rest", lambda x: F.try_element_at(stated, x))
    licenses = F.array_distinct(F.array_compact(F.concat(F.array(*names), noticed, F.col("spdx"))))
    return out.select("doc_id", "sentence_ids", licenses.alias("licenses"),
                      F.filter("rest", lambda x: F.try_element_at(stated, x).isNull()).alias("open_ids"))
