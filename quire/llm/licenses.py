"""Licence recognition by sentences and ordered rules.

Texts are cut into sentences and brought into normal form (lower case, letters and
digits only). A sentence that says what a known licence sentence says gets its
identifier. Rules then look for sequences of identifiers, whole licence texts before
short notices; sentences that a rule has used are not used again. What no rule
explains is reported, so unusual licences can be looked at: the identifier of a known
sentence, or the normal form of an unknown one that reads like a licence.

``SPDX-License-Identifier`` lines name their licences themselves. These are reported
after those of the rules, without "-only", "-or-later" or "+".

Everything runs as DataFrame expressions on one row at a time, without a shuffle.

Defined cases: null and empty texts have no licence; a licence stated twice is
reported once; repeated rows are scanned one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_corpus

#: How a notice begins, and what may stand between a licence's name and its version.
UNDER = r"\b(under|subject to) (the )?(terms (and conditions )?of )?(the |a |an )?"
VERSION = r"( public)?( license)?( as published by the free software foundation)?( either)?( version| v)? ?"
GNU = {"AGPL": "(gnu )?(affero general public license|agpl)", "LGPL": "(gnu )?((lesser|library) general public license|lgpl)", "GPL": "(gnu )?(general public license|gpl)"}
GNU_VERSIONS = {"AGPL": ("3",), "LGPL": ("3", "2 1", "2"), "GPL": ("3", "2")}
CC = {
    "BY-NC-SA": "(by nc sa|attribution non ?commercial share ?alike)",
    "BY-NC-ND": "(by nc nd|attribution non ?commercial no ?deriv(ative)?s?( works)?)",
    "BY-NC": "(by nc|attribution non ?commercial)",
    "BY-SA": "(by sa|attribution share ?alike)",
    "BY-ND": "(by nd|attribution no ?deriv(ative)?s?( works)?)",
    "BY": "(by|attribution)",
}
CC_VERSIONS = ("4 0", "3 0", "2 5", "2 0")


def _dotted(version: str) -> str:
    return version.replace(" ", ".") if " " in version else f"{version}.0"


#: Notices: sentences that name their licence, by licence. The first that fits counts.
NOTICES = {
    "Apache-2.0": UNDER + r"apache( software)?( license)?( version| v)? ?2( 0)?\b",
    "MIT": UNDER + r"(mit|expat)( x11)? license",
    "BSD-3-Clause": UNDER + r"(bsd 3 clause|3 clause bsd|(new|modified|revised) bsd)\b",
    "BSD-2-Clause": UNDER + r"(bsd 2 clause|2 clause bsd|(simplified|freebsd) (bsd )?license)\b",
    "BSD": UNDER + r"bsd( style)? license",
    "ISC": UNDER + r"isc license",
    **{f"{k}-{_dotted(v)}": f"{UNDER}{GNU[k]}{VERSION}{v}\\b" for k, versions in GNU_VERSIONS.items() for v in versions},
    **{k: UNDER + name for k, name in GNU.items()},
    "MPL-2.0": UNDER + rf"(mozilla public license|mpl){VERSION}2( 0)?\b",
    "MPL-1.1": UNDER + rf"(mozilla public license|mpl){VERSION}1 1\b",
    "EPL-2.0": UNDER + rf"(eclipse public license|epl){VERSION}2( 0)?\b",
    "EPL-1.0": UNDER + rf"(eclipse public license|epl){VERSION}1( 0)?\b",
    **{f"CC-{k}-{_dotted(v)}": f"{UNDER}(cc|creative commons) {name}( license)?( version| v)? ?{v}\\b" for k, name in CC.items() for v in CC_VERSIONS},
    **{f"CC-{k}": f"{UNDER}(cc|creative commons) {name}\\b" for k, name in CC.items()},
    "CC0-1.0": r"\bcc0\b|creative commons zero|dedicated .*to the public domain .*waiving all",
    "Unlicense": r"free and unencumbered software released into the public domain|" + UNDER + "unlicense",
    "All rights reserved": r"all rights reserved",
}

#: Other known sentences: identifier and pattern of the normal form.
SENTENCES = {
    "apache-2-compliance": r"you may not use this (file|work) except in compliance with the license",
    "apache-2-copy": r"you may obtain a copy of the license at",
    "apache-2-as-is": r"distributed under the license is distributed on an as is basis",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": r"the above copyright notice and this permission notice shall be included in all copies",
    "mit-warranty": r"the software is provided as is without warranty of any kind",
    "isc-permission": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "gpl-hope": r"distributed in the hope that it will be useful but without any warranty",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": r"neither the name of .* may be used to endorse or promote products",
}

#: Licence and the sentences that state it, in the order in which rules are tried. Notices go by their licence.
RULES = (
    ("Apache-2.0", ("Apache-2.0", "apache-2-compliance", "apache-2-copy", "apache-2-as-is")),
    ("MIT", ("mit-permission", "mit-condition", "mit-warranty")),
    ("ISC", ("isc-permission",)),
    ("BSD-3-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-permission", "bsd-source", "bsd-binary")),
    *((name, (name, "gpl-hope")) for name in NOTICES if "GPL" in name),
)

#: Every known sentence has one of these words; texts without them are settled at once.
HINT = r"(?i)licen[cs]e|permi|redistribut|warranty|reserved|endorse|public domain|creative commons|\bcc[ -]?(by|0)|GPL|\bMPL\b|\bEPL\b"
#: Normal forms that read like a licence.
LICENCE_LIKE = (
    r"\b(licen[cs]ed|released|distributed|available|published) under\b.*\blicen[cs]e|\blicen[cs]ed (under|to)\b|permission .*\bgranted\b"
    r"|\bmay (not )?(be )?(use|copy|modify|redistribut)\w* .*\b(permission|licen[cs]e)\b|\bredistribut\w+ .*\bpermitted\b|\bpublic domain\b"
)
#: The end of a sentence; "v. 2.0" is none.
SENTENCE_END = r"(?<=[.!?:;])(?<!\bv\.)\s+|\n\s*\n"
SPDX = r"SPDX-License-Identifier:[ \t]*([(]*[\w.+-]+[)]*(?:[ \t]+(?:OR|AND|WITH)[ \t]+[(]*[\w.+-]+[)]*)*)"


def normal_form(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def sentence_identifiers(text: Column) -> Column:
    """Identifiers of a text's sentences in order.

    An unknown sentence is its normal form if it reads like a licence, else ``?``.
    """
    forms = F.filter(F.transform(F.split(text, SENTENCE_END), normal_form), lambda s: s.rlike("[a-z]"))
    patterns = [(name, pattern) for known in (NOTICES, SENTENCES) for name, pattern in known.items()]

    def identify(form: Column) -> Column:
        known = reduce(lambda case, item: case.when(form.rlike(item[1]), item[0]), patterns, F.when(F.lit(False), ""))
        return F.when(form.rlike(HINT), F.coalesce(known, F.when(form.rlike(LICENCE_LIKE), form)))

    return F.transform(forms, lambda form: F.coalesce(identify(form), F.lit("?")))


def spdx_licenses(text: Column) -> Column:
    """The licences that a text's SPDX lines name."""
    lines = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    # An exception after WITH is no licence.
    names = F.flatten(F.transform(lines, lambda line: F.split(F.regexp_replace(line, r"\s+WITH\s+[\w.+-]+|[()]", ""), r"\s+(OR|AND)\s+")))
    names = F.transform(names, lambda name: F.regexp_replace(name, r"(-only|-or-later|\+)?\.?$", ""))
    return F.filter(names, lambda name: ~name.isin("", "NONE", "NOASSERTION"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, unexplained) of every row: licences in rule order and sentences left over."""
    # The sequence is one string such as "|?||MIT||?|", in which a rule is a substring.
    text = F.regexp_replace("text", SPDX, "\n\n")
    sequence = F.array_join(F.transform(sentence_identifiers(text), lambda i: F.concat(F.lit("|"), i, F.lit("|"))), "")
    hinted = F.col("text").rlike(HINT)
    scanned = docs.select("doc_id", F.when(hinted, sequence).otherwise("").alias("_left"), F.when(hinted, spdx_licenses(F.col("text"))).alias("_spdx"))
    found = []
    for number, (license_name, sentences) in enumerate(RULES):
        stated = "".join(f"|{s}|" for s in sentences)
        found.append(f"_rule{number}")
        scanned = scanned.withColumn(found[-1], F.when(F.contains(F.col("_left"), F.lit(stated)), F.lit(license_name)))
        scanned = scanned.withColumn("_left", F.replace(F.col("_left"), F.lit(stated), F.lit("|?|")))
    left = F.filter(F.split("_left", r"\|+"), lambda s: (s != "") & (s != "?"))
    scanned = scanned.select("doc_id", "_spdx", F.array_compact(F.array(*found)).alias("_found"), left.alias("_left"))
    order = F.array(*(F.lit(name) for name in dict.fromkeys([*NOTICES, *(name for name, _ in RULES)])))
    stated = F.filter(order, lambda name: F.array_contains("_found", name) | F.array_contains("_left", name))
    licenses = F.array_distinct(F.concat(stated, F.coalesce("_spdx", F.array().cast("array<string>"))))
    return scanned.select("doc_id", licenses.alias("licenses"), F.filter("_left", lambda s: ~s.isin(*NOTICES)).alias("unexplained"))


def scan_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licenses(read_corpus(spark, location, "documents", "doc_id", "text"))
