"""License scans by ordered signature rules.

A rule is a regular expression over the words of a text, with a label and a priority: exact identifiers
first, then statements that something is licensed, then sentences of license texts and names of licenses. Rules are tried only on texts that
hold their keyword. Where detections overlap, one that lies within another of a better or equal priority
is suppressed, so that "licensed under the lesser general public license" is not also read as the
general one. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.tables import read_table

#: Phrases counted word by word, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword and name of license families; names are regular expressions over lower-case words.
FAMILIES = [
    ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd|0bsd)"),
    ("afl", "academic", "academic free"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("agpl", "agpl", "(?:gnu )?agpl(?: ?v?[13])?"),
    ("apache", "apache", "apache(?: software)?"),
    ("apsl", "apple", "apple public source"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("beerware", "beer", "beer ?ware"),
    ("boost", "boost", "boost(?: software)?"),
    ("bsd", "bsd", "(?:simplified |modified |new |revised )?bsd(?: [234] clause)?"),
    ("bsl", "business", "business source"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial(?: [1-4] [05])?(?: international)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike(?: [1-4] [05])?(?: international)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl", "cddl", "cddl"),
    ("cddl", "common", "common development and distribution"),
    ("cecill", "cecill", "cecill(?: [abc])?"),
    ("cpal", "common", "common public attribution"),
    ("cpl", "common", "common public"),
    ("ecl", "educational", "educational community"),
    ("epl", "eclipse", "eclipse (?:public|distribution)"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "european", "european union public"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: ?v?[123])?"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("isc", "isc", "isc"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23])?"),
    ("lgpl", "library", "(?:gnu )?library general public"),
    ("lppl", "latex", "latex project public"),
    ("mit", "expat", "expat"),
    ("mit", "mit", "mit(?: x11)?"),
    ("mit-0", "mit", "mit no attribution"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl", "mpl", "mpl(?: [12] [01])?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("ncsa", "illinois", "university of illinois ncsa open source"),
    ("odbl", "database", "open (?:data commons open )?database"),
    ("ofl", "font", "(?:sil )?open font"),
    ("openssl", "openssl", "openssl"),
    ("osl", "open software", "open software"),
    ("php", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf", "python", "python(?: software foundation)?"),
    ("qpl", "public", "q public"),
    ("ruby", "ruby", "ruby"),
    ("sspl", "server side", "server side public"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal", "universal permissive"),
    ("w3c", "w3c", "w3c(?: software)?(?: and document)?(?: notice and)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl", "zope", "zope public"),
]

#: Keywords of families whose names stand for nothing but a license. Other names (MIT is also a university, PHP a language)
#: count only where the text speaks of a license or of licensing.
ONLY_LICENSES = {"0bsd", "agpl", "beer", "bsd", "cc", "cc0", "cddl", "cecill", "creative", "eupl", "gpl", "lgpl", "mpl",
                 "noncommercial", "sharealike", "unlicense", "wtfpl"}

_VERSION = "(?: (?:version|v) ?[0-9]+(?: [0-9]+)?)?"
#: How a license is named in a text, the surest form first; ``{name}`` stands for the name of a family and ``{license}``
#: for a name that can only mean its license.
FORMS = [
    "spdx license identifier {name}",
    "(?:licensed under (?:the |an? )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"
    "|(?:licensed|released|distributed|published|available|provided|covered) (?:under|by) (?:the |an? )?(?:terms of )?(?:the )?{license})"
    + _VERSION,
    "(?:subject to|terms of|conditions of|governed by) (?:the )?{license}" + _VERSION,
    "{name} licen[sc]e" + _VERSION,
]

#: Sentences of license texts and statements without the name of a family: label, keyword, pattern and priority.
STATEMENTS = [
    ("all-rights-reserved", "rights reserved", "all rights reserved", 2),
    ("public-domain", "public domain", "(?:dedicated|released) (?:in)?to the public domain", 1),
    ("public-domain", "public domain", "in the public domain", 3),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license", 1),
    ("apache", "applicable law", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", 2),
    ("artistic", "package", "the intent of this document is to state the conditions under which a package may be copied", 2),
    ("beerware", "retain this notice", "as long as you retain this notice you can do whatever you want with this stuff", 2),
    ("boost", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", 2),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 2),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice", 2),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice", 2),
    ("bsd", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission", 2),
    ("bsd", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 2),
    ("epl", "accompanying", "this program and the accompanying materials are made available under the terms of the eclipse public license", 1),
    ("fsfap", "royalty", "copying and distribution of this file with or without modification are permitted in any medium without royalty", 2),
    ("gfdl", "document", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", 1),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license", 1),
    ("hpnd", "permission", "permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted", 2),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 2),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license", 1),
    ("lppl", "latex", "this work may be distributed and or modified under the conditions of the latex project public license", 1),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 2),
    ("mit", "permission notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", 2),
    ("mpl", "source code form", "this source code form is subject to the terms of the mozilla public license", 1),
    ("openssl", "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit", 2),
    ("postgresql", "permission", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", 2),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 1),
    ("unlicense", "anyone is free", "anyone is free to copy modify publish use compile sell or distribute this software", 2),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software", 2),
    ("zlib", "altered source", "altered source versions must be plainly marked as such", 2),
]

#: What every text with a detection holds. Line ends, comment marks and punctuation may stand between the words.
_GATE = (r"(?i)licen[sc]e|rights reserved|public domain|redistribut(?:ions?|e) (?:and|of|in|it)|permission (?:is|to|notice)|subject to"
         r"|(?:terms|conditions) of|governed by|(?:released|distributed|published|available|provided|covered) (?:under|by)"
         r"|conditions under|retain this|to endorse|advertising materials|without royalty|openssl toolkit|unencumbered software|anyone is free"
         r"|held liable|altered source").replace(" ", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+")
_WORD = "[0-9A-Za-z\\x{80}-\\x{10FFFF}]+"
_BETWEEN = "[^0-9a-z\\x{80}-\\x{10FFFF}]+"


def signature_rules() -> list[tuple[str, str, int, str]]:
    """``(label, keyword, priority, pattern)`` of all rules: every family in every form, and the statements."""
    rules = []
    for priority, form in enumerate(FORMS):
        for label, keyword, name in FAMILIES:
            license = name + ("(?: licen[sc]e)?" if keyword in ONLY_LICENSES else " licen[sc]e")
            rules.append((label, keyword, priority, form.format(name=name, license=license)))
    return rules + [(label, keyword, priority, pattern) for label, keyword, pattern, priority in STATEMENTS]


def _detections(words: Column) -> Column:
    """All places where a rule holds in ``words``, a text of words each between two spaces."""
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(priority).alias("priority"),
                               F.lit(pattern).alias("pattern")) for label, keyword, priority, pattern in signature_rules()])

    def places(rule: Column) -> Column:
        # Cut before each place where the pattern holds; the lengths of the parts before are its start.
        parts = F.split(words, F.concat(F.lit("(?<= )(?="), rule["pattern"], F.lit(" )")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

        def step(state: Column, part: Column) -> Column:
            end = state["at"] + F.length(F.call_function(
                "regexp_extract", part, F.concat(F.lit("^(?:"), rule["pattern"], F.lit(") ")), F.lit(0)))
            here = F.when(end > state["at"], F.array(F.struct(state["at"].alias("start"), end.alias("end")))).otherwise(
                F.array().cast("array<struct<start:int,end:int>>"))
            return F.struct((state["at"] + F.length(part)).alias("at"), F.concat(state["found"], here).alias("found"))

        return F.transform(F.aggregate(parts, start, step)["found"], lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")))

    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(words, r["keyword"])), places))


def _unsuppressed(found: Column) -> Column:
    """Detections that lie in no longer one of a better or equal priority, nor in an equally long better one."""
    def within(x: Column, y: Column) -> Column:
        longer = (y["end"] - y["start"]) > (x["end"] - x["start"])
        return (y["start"] <= x["start"]) & (x["end"] <= y["end"]) & (
            (longer & (y["priority"] <= x["priority"])) | (y["priority"] < x["priority"]))

    return F.filter(found, lambda x: ~F.exists(found, lambda y: within(x, y)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the licenses its whole text names.

    Words are runs of digits, letters and all characters beyond ASCII, A-Z in lower case. ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases in ``BASE_PHRASES``: the number of their
    places, the least and greatest word they start at (from 0, NULL without any) and their labels.
    ``labels`` adds those of the rules, and ``score`` is higher the surer the form of the best detection.
    ``detections`` tells where the rules hold, in the order of the text: the first and last word, the label and
    the priority (0 is the surest) of each detection that no better one covers.
    NULL texts are empty. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(text, upper, upper.lower())
    gated = F.when(text.rlike(_GATE) | F.lower(text).rlike("(?:mit|apache|general public)[^0-9a-z]+license"),
                   F.concat(F.lit(" "), F.btrim(F.regexp_replace(lowered, _BETWEEN, " ")), F.lit(" ")))
    counted = docs.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("n_words"), gated.alias("words"))
    starts = F.split("words", f"(?<= )(?=(?:{'|'.join(BASE_PHRASES)}) )")
    counted = counted.withColumn("parts", starts).withColumn("found", F.when(
        F.col("words").isNotNull(), _detections(F.col("words"))))
    spaces = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    n_base = F.coalesce(F.size("parts") - 1, F.lit(0))
    n_base = F.greatest(F.when(F.col("parts").isNull(), 0).otherwise(n_base), F.lit(0)).cast("bigint")
    base = F.filter(F.array(*[F.when(F.contains("words", F.lit(f" {phrase} ")), F.lit(label))
                              for phrase, label in BASE_PHRASES.items()]), lambda x: x.isNotNull())
    own = F.coalesce(F.transform("kept", lambda x: x["label"]), F.array().cast("array<string>"))
    best = F.array_min(F.transform("kept", lambda x: x["priority"]))
    some = F.col("n_base") > 0
    upto = lambda end: spaces(F.substring(F.col("words"), F.lit(1), end)).cast("bigint")
    places = F.sort_array(F.transform("kept", lambda x: F.struct(
        (upto(x["start"]) - 1).alias("first_word"), (upto(x["end"]) - 2).alias("last_word"), x["label"].alias("label"),
        x["priority"].alias("priority"))))
    return counted.withColumn("kept", _unsuppressed(F.col("found"))).withColumn("n_base", n_base).select(
        "doc_id", "n_words", "n_base",
        F.when(some, spaces(F.element_at("parts", 1)) - 1).cast("bigint").alias("first_word"),
        F.when(some, F.col("n_words") - spaces(F.element_at("parts", -1))).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(F.concat(base, own))), ",").alias("labels"),
        F.coalesce(1 - best / (2.0 * len(FORMS)), F.when(some, F.lit(0.5)), F.lit(0.0)).alias("score"),
        F.coalesce(places, F.array().cast("array<struct<first_word:bigint,last_word:bigint,label:string,priority:int>>")).alias(
            "detections"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named in all ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).drop("detections")
