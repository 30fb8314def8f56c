"""Licence scan by digests of canonical texts.

A text is reduced to what makes it the same licence: copyright statements go, case,
punctuation and white space go, and spellings, postal addresses and holders'
names that differ between copies become one.  The SHA-256 of the rest is looked up among the digests of known
licence texts and notices.  Both the whole text and each of its lines are
looked up, so a document that is a licence and one that carries a notice are
both found.  Known texts are few, so the lookup is a broadcast hash join.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table

# Notices and short licences by SPDX identifier, as their authors publish them; longer ones are in licence_texts.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

# Spellings that count as equal, as regular expressions over lower-case text, and the one kept.
SPELLINGS = [
    (r"licence", "license"),
    (r"creative\s+commons\s+attribution", "cc by"),
    (r"https://", "http://"),
    (r"\b(?:version|ver\.|v\.?)\s*(?=\d)", "version "),
    (r"merchantibility", "merchantability"),
    (r"non-?infringement", "noninfringement"),
    (r"sub-license", "sublicense"),
    (r"copyright\s+owner", "copyright holder"),
]
# Parts that differ between copies of one licence, as regular expressions over lower-case text, and what stands for them.
VARIANTS = [
    # The foundation behind the GNU licences has moved; later copies give a web address.
    (r"(?:59\s+temple\s+place|51\s+franklin\s+st|675\s+mass\s+ave)[^;:()]{0,60}?\bma\W{1,4}0\d{4}(?:-\d{4})?(?:\W{1,4}usa\b)?", ""),
    (r"https?://(?:www\.)?fsf\.org\b", ""),
    # BSD licences name the holder inside their clauses.
    (r"neither\s+the\s+names?\s+of\s[^.;]{1,300}?\snor\s+the\s+names?\s+of\s+(?:(?:its|their|the|any|other)\s+)*contributors",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"software\s+is\s+provided\s+by\s[^.;]{1,200}?\sand\s+contributors",
     "software is provided by the copyright holders and contributors"),
    (r"in\s+no\s+event\s+shall\s[^.;]{1,200}?\sor\s+contributors",
     "in no event shall the copyright holder or contributors"),
]
# Where a notice begins that follows a copyright statement in its line.
NOTICE = (r"\b(?:(?:dual-)?licen[sc]ed under|(?:released|distributed|available) under|this (?:work|program|software|file|code) is"
          r"|permission (?:is hereby granted|to use)|redistribution and use)\b")
COPYRIGHT = (r"(?m)(?:^[^\p{L}\n]*|(?<=[.;]) +)(?:copyright\b(?=[^\n]*(?:\d{4}|\(c\)|©))|©|\(c\) *\d{4}|all rights reserved)"
             rf"[^\n]*?(?={NOTICE}|$)")


def canonical(text: Column) -> Column:
    """``text`` without copyright statements, case, punctuation and white space, in one spelling."""
    out = F.lower(text)
    marked = out.contains("copyright") | out.contains("©") | out.contains("(c)") | out.contains("all rights reserved")
    out = F.when(marked, F.regexp_replace(out, COPYRIGHT, "")).otherwise(out)  # most texts need no search
    for other, kept in VARIANTS + SPELLINGS:
        out = F.regexp_replace(out, other, kept)
    return F.regexp_replace(out, r"[^\p{L}\p{N}]+", "")


def _forms(text: str) -> set[str]:
    """``text`` as it is also found: under other titles or none, without its appendix or the appendix's
    example, and with each paragraph in one line.
    """
    forms = {text}
    title, _, body = text.partition("\n\n")
    if title.endswith("License") and "\n" not in title and body:
        forms |= {body, f"The {text}", f"The {title} ({title.split()[0]})\n\n{body}"}
    end = re.search("END OF TERMS AND CONDITIONS", text)
    if end:
        forms |= {text[:end.start()], text[:end.end()], text.replace("Copyright [yyyy] [name of copyright owner]", "")}
    framed = re.split(r"\n=+\n", text)  # Creative Commons texts stand between remarks about them
    if len(framed) > 2:
        forms.add(framed[2])
    return forms | {"\n\n".join(" ".join(part.split()) for part in form.split("\n\n")) for form in forms}


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of the licence texts and notices known here."""
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("tabforge.llm").joinpath("licence_texts").iterdir()]
    return spark.createDataFrame([(name, form) for name, text in KNOWN + whole for form in sorted(_forms(text))],
                                 "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  most_known: int = 10_000) -> DataFrame:
    """Find known licences that a text is, or holds as a line.

    Returns ``(<id_col>, licence, notices)``, one row per input row: the known
    licence whose text the whole document is, else null; and the sorted names of
    all licences found, in the whole or in a line, else an empty array.  If
    several known texts have one canonical form, the first name counts.

    Null and empty texts hold nothing.  Rows that repeat an id get what any of
    them holds; rows with a null id are taken together in the same way.  Other
    columns are ignored.  ``known`` has ``(licence, text)`` in at most
    ``most_known`` rows, or the call fails, since it is sent to every task.
    """
    digests = (known.filter("licence is not null").select("licence", canonical(F.col("text")).alias("c")).filter("c <> ''")
               .groupBy(F.sha2("c", 256).alias("digest")).agg(F.min("licence").alias("found")))
    if digests.count() > most_known:
        raise ValueError(f"more than {most_known} known licence texts")
    text = F.col(text_col).cast("string")
    lines = F.when(text.contains("\n"), F.split(text, "\n")).otherwise(F.array().cast("array<string>"))  # a single line is the whole
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), text.alias("part"))),
                     F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part"))))
    found = (docs.filter(text.isNotNull()).select(F.col(id_col).alias("id"), F.explode(parts).alias("p"))
             # Never null, or the join would compute every digest once more to drop nulls.
             .select("id", "p.whole", F.coalesce(F.sha2(canonical(F.col("p.part")), 256), F.lit("")).alias("digest"))
             .join(F.broadcast(digests), "digest").groupBy("id")
             .agg(F.min(F.when(F.col("whole"), F.col("found"))).alias("licence"),
                  F.sort_array(F.collect_set("found")).alias("notices")))
    rows = docs.select(F.col(id_col).alias("row_id"))
    return (rows.join(found, F.col("row_id").eqNullSafe(F.col("id")), "left")
            .select(F.col("row_id").alias(id_col), "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that ``documents`` are or mention in a line of their own."""
    return scan_licences(read_table(spark, data_dir, "documents"), known_licences(spark))
