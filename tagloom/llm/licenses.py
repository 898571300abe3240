"""Licence notices in texts, found sentence by sentence.

A licence is recognised in two steps.  Each normalised sentence is looked up
among the sentences of known licences and becomes an identifier; then the
identifiers of a document, in their order, are matched with ordered rules, in
which a licence is a run of identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources.tables import read_table

# Identifier -> sentences, as written in the licences' notices and texts.
SENTENCES: dict[str, tuple[str, ...]] = {
    "mit-name": ("Released under the MIT License.", "Licensed under the MIT License.", "The MIT License (MIT)", "MIT License"),
    "mit-grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",),
    "apache-name": ("Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\");", "Apache License, Version 2.0"),
    "apache-terms": ("you may not use this file except in compliance with the License.",),
    "apache-name-terms": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",),
    "gpl3-name": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."),
    "gpl-grant": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",),
    "gpl2-name": ("This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License, version 2."),
    "gpl2-grant": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    "lgpl21-name": ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under the GNU Lesser General Public License, version 2.1."),
    "lgpl21-grant": tuple(f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version." for what in ("library", "program")),
    "lgpl3-name": ("This work is licensed under the GNU Lesser General Public License, version 3.", "Licensed under the GNU Lesser General Public License, version 3."),
    "lgpl3-grant": tuple(f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version." for what in ("library", "program")),
    "agpl3-name": ("This work is licensed under the GNU Affero General Public License, version 3.", "Licensed under the GNU Affero General Public License, version 3."),
    "agpl3-grant": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",),
    "gpl-warranty": ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",),
    "bsd-binary": ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",),
    "bsd-names": ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",),
    "mpl2-name": ("Licensed under the Mozilla Public License, version 2.0.", "Mozilla Public License, version 2.0"),
    # The notice goes on with "2.0.", after a blank that ends the sentence.
    "mpl2-notice": ("This Source Code Form is subject to the terms of the Mozilla Public License, v.",),
    "isc-name": ("Released under the ISC License.", "Licensed under the ISC License.", "ISC License"),
    "isc-grant": tuple(f"Permission to use, copy, modify, {joint} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies." for joint in ("and/or", "and")),
    "cc0-name": ("Licensed under CC0 1.0.", "CC0 1.0 Universal", "This work is licensed under a Creative Commons CC0 1.0 Universal License."),
    "cc0-notice": ("To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",),
    "unlicense-name": ("Released under the Unlicense.", "Licensed under the Unlicense.", "The Unlicense"),
    "unlicense-grant": ("This is free and unencumbered software released into the public domain.",),
    "cc-by-name": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa-name": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc-name": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "reserved": ("All rights reserved.",),
}

# Licence -> regular expression over the identifiers, each written <name>.
# A document matches where its identifiers contain such a run.
RULES: dict[str, str] = {
    "MIT": "<mit-name>|<mit-grant><mit-notice>",
    "Apache-2.0": "<apache-name>(<apache-terms>)?|<apache-name-terms>",
    "GPL-3.0": "<gpl3-name>|<gpl-grant><gpl-warranty>",
    "GPL-2.0": "<gpl2-name>|<gpl2-grant>",
    "LGPL-2.1": "<lgpl21-name>|<lgpl21-grant>",
    "LGPL-3.0": "<lgpl3-name>|<lgpl3-grant>",
    "AGPL-3.0": "<agpl3-name>|<agpl3-grant>",
    "MPL-2.0": "<mpl2-name>|<mpl2-notice>",
    "ISC": "<isc-name>|<isc-grant>",
    "CC0-1.0": "<cc0-name>|<cc0-notice>",
    "Unlicense": "<unlicense-name>|<unlicense-grant>",
    "BSD-3-Clause": "<bsd-grant><bsd-source><bsd-binary><bsd-names>",
    "BSD-2-Clause": "<bsd-grant><bsd-source><bsd-binary>(?!<bsd-names>)",
    "CC-BY-4.0": "<cc-by-name>",
    "CC-BY-SA-4.0": "<cc-by-sa-name>",
    "CC-BY-NC-4.0": "<cc-by-nc-name>",
    "All-rights-reserved": "<reserved>",
}

# A sentence ends at a line feed, or at one of these marks before a blank.
SENTENCE_END = "\\n+|(?<=[.!?])[ \\t\\r]+"


def normalise(sentence: Column) -> Column:
    """Lower-case letters and digits of any script, one blank between words."""
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its licences and the identifiers that it holds.

    A licence text may break its sentences over lines; such a text is read
    again with single line feeds as blanks.  A null or empty text has none.
    The sentences known number under a hundred, so the lookup is a literal
    map in the plan and only documents' rows move through it.
    """
    lookup = F.create_map(*(c for name, many in SENTENCES.items() for s in many
                            for c in (normalise(F.lit(s)), F.lit(name))))

    def identifiers(whole: Column) -> Column:
        # Most sentences have none of the words that every known one has.
        hinted = F.filter(F.split(whole, SENTENCE_END), lambda s: s.rlike(HINT))
        return F.array_compact(F.transform(hinted, lambda s: lookup[normalise(s)]))

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), identifiers(whole).alias("by_line"),
        F.when(whole.rlike(WRAPPED), identifiers(F.regexp_replace(whole, "(?<!\\n)\\n(?!\\n)", " ")))
        .otherwise(F.array().cast("array<string>")).alias("wrapped"))
    found = F.when(F.size("wrapped") > F.size("by_line"), F.col("wrapped")).otherwise(F.col("by_line"))
    rows = rows.select("key", found.alias("sentence_ids"))
    line = F.concat_ws("", F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))))
    matches = F.array_compact(F.array(*(F.when(line.rlike(rule), F.lit(name)) for name, rule in RULES.items())))
    return rows.select(F.col("key").alias(key), matches.alias("licenses"), "sentence_ids")


# Each known sentence has one of these words; WRAPPED are opening words of
# licence texts that are usually broken over lines.
HINT = "(?i)licen[sc]e|permission|permitted|redistribut|warranty|rights reserved|copyright|compliance|cc0|public domain"
WRAPPED = "(?i)permission is hereby|redistribution and use|is free software|in compliance with|permission to use|source code form|extent possible under law|free and unencumbered"


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, with the sentence identifiers behind them."""
    return find_licenses(read_table(spark, folder, "documents"))
