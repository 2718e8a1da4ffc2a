"""Find licence notices in documents by comparing their passages with licence templates.

A passage is a line, a sentence of a line, or a paragraph. Passages and templates
are normalised to lower-case words and compared by the Dice coefficient of their
sets of word bigrams. The coefficient can only reach the threshold if the two
sets are of similar size, so each passage meets only the templates within those
bounds. Everything here is Spark SQL.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

#: Common notices by SPDX identifier. Punctuation and case don't matter.
NOTICES = {
    "MIT": ["Released under the MIT License.",
            "Licensed under the MIT License.",
            "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "Licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."],
}

#: Words too frequent to tell a notice from other text.
FREQUENT_WORDS = frozenset("a an and any are as at be by for from in is it of on or that the this to under with".split())

#: Least Dice coefficient of a match.
LEAST_DICE = 0.8


def _bigrams(text: str) -> set[str]:
    words = re.findall(r"\w+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def size_bounds(bigrams: int, least_dice: float) -> range:
    """Sizes of the sets that can reach the coefficient with a set of ``bigrams``.

    Two sets of sizes n and m share at most min(n, m), so 2 min(n, m) / (n + m) bounds it.
    """
    return range(math.ceil(bigrams * least_dice / (2 - least_dice) - 1e-9),
                 math.floor(bigrams * (2 - least_dice) / least_dice + 1e-9) + 1)


def telling_words(notices: Mapping[str, list[str]], least_dice: float) -> list[str]:
    """Words such that every text with a match has at least one of them.

    A match shares all but a few of a template's bigrams. So it is enough that more
    than those few bigrams hold one of the words.
    """
    chosen: set[str] = set()
    for text in (text for texts in notices.values() for text in texts):
        bigrams = _bigrams(text)
        may_lack = len(bigrams) - size_bounds(len(bigrams), least_dice).start
        for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (w not in chosen, w in FREQUENT_WORDS, -len(w), w)):
            if sum(bool(chosen & set(b.split())) for b in bigrams) > may_lack:
                break
            chosen.add(word)
    return sorted(chosen)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: Mapping[str, list[str]] | None = None, least_dice: float = LEAST_DICE) -> DataFrame:
    """Licences named in documents: ``(id, license, dice)``, one row per document and licence.

    Each passage counts for the template closest to it, ties going to the licence
    that comes first by name; ``dice`` is the best coefficient of the document's
    passages. Documents without a notice, null texts and rows with a null id give no
    row. Repeated rows count once.
    """
    notices = NOTICES if notices is None else notices
    spark = docs.sparkSession
    templates = [(name, sorted(_bigrams(text))) for name, texts in sorted(notices.items()) for text in texts]
    by_size = spark.createDataFrame(
        [(size, name, bigrams) for name, bigrams in templates for size in size_bounds(len(bigrams), least_dice) if size],
        "size int, license string, template array<string>")

    words = telling_words(notices, least_dice)

    short = "|".join(word for word in words if len(word) < 4)

    def tells(low: Column) -> Column:
        found = reduce(or_, (low.contains(word) for word in words if len(word) >= 4), F.lit(False))
        return found | low.rlike(rf"\b(?:{short})\b") if short else found

    possible = F.exists(F.array(F.lower(F.col(text_col))), tells)  # lower-cases each text once, not once a word
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        possible & F.col(id_col).isNotNull())
    passages = F.array_distinct(F.concat(F.split("text", r"\n"), F.split("text", r"\n|(?<=[.!?])\s+"),
                                         F.split("text", r"\n\s*\n")))
    found = (texts.select("id", F.explode(passages).alias("passage")).distinct()
             .select("id", "passage", _passage_bigrams(F.col("passage")).alias("bigrams"))
             .withColumn("size", F.size("bigrams")).join(F.broadcast(by_size), "size")
             .withColumn("dice", 2 * F.size(F.array_intersect("bigrams", "template")) / (F.col("size") + F.size("template")))
             .where(F.col("dice") >= least_dice))
    nearest = found.groupBy("id", F.xxhash64("passage").alias("passage")).agg(
        F.min(F.struct((-F.col("dice")).alias("far"), "license")).alias("best"))
    return nearest.groupBy("id", F.col("best.license").alias("license")).agg(F.max(-F.col("best.far")).alias("dice"))


def _passage_bigrams(passage: Column) -> Column:
    """Distinct word bigrams of a passage."""
    words = F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}_]+"), lambda word: word != "")
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                       F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)
