"""License scans: locate license notices in texts by votes of shared word windows on offset diagonals."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm.words import match_windows, phrase_windows, text_words

# Names that count wherever their words stand together.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Openings of common license notices and the usual one-line declarations.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation."),
    ("all-rights-reserved", "All rights reserved."),
]
# Whole licenses in license_texts, looked for passage by passage, so that a quoted part is found too.
LICENSE_TEXTS = {
    "mit": "mit", "apache-2.0": "apache", "gpl-2.0": "gpl", "gpl-3.0": "gpl", "bsd-3-clause": "bsd", "mpl-2.0": "mpl",
    "cc-by-sa-4.0": "cc-by-sa",
}
# Shorter sentences join the next one; headings and the like are too common to tell a license.
PASSAGE_WORDS = 12
WINDOW_WORDS = 5
# Diagonals this close belong to one occurrence with a few words added or left out.
DIAGONAL_GAP = 3
MIN_COVER = 0.8


def passages(text: str) -> list[str]:
    """The sentences and clauses of ``text``, each of at least :data:`PASSAGE_WORDS` words, without shorter paragraphs."""
    found = []
    for paragraph in re.split(r"\n\s*\n", text):
        parts = [""]
        for sentence in re.split(r"(?<=[.;])\s+", paragraph.strip()):
            if len(parts[-1].split()) >= PASSAGE_WORDS:
                parts.append("")
            parts[-1] = f"{parts[-1]} {sentence}".strip()
        if len(parts) > 1 and len(parts[-1].split()) < PASSAGE_WORDS:
            parts[-2:] = [" ".join(parts[-2:])]
        found += [p for p in parts if len(p.split()) >= PASSAGE_WORDS]
    return found


def license_passages() -> list[tuple[str, str]]:
    """Label and text of every passage of the whole licenses.

    What the Creative Commons text does not say of sharing alike stands in all licenses of that family: ``cc``.
    """
    found = []
    for name, label in LICENSE_TEXTS.items():
        for passage in passages(files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")):
            shared = label == "cc-by-sa" and not re.search("ShareAlike|BY-SA|Adapter's License", passage)
            found.append(("cc" if shared else label, passage))
    return found


def notice_table(spark: SparkSession, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """The notices to look for, as a table of ``label`` and ``text``; by default :data:`NOTICES` and the whole licenses."""
    return spark.createDataFrame(NOTICES + license_passages() if notices is None else notices, "label string, text string")


def scan_licenses(
    documents: DataFrame,
    notices: DataFrame,
    keep: list[str],
    names: dict[str, str] | None = None,
    min_cover: float = MIN_COVER,
) -> DataFrame:
    """One row per document with the license names and notices its text holds.

    Every window of :data:`WINDOW_WORDS` words is joined to the windows of ``notices`` (``label``, ``text``). A hit
    votes for the diagonal ``position in document - position in notice``; votes are counted per diagonal, diagonals
    at most :data:`DIAGONAL_GAP` apart are merged, and the merged span counts if the verified windows cover at least
    ``min_cover`` of the notice's words.

    Result: ``keep``, ``n_words``, ``places`` (starts of ``names``, an array of ``at`` and ``label``), ``spans``
    (``label``, ``first``, ``last`` word, ``cover``). Texts that are NULL or have no words have neither.
    """
    names = NAMES if names is None else names
    listed = notices.select("label", text_words(F.col("text")).alias("words"))
    listed = listed.withColumn("notice", F.xxhash64("label", "words")).withColumn("notice_words", F.size("words"))
    grams, sizes = phrase_windows(listed.dropDuplicates(["notice"]), WINDOW_WORDS, ["label", "notice", "notice_words"])
    place = F.struct("label", "notice", "notice_words", "start")
    grams = grams.groupBy("gram_hash", "gram", "size").agg(F.collect_set(place).alias("voted"))

    docs = documents.select(
        F.struct(*keep).alias("_doc"), F.monotonically_increasing_id().alias("_row"), text_words(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words").cast("long"))
    docs = docs.withColumn("places", _name_places(names))
    hits = match_windows(docs, grams, sizes, ["_row", "_doc", "n_words", "places"])

    votes = hits.withColumn("v", F.explode_outer("voted")).withColumn("diagonal", F.col("at") - F.col("v.start"))
    covered = F.struct(F.col("v.start").alias("from"), (F.col("v.start") + F.col("size")).alias("to"))
    lines = votes.groupBy("_row", F.col("v.notice").alias("notice"), "diagonal").agg(
        *(F.first(c).alias(c) for c in ("_doc", "n_words", "places")),
        F.first("v.label").alias("label"),
        F.first("v.notice_words").alias("notice_words"),
        F.min("at").alias("first"),
        F.max(F.col("at") + F.col("size") - 1).alias("last"),
        F.collect_set(F.when(F.col("at").isNotNull(), covered)).alias("parts"),
    )
    line = F.struct("diagonal", "first", "last", "parts")
    per_notice = lines.groupBy("_row", "notice").agg(
        *(F.first(c).alias(c) for c in ("_doc", "n_words", "places", "label", "notice_words")),
        F.array_sort(F.collect_list(F.when(F.col("notice").isNotNull(), line))).alias("lines"),
    )

    def merge(done: Column, x: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        near = (F.size(done) > 0) & (x["diagonal"] - last["diagonal"] <= DIAGONAL_GAP)
        both = F.struct(
            x["diagonal"].alias("diagonal"),
            F.least(last["first"], x["first"]).alias("first"),
            F.greatest(last["last"], x["last"]).alias("last"),
            F.array_union(last["parts"], x["parts"]).alias("parts"),
        )
        head = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(near, F.concat(head, F.array(both))).otherwise(F.concat(done, F.array(x)))

    bands = F.aggregate("lines", F.slice("lines", 1, 0), merge)

    def verified(band: Column) -> Column:
        words = F.flatten(F.transform(band["parts"], lambda p: F.sequence(p["from"], p["to"] - 1)))
        cover = F.size(F.array_distinct(words)) / F.col("notice_words")
        return F.struct(F.col("label").alias("label"), band["first"].alias("first"), band["last"].alias("last"), cover.alias("cover"))

    spans = F.filter(F.transform(bands, verified), lambda s: s["cover"] >= min_cover)
    found = per_notice.withColumn("spans", spans).groupBy("_row").agg(
        *(F.first(c).alias(c) for c in ("_doc", "n_words", "places")),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    )
    return found.select("_doc.*", "n_words", "places", "spans")


def _name_places(names: dict[str, str]) -> Column:
    """Every place where the words of a name stand together, as an array of ``at`` and ``label``."""
    none = F.expr("CAST(array() AS array<struct<at: int, label: string>>)")

    def places(name: str, label: str) -> Column:
        words = name.split()
        phrase = F.array(*map(F.lit, words))
        starts = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.slice("words", i, len(words)) == phrase)
        held = F.lit(True)
        for word in words:  # most texts lack one of the words and need no search
            held = held & F.array_contains("words", word)
        found = F.transform(starts, lambda i: F.struct((i - 1).alias("at"), F.lit(label).alias("label")))
        return F.when(held, found).otherwise(none)

    return F.concat(none, *(places(*x) for x in names.items()))
