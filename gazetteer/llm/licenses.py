"""Find licence notices in documents.

A notice is known by the words of its template, whatever stands between them, so texts
that were wrapped, cut or edited a little still match. This is a set-similarity join:
a block of text matches if it contains at least a given share of a template's different
words. Words are ordered by how many documents hold them, rarest first, and three
filters leave few pairs to compare:

* prefix: a matching block and its template share one of the first words of each, since
  the others alone are too few;
* length: a block with fewer known words than a match needs cannot match;
* position: nor can one with too few words after the first shared word.

Each template meets blocks of twice its length that overlap by half, so that every
passage as long as the template lies within one block. Everything here is Spark SQL
expressions and joins.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.llm.decontamination import words_of as text_words
from gazetteer.operators.ordered import materialize

#: Names of licences whose mere mention is of interest, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: First sentences of common notices, with the licence and its version.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased. A null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _split(text: str) -> list[str]:
    """The same for a text that is not in a table."""
    return [word.decode() for word in text_words(text.encode())]


def _array(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def phrase_places(words: Column, phrase: list[str]) -> Column:
    """Numbers, from 0, of the words where the phrase begins."""
    def begins(i: Column) -> Column:
        found = F.lit(True)
        for k, word in enumerate(phrase):
            found = found & (F.get(words, i + k) == word)
        return found

    present = F.size(F.array_intersect(_array(phrase), words)) == len(set(phrase))
    return F.when(present, F.filter(F.sequence(F.lit(0), F.size(words) - 1), begins)).otherwise(F.array().cast("array<int>"))


def _all_places(phrases: Mapping[str, str]) -> Column:
    def labelled(own: list[str], label: str) -> Column:
        return F.transform(phrase_places(F.col("words"), own), lambda i: F.struct(i.alias("word"), F.lit(label).alias("label")))

    found = [labelled(own, label) for phrase, label in phrases.items() if (own := _split(phrase))]
    return F.array_sort(F.concat(F.array().cast("array<struct<word: int, label: string>>"), *found))


def _blocks(order: list[str], first: list[str], lengths: list[int]) -> Column:
    """For each template length, the text's blocks that hold one of the ``first`` words,
    with all their template words in order."""
    def of_length(length: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.greatest(F.floor(F.size("words") / length).cast("int") - 1, F.lit(0)))
        return F.transform(numbers, lambda i: F.struct(length.alias("length"), F.array_intersect(
            _array(order), F.slice("words", i * length + 1, 2 * length)).alias("own")))

    blocks = F.flatten(F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), of_length))
    return F.when(F.arrays_overlap("words", _array(first)), F.filter(
        blocks, lambda b: F.arrays_overlap(b["own"], _array(first))))


INDEX = "word string, place int, label string, length int, size int, needed int, words array<string>"


def _index(templates: list[tuple[str, list[str]]], order: list[str], share: float) -> list[tuple]:
    """A row of ``INDEX`` for every word by which a template is looked up: its place among
    the template's different words, how many words the template has, how many different
    ones, how many of them a match needs, and the words themselves."""
    out = []
    for label, words in templates:
        own = sorted(set(words), key=order.index)
        needed = math.ceil(share * len(own) - 1e-9)
        out += [(own[i], i, label, len(words), len(own), needed, own) for i in range(len(own) - needed + 1)]
    return out


def find_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Iterable[tuple[str, str]] = TEMPLATES, share: float = 0.9) -> DataFrame:
    """``doc_id, n_words, places, notices`` for each document.

    ``places`` has the ``word`` (from 0) and ``label`` of every place where the words of
    a phrase stand one after the other, in this order. ``notices`` has the ``label`` of
    every template of which some block of text contains at least ``share`` of the
    different words, with the greatest ``score`` (the share contained), ordered by label.

    ``documents`` has ``doc_id`` and ``text``; other columns are left alone. Null and
    empty texts have no words. Every row gets a row, repeated ones too.
    """
    rows = [(label, own) for label, text in templates if (own := _split(text))]
    known = sorted({w for _, own in rows for w in own})
    text = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    holders = text.select(F.explode(F.array_intersect(_array(known), F.col("words"))).alias("word")).groupBy("word").count()
    n = dict(map(tuple, holders.collect())) if known else {}
    order = sorted(known, key=lambda w: (n.get(w, 0), w))
    index = _index(rows, order, share)

    stored = materialize(text.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), _all_places(phrases).alias("places"),
        _blocks(order, sorted({r[0] for r in index}), sorted({r[3] for r in index})).alias("blocks"),
        F.monotonically_increasing_id().alias("row")))
    templates = documents.sparkSession.createDataFrame(index, INDEX)
    size = F.size("own")
    pairs = (stored.select("row", F.inline("blocks")).select("*", F.posexplode("own").alias("at", "word"))
             .join(F.broadcast(templates), ["length", "word"])
             .where((size >= F.col("needed")) & (F.col("at") <= size - F.col("needed")))
             .where(F.least(F.col("size") - F.col("place"), size - F.col("at")) >= F.col("needed"))
             .select("row", "label", "size", "needed", F.size(F.array_intersect("own", "words")).alias("shared")))
    notices = (pairs.where("shared >= needed").groupBy("row", "label").agg(F.max(F.col("shared") / F.col("size")).alias("score"))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "score"))).alias("notices")))
    nothing = F.array().cast("array<struct<label: string, score: double>>")
    return stored.join(notices, "row", "left").select("doc_id", "n_words", "places", F.coalesce("notices", nothing).alias("notices"))
