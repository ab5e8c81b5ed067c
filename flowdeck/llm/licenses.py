"""License notices in documents, by diagonal voting.

Every run of three words in a document is joined to the places where the
same run stands in a license text.  Matches of one license text that lie on
one diagonal (document position minus template position) come from one
aligned stretch; words added or left out move the stretch to a neighbouring
diagonal.  Votes per diagonal are counted, neighbouring diagonals merged, and
a license is reported where the stretch covers enough of its text.

The join compares the words themselves besides their hash, so each vote is
verified.  Everything is DataFrame expressions; the templates are a fixed
table of a few hundred rows, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Runs of ASCII letters, digits and any character beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases that name a license wherever they stand.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Notices that count when most of their words stand in a document in order; "|" parts different wordings.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without limitation the rights to"
        " use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "apache-2": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met"
    ),
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation"
    ),
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "all-rights-reserved": "all rights reserved|all rights reserved no part of this publication may be reproduced",
}

#: Diagonals this far apart belong to one stretch.
DRIFT = 4
#: Share of a notice's word runs that must be found.
COVERAGE = 0.7


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case.

    ``lower`` also folds other letters.  Of those only the Kelvin sign would
    become an ASCII letter, so it is replaced by a letter that does not.
    """
    return F.regexp_extract_all(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å"))), F.lit(_WORD), F.lit(0))


def _runs(words_col: str, position: str) -> list[Column]:
    """One row for each place in an array of words: its position and the three words from there."""
    n = F.greatest(F.size(words_col), F.lit(1))
    zipped = F.arrays_zip(F.col(words_col).alias("a"), F.slice(words_col, 2, n).alias("b"), F.slice(words_col, 3, n).alias("c"))
    return [F.posexplode(zipped).alias(position, "run")]


def templates(spark: SparkSession) -> DataFrame:
    """Every three-word run of the phrases and notices, with its place."""
    rows = [("phrase", label, text) for label, text in PHRASES.items()] + [("notice", label, text) for label, wordings in NOTICES.items() for text in wordings.split("|")]
    texts = spark.createDataFrame(rows, "kind string, label string, text string").withColumn("words", words(F.col("text")))
    return (
        texts.select("kind", "label", (F.size("words") - 2).alias("runs"), *_runs("words", "at"))
        .where(F.col("run.c").isNotNull())
        .select("kind", "label", "runs", "at", F.xxhash64("run.a", "run.b", "run.c").alias("hash"), F.col("run").alias("template_run"))
    )


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of license text: ``id``, ``content`` (hash of the text), ``kind``,
    ``label``, ``first_word``, ``last_word`` (of its first and last matched run) and ``coverage``.

    A phrase is found only whole, a notice from ``COVERAGE`` on.  Null and
    empty texts have none.  Repeated rows share one set of stretches.
    """
    keys = ["id", "content", "kind", "label", "runs"]
    found = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), words(F.col(text_col)).alias("words"))
        .select("id", "content", *_runs("words", "position"))
        .where(F.col("run.c").isNotNull())
        .withColumn("hash", F.xxhash64("run.a", "run.b", "run.c"))
        .join(F.broadcast(templates(docs.sparkSession)), "hash")
        .where(F.col("run") == F.col("template_run"))
        .withColumn("diagonal", F.col("position") - F.col("at"))
    )
    votes = found.groupBy(*keys, "diagonal").agg(
        F.collect_set("at").alias("at"), F.min("position").alias("first_word"), F.max("position").alias("last_word")
    )
    whole = votes.where("kind = 'phrase' AND size(at) = runs").select("id", "content", "kind", "label", "first_word", "last_word", F.lit(1.0).alias("coverage"))

    along = Window.partitionBy(*keys).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT
    merged = (
        votes.where("kind = 'notice'")
        .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("new").over(along))
        .groupBy(*keys, "stretch")
        .agg(F.flatten(F.collect_list("at")).alias("at"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
        .withColumn("coverage", F.size(F.array_distinct("at")) / F.col("runs"))
        .where(F.col("coverage") >= COVERAGE)
    )
    return whole.unionByName(merged.select(*whole.columns))


def label_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_phrases``, ``first_word``,
    ``last_word`` (starts of the first and last phrase, null without one),
    ``phrase_labels``, ``labels`` (with those of notices; sorted, comma-joined,
    empty without any) and ``score`` (best coverage, 0 to 1).
    """
    is_phrase = F.col("kind") == "phrase"
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    per_doc = find_licenses(docs, id_col, text_col).groupBy("id", "content").agg(
        F.count(F.when(is_phrase, 1)).alias("n_phrases"),
        F.min(F.when(is_phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(is_phrase, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(is_phrase, F.col("label")))).alias("phrase_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    every = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    match = every["id"].eqNullSafe(per_doc["id"]) & (every["content"] == per_doc["content"])
    return every.join(per_doc, match, "left").select(
        every["id"], "n_words", F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"), "first_word", "last_word",
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
