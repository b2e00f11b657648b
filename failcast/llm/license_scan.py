"""Software and content licences in texts, found with DataFrame operations only.

Known licence notices are indexed by their rarest words: how rare a word is comes
from counting the documents that hold it. A text's licence words are looked up
in that index, and postings that agree on where the notice would start count
together. A label also needs the licence's key phrase, word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import stored

#: Labels that their phrase alone gives.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, key phrase and opening words of well-known licence notices.
NOTICES = (
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("apache", "apache license",
     "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("gpl", "gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license",
     "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "gnu affero general public license",
     "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software",
     "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0", "cc0 1 0", "to the extent possible under law the author has waived all copyright and related rights under cc0 1 0 universal"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by", "creative commons attribution 4 0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
)
#: Words of a notice that are indexed, share of their weight that must be found, and words by which parts of a notice may be shifted.
RARE_WORDS, LEAST_SHARE, SHIFT = 8, 0.6, 8

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def licence_words(text: Column) -> Column:
    """The text's words: runs of letters, digits and non-ASCII characters, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the known phrases and notices, counted over all ``docs``.

    The result is as small as the list of notices, whatever the corpus.
    """
    known = sorted({w for _, phrase, notice in NOTICES for w in f"{phrase} {notice}".split()} | set(" ".join(BASE_PHRASES).split()))
    found = F.array_intersect(F.array_append(licence_words(docs["text"]), ""), F.lit([*known, ""]))  # "" counts the documents
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) + 0.01 for w in known}


def postings(weights: dict[str, float]) -> list[tuple[str, str, str, int, float, int]]:
    """The index: word, kind (``phrase`` or ``notice``), what it belongs to, place there, weight, and words needed.

    Phrases are indexed whole, notices by their rarest words, of which the weights add up to 1.
    """
    rows = []
    for phrase in sorted({*BASE_PHRASES, *(p for _, p, _ in NOTICES)}):
        words = phrase.split()
        rows += [(w, "phrase", phrase, at, 0.0, len(words)) for at, w in enumerate(words)]
    for number, (_, _, notice) in enumerate(NOTICES):
        words = notice.split()
        rare = sorted(range(len(words)), key=lambda at: (-weights[words[at]], at))[:RARE_WORDS]
        total = sum(weights[words[at]] for at in rare)
        rows += [(words[at], "notice", str(number), at, weights[words[at]] / total, len(rare)) for at in rare]
    return rows


def find_licences(docs: DataFrame) -> DataFrame:
    """Where known phrases stand in each document and which notices it holds.

    Returns ``doc_id``, ``n_words``, ``phrases`` (array of ``phrase``, ``n``,
    ``first``, ``last``: how often it occurs and the smallest and largest word
    at which it starts) and ``notices`` (array of ``number`` in :data:`NOTICES` and
    ``share``, the best matching share of its rare words' weight). Every row gets a row; empty
    and NULL texts have no words. Other columns are ignored.

    A text is looked up only if it holds the rarest word of some phrase. What is found
    is spread by document, notice and start, so a text with very many licence words is no single group.
    """
    spark = docs.sparkSession
    weights = word_weights(docs)
    index = spark.createDataFrame(postings(weights), "word string, kind string, of string, place int, weight double, needed int")
    rarest = sorted({max(p.split(), key=weights.__getitem__) for p in {*BASE_PHRASES, *(p for _, p, _ in NOTICES)}})
    known = sorted({r[0] for r in postings(weights)})

    words = F.col("words")
    placed = F.filter(F.transform(words, lambda w, at: F.struct(at.alias("at"), w.alias("word"))), lambda x: x["word"].isin(known))
    nothing = F.array().cast("array<struct<at:int,word:string>>")
    scanned = docs.select("doc_id", licence_words(docs["text"]).alias("words")).select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.size(words).cast("long").alias("n_words"),
        F.when(F.arrays_overlap(words, F.lit(rarest)), placed).otherwise(nothing).alias("found"),
    )
    scanned = stored(scanned, "licence-words")
    hits = scanned.select("row_id", F.explode("found").alias("x")).select("row_id", "x.at", "x.word").join(F.broadcast(index), "word")
    start = F.col("at") - F.col("place")

    whole = hits.where("kind = 'phrase'").groupBy("row_id", "of", "needed", start.alias("start")).agg(F.count("*").alias("n")).where("n = needed")
    phrases = whole.groupBy("row_id", "of").agg(F.count("*").alias("n"), F.min("start").alias("first"), F.max("start").alias("last"))

    # Starts that differ by a few words still agree: they fall into one of two overlapping bands.
    bands = F.explode(F.array(F.floor(start / (2 * SHIFT)) * 2, F.floor((start + SHIFT) / (2 * SHIFT)) * 2 + 1))
    notices = (
        hits.where("kind = 'notice'").select("row_id", "of", "place", "weight", bands.alias("band")).distinct()
        .groupBy("row_id", "of", "band").agg(F.sum("weight").alias("share")).groupBy("row_id", "of").agg(F.max("share").alias("share"))
    )
    both = phrases.select("row_id", F.struct(F.col("of").alias("phrase"), "n", "first", "last").alias("phrase")).unionByName(
        notices.select("row_id", F.struct(F.col("of").cast("int").alias("number"), "share").alias("notice")), allowMissingColumns=True
    )
    # At most one entry for each known phrase and notice.
    per_text = both.groupBy("row_id").agg(F.collect_list("phrase").alias("phrases"), F.collect_list("notice").alias("notices"))
    return scanned.drop("found").join(per_text, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("phrases", F.array()).alias("phrases"), F.coalesce("notices", F.array()).alias("notices")
    )


def label_licences(docs: DataFrame) -> DataFrame:
    """The licences that each document names or quotes.

    Returns ``doc_id``, ``n_words``, ``n_base``, ``first_word`` and
    ``last_word`` (how often the phrases of :data:`BASE_PHRASES` occur, and their smallest and largest
    start; NULL without any), ``base_labels``, ``labels`` (also those of notices with their key phrase;
    both sorted and joined by commas) and ``score``: 0 without a label, at least 0.5 with one,
    and 1 where all rare words of its notice stand in place.
    """
    found = find_licences(docs)
    base = F.filter("phrases", lambda p: p["phrase"].isin(*BASE_PHRASES))
    label_of = F.create_map(*(F.lit(x) for pair in BASE_PHRASES.items() for x in pair))
    base_labels = F.transform("base", lambda p: label_of[p["phrase"]])
    # Each notice whose key phrase the text has, with its label and share.
    key, label = (F.lit([n[i] for n in NOTICES]) for i in (1, 0))
    named = F.transform(
        F.filter("notices", lambda n: F.exists("phrases", lambda p: p["phrase"] == key[n["number"]])),
        lambda n: F.struct(label[n["number"]].alias("label"), n["share"].alias("share")),
    )
    quoted = F.transform(F.filter("named", lambda n: n["share"] >= LEAST_SHARE), lambda n: n["label"])
    best = F.coalesce(F.array_max(F.transform(F.filter("named", lambda n: F.array_contains("all_labels", n["label"])), lambda n: n["share"])), F.lit(0.0))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    out = found.withColumn("base", base).withColumn("base_labels", base_labels).withColumn("named", named)
    out = out.withColumn("all_labels", F.concat("base_labels", quoted))
    return out.select(
        "doc_id", "n_words",
        F.aggregate("base", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("base", lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda p: p["last"])).cast("long").alias("last_word"),
        listed(F.col("base_labels")).alias("base_labels"), listed(F.col("all_labels")).alias("labels"),
        F.when(F.size("all_labels") > 0, F.least(0.5 + best / 2, F.lit(1.0))).otherwise(0.0).alias("score"),
    )
