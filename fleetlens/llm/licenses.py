"""Find licence notices in texts with SQL functions alone.

Overlapping windows of word pairs are compared with the notices by MinHash
bands of one value each.  A short notice of m pairs inside a window of w pairs
has a similarity of at least m / w, so ``BANDS`` bands miss it with a
probability of (1 - m / w) ** BANDS: below 0.02 % for the shortest one.  Longer
notices are compared as a whole with windows somewhat longer than they are, so
that a copy is found whichever part of it is missing; its similarity is at
least 0.2, and the bands miss it with a probability below 0.0001 %.  What they
retrieve is verified by the exact share of the notice's pairs that the place
holds.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 16
STEP = 4
BANDS = 64

# Notices as projects print them; digits match any digits.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache": "Licensed under the Apache License, Version 2.0",
    "apache-header": "you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl": "This work is licensed under the GNU General Public License, version 3",
    "gpl-header": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mozilla": "This Source Code Form is subject to the terms of the Mozilla Public License",
}
# Whole licence texts, without the lines that name a holder.
NOTICES |= {f"{text.name.removesuffix('.txt')}-full": text.read_text("utf-8")
            for text in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda text: text.name)}


def word_pairs(text: Column) -> Column:
    """Hashes of every two neighbouring words, without case, signs and digits' values."""
    plain = F.regexp_replace(F.lower(text), r"\d", "0")
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.xxhash64(a, b)))[0]


def band_values(pairs: Column) -> Column:
    """One MinHash value per band: the hash nearest to the band's own number."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(pairs, lambda h: h.bitwiseXOR(F.xxhash64(band)))).alias("value")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] = NOTICES,
                  containment: float = 0.85) -> DataFrame:
    """The licence notices that each whole text holds.

    Returns one row per id and notice: ``id_col``, ``license``, ``places``
    (windows that hold it) and ``containment`` (the largest share of the
    notice's word pairs in one place).  Texts without notices, null texts and
    empty ones give no row; rows that repeat an id add up.  The place of a
    notice of up to ``WINDOW`` word pairs is ``4 * WINDOW`` pairs long, that of
    a longer one a quarter longer than the notice and ``3 * WINDOW`` pairs
    more.  ``notices`` must have two words or more each.
    """
    spark = docs.sparkSession
    length = F.size("notice")
    long = length > WINDOW
    step = F.when(long, F.ceil(length / 4).cast("int")).otherwise(STEP)
    place = F.when(long, length + step + 3 * WINDOW).otherwise(4 * WINDOW)
    # Without its last pairs a short notice fits a window wherever it begins.
    compared = F.when(long, F.col("notice")).otherwise(F.slice("notice", 1, WINDOW - STEP + 1))
    known = (spark.createDataFrame(list(notices.items()), "license string, notice string")
             .select("license", word_pairs(F.col("notice")).alias("notice"))
             .select("license", F.array_distinct("notice").alias("notice"), compared.alias("compared"), step.alias("step"),
                     place.alias("place"), F.when(long, place).otherwise(WINDOW).alias("width"))
             .withColumn("values", band_values(F.col("compared"))["value"]))
    texts = docs.select(F.col(id_col).alias("id"), word_pairs(F.coalesce(F.col(text_col), F.lit(""))).alias("pairs"))
    # No place can hold more of a notice than the whole text does.
    needed = F.size("notice") * containment
    near = texts.join(F.broadcast(known), (F.size("pairs") >= needed) & (F.size(F.array_intersect("pairs", "notice")) >= needed))
    # Only the place goes on with a window, not the whole text: `inline` keeps later filters from being moved before it.
    part = lambda size: F.slice("pairs", F.col("at"), F.col(size))
    places = (near.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("pairs"), F.col("step"))))
              .filter(F.arrays_overlap(part("width"), "compared"))
              .select("id", "license", "at", "notice", "values",
                      F.inline(F.array(F.struct(part("width").alias("window"), part("place").alias("place"))))))
    share = F.size(F.array_intersect("place", "notice")) / F.size("notice")
    return (places.filter(F.arrays_overlap(band_values(F.col("window"))["value"], "values"))
            .withColumn("share", share).filter(F.col("share") >= containment)
            .groupBy("id", "license").agg(F.count_distinct("at").alias("places"), F.max("share").alias("containment"))
            .withColumnRenamed("id", id_col))
