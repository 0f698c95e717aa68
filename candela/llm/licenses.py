"""Licence texts inside documents, retrieved by MinHash and verified, with DataFrame functions alone."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import written

SHINGLE_WORDS = 5
# Bands of one coordinate each. A window is at most four times as long as a
# template it is made for, so one that holds 80 percent of the template has a
# Jaccard similarity of at least 0.19 to it: 48 bands miss 4 of 100,000.
BANDS = 48

# Opening or complete notices of common public licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files, to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "GPL permission": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                      "General Public License as published by the Free Software Foundation",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

# Full licence texts, one file each, and names.tsv with the names that notices call licences by.
TEXTS = Path(__file__).with_name("license_texts")
VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "made available")
LEADS = ("under", "under the", "under a", "under the terms of the")


def notices(spark: SparkSession) -> DataFrame:
    """``(template_id, text)`` of the built-in notices."""
    return spark.createDataFrame(list(NOTICES.items()), "template_id string, text string")


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(template_id, text, license)``: the notices, full texts and usual wordings of common licences."""
    found = [(name, text) for name, text in NOTICES.items()]
    found += [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    for line in (TEXTS / "names.tsv").read_text("utf-8").splitlines():
        license, name = line.split("\t")
        found += [(license, f"{verb} {lead} {name}") for verb in VERBS for lead in LEADS]
    rows = [(str(k), text, license) for k, (license, text) in enumerate(found)]
    return spark.createDataFrame(rows, "template_id string, text string, license string")


def licenses_held(docs: DataFrame, known: DataFrame) -> DataFrame:
    """:func:`license_matches` with the best match for each ``license`` of ``known``, named in ``template_id``."""
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("back"))).alias("best")
    matches = license_matches(docs, known).join(F.broadcast(known.select("template_id", "license")), "template_id")
    return matches.groupBy("doc_id", F.col("license").alias("template_id")).agg(best).select(
        "doc_id", "template_id", "best.containment", (-F.col("best.back")).alias("first_word"))


def _once(value: Column) -> Column:
    """``value`` as a row of its own, so that no later expression works it out again for each element."""
    return F.explode(F.array(value))


def _shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles``, the hashes of every five words in a row; shorter texts are left out."""
    plain = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    others = [c for c in texts.columns if c != "text"]
    split = texts.select(*others, _once(F.split(plain, " ")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    at = F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)
    run = lambda k: F.xxhash64(*(F.get("words", k + j) for j in range(SHINGLE_WORDS)))
    return split.select(*others, _once(F.transform(at, run)).alias("shingles"))


def _coordinates(shingles: str) -> Column:
    """The least of each of ``BANDS`` hashes over an array of shingles."""
    least = lambda k: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, k)))
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), least)


def license_matches(docs: DataFrame, templates: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, template_id, containment, first_word)``: the templates that documents hold.

    A template is held where a window of the text contains at least
    ``percent`` percent of its distinct five-word shingles; the fullest window
    is reported, then the first. Words are runs of letters and digits in lower
    case. Texts and templates that are null or under five words match nothing.
    Each template needs its own ``template_id``.

    Templates are classed by length, and each class has overlapping windows
    twice as long, so that every occurrence lies whole in one. Only windows
    that share a shingle with any template are built. They are looked up by
    their MinHash coordinates alone; shingles are fetched for the few windows
    that agree with a template in one.
    """
    shingled = _shingles(templates.select("template_id", "text"))
    span = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    known = written(shingled.withColumn("span", span).withColumn("shingles", F.array_distinct("shingles")), "templates")
    size = F.size("held.shingles")
    spans = known.select("span", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.collect_set("span").alias("spans"))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = _shingles(texts).select("doc_id", F.posexplode("shingles").alias("at", "shingle"))
    hits = placed.join(spans, "shingle").select("doc_id", "at", F.explode("spans").alias("span"))
    step = F.floor(F.col("at") / F.col("span"))
    starts = hits.select("doc_id", "span", F.explode(F.array(step, step - 1)).alias("step")).where("step >= 0").distinct()
    starts = written(starts.groupBy("doc_id").agg(F.collect_list(F.struct("span", "step")).alias("windows")), "windows")

    def windows(places: DataFrame) -> DataFrame:
        """The shingles of every window that ``places`` lists for a document."""
        cut = _shingles(texts.join(places, "doc_id")).select("doc_id", "shingles", F.explode("windows").alias("w"))
        first = (F.col("w.span") * F.col("w.step")).cast("int")
        return cut.select("doc_id", "w.*", _once(F.slice("shingles", first + 1, F.col("w.span") * 2)).alias("window"))

    banded = windows(starts).select("doc_id", "span", "step", F.posexplode(_coordinates("window")).alias("band", "least"))
    wanted = known.select("template_id", "span", F.posexplode(_coordinates("shingles")).alias("band", "least"))
    retrieved = written(banded.join(wanted, ["span", "band", "least"]).select("doc_id", "span", "step", "template_id").distinct(), "windows")
    again = retrieved.select("doc_id", "span", "step").distinct().groupBy("doc_id").agg(F.collect_list(F.struct("span", "step")).alias("windows"))
    pairs = retrieved.join(windows(again), ["doc_id", "span", "step"]).join(known.drop("span").alias("held"), "template_id")
    containment = F.size(F.array_intersect("held.shingles", "window")) / size
    found = pairs.select("doc_id", "template_id", containment.alias("containment"), (F.col("span") * F.col("step")).cast("int").alias("first_word"))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("back"))).alias("best")
    return found.where(F.col("containment") * 100 >= percent).groupBy("doc_id", "template_id").agg(best).select(
        "doc_id", "template_id", "best.containment", (-F.col("best.back")).alias("first_word"))
