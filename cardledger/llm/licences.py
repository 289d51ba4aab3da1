"""Finds licence notices in documents and names their family.

A sparse logistic regression over word n-grams classifies every paragraph. It
is trained on known notices, with words left out at random, and on all
ordinary paragraphs as the class ``unknown``. How far a family must lead before
it counts is calibrated on all ordinary paragraphs, too. If the paragraph names a
licence, that name overrules the predicted family, the longest name first. A
family stands only if the paragraph also holds most of the words of one of its
notices. A paragraph is a line, or two lines if a notice wraps.
Training and scoring use DataFrame functions and Spark's own regression only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.skew import materialize

#: Short notices by which works name their licence, by family.
NOTICES = [
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache", "This product is released under the Apache License 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("GPL", "You should have received a copy of the GNU General Public License along with this program"),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL", "This library is free software under the terms of the GNU Lesser General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Released under the BSD 3-Clause License"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL", "Licensed under the Mozilla Public License 2.0"),
    ("CC BY", "Licensed under CC BY 4.0"),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC BY-SA", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC BY-NC", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC BY-ND", "Licensed under CC BY-ND 4.0"),
    ("CC BY-ND", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC BY-NC-SA", "Licensed under CC BY-NC-SA 4.0"),
    ("CC BY-NC-SA", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC BY-NC-ND", "Licensed under CC BY-NC-ND 4.0"),
    ("CC BY-NC-ND", "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("CC0", "Released under CC0 1.0 Universal"),
    ("CC0", "Dedicated to the public domain under the Creative Commons Zero licence"),
    ("AGPL", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("EPL", "Licensed under the Eclipse Public License 2.0"),
    ("EPL", "This program is made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
]
#: Names of licences as lower-case words.
NAMES = [
    ("Apache", "apache license"), ("MIT", "mit license"), ("GPL", "gnu general public license"), ("LGPL", "gnu lesser general public license"),
    ("AGPL", "gnu affero general public license"), ("MPL", "mozilla public license"), ("EPL", "eclipse public license"), ("ISC", "isc license"),
    ("CC BY", "cc by"), ("CC BY", "creative commons attribution"),
    ("CC BY-SA", "cc by sa"), ("CC BY-SA", "creative commons attribution sharealike"),
    ("CC BY-ND", "cc by nd"), ("CC BY-ND", "creative commons attribution noderivatives"),
    ("CC BY-NC", "cc by nc"), ("CC BY-NC", "creative commons attribution noncommercial"),
    ("CC BY-NC-SA", "cc by nc sa"), ("CC BY-NC-SA", "creative commons attribution noncommercial sharealike"),
    ("CC BY-NC-ND", "cc by nc nd"), ("CC BY-NC-ND", "creative commons attribution noncommercial noderivatives"),
]
UNKNOWN = "unknown"
#: Variants of each notice to train on, each without a sixth of its words.
VARIANTS = 24
#: All ordinary paragraphs together weigh as much as this many rows, so that they don't drown the notices.
ORDINARY_WEIGHT = 4000
#: Share of ordinary paragraphs that must stay unknown.
STAYS_UNKNOWN = 0.995
#: Share of a notice's words that a paragraph must hold to confirm its family.
CONFIRMED = 0.75
#: A line hints at a notice that goes on in the next line if its n-grams raise a family's log-odds by this much.
HINT = 1.0


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def once(value: Column) -> Column:
    """The value itself, as a generated column: the optimizer doesn't copy its expression to where it is used."""
    return F.explode(F.array(value))


def grams(tokens: Column) -> Column:
    """Distinct words and pairs of neighbouring words."""
    after = F.slice(tokens, F.lit(2), F.size(tokens))
    pairs = F.filter(F.zip_with(tokens, after, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    return F.array_distinct(F.concat(tokens, pairs))


def known_grams(tokens: Column, known: list[str]) -> Column:
    """Those of ``grams`` that are in ``known``. Only the words that begin a known pair are paired."""
    pairs = [g for g in known if " " in g]
    heads = sorted({g.split(" ")[0] for g in pairs})
    after = F.slice(tokens, F.lit(2), F.size(tokens))
    paired = F.zip_with(tokens, after, lambda a, b: F.when(a.isin(heads), F.concat(a, F.lit(" "), b)))
    singles = F.filter(tokens, lambda w: w.isin([g for g in known if " " not in g]))
    return F.array_distinct(F.concat(singles, F.filter(paired, lambda p: p.isin(pairs))))


def paragraphs(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, line_no, text`` for every line that isn't blank."""
    lines = documents.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "text"))
    return lines.where(F.trim("text") != "")


@dataclass
class LicenceModel:
    """Weighted n-grams for each family and how far it must lead the unknown class."""

    grams: list[str]
    families: list[str]
    weights: list[list[float]]  #: by family, in the order of ``grams``, relative to the unknown class
    intercepts: list[float]
    lead: float = 0.0

    def scores(self, hits: Column) -> Column:
        """For each family its score, from the places of a paragraph's n-grams in the model's."""
        def score(own: list[float], intercept: float) -> Column:
            table = F.array(*map(F.lit, own)) if own else F.array().cast("array<double>")
            return F.aggregate(hits, F.lit(float(intercept)), lambda total, at: total + F.element_at(table, at.cast("int")))

        return F.array(*(
            F.struct(score(own, intercept).alias("score"), F.lit(family).alias("family"))
            for family, own, intercept in zip(self.families, self.weights, self.intercepts)
        ))

    def highest(self, hits: Column) -> Column:
        """A score that no family exceeds, from one pass over the places."""
        most = F.array(*(F.lit(max(0.0, *own)) for own in zip(*self.weights))) if self.grams else F.array().cast("array<double>")
        # The small term keeps rounding from ruling out a score that is just high enough.
        return F.aggregate(hits, F.lit(max(self.intercepts, default=0.0) + 1e-6), lambda total, at: total + F.element_at(most, at.cast("int")))

    def hits(self, own: Column) -> Column:
        """The places of a paragraph's n-grams among those of the model."""
        known = F.array(*map(F.lit, self.grams)) if self.grams else F.array().cast("array<string>")
        return F.transform(F.filter(own, lambda g: g.isin(self.grams)), lambda g: F.array_position(known, g))


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, family, text) for i, (family, text) in enumerate(NOTICES)], "notice int, family string, text string")


def train(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """A model from the known notices and all ordinary paragraphs of these documents."""
    spark = documents.sparkSession
    variant = F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant")
    known = notices(spark).select("notice", "family", words(F.col("text")).alias("words"), variant)
    kept = F.filter("words", lambda w, i: (F.pmod(F.xxhash64("notice", "variant", i), 6) > 0) | (F.col("variant") == 0))
    known = known.withColumn("words", once(kept)).select("family", grams(F.col("words")).alias("grams"))
    vocabulary = sorted(r[0] for r in known.select(F.explode("grams")).distinct().collect())
    counts = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    counts.setBinary(True)
    # Paragraphs with the same n-grams of notices are one row that weighs as much as all of them.
    own = F.array_sort(known_grams(F.col("words"), vocabulary))
    ordinary = (
        paragraphs(documents, id_col, text_col).where(~F.lower("text").rlike("licen[cs]e|copyright"))
        .select(once(words(F.col("text"))).alias("words")).select(once(own).alias("grams"))
        .groupBy("grams").agg(F.count("*").alias("paragraphs")).withColumn("family", F.lit(UNKNOWN))
    )
    # Written once: the regression and the calibration read them.
    ordinary = materialize(counts.transform(ordinary).drop("grams"), "ordinary-paragraphs")
    total = ordinary.agg(F.sum("paragraphs")).first()[0] or 0
    weight = F.col("paragraphs") * min(1.0, ORDINARY_WEIGHT / max(1, total))
    notice_rows = counts.transform(known).drop("grams").withColumn("weight", F.lit(1.0)).coalesce(1)
    rows = notice_rows.unionByName(ordinary.select("family", "features", weight.alias("weight")))
    labels = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    regression = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=0.001, maxIter=60, standardization=False, weightCol="weight")
    fitted = regression.fit(labels.transform(rows))
    matrix, intercepts, names = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray(), labels.labels
    if UNKNOWN in names:
        base = names.index(UNKNOWN)
        matrix, intercepts = matrix - matrix[base], intercepts - intercepts[base]
    used = [i for i in range(len(vocabulary)) if abs(matrix[:, i]).max() > 1e-6]
    families_at = [i for i, name in enumerate(names) if name != UNKNOWN]
    model = LicenceModel(
        [vocabulary[i] for i in used], [names[f] for f in families_at],
        [[float(matrix[f, i]) for i in used] for f in families_at], [float(intercepts[f]) for f in families_at],
    )
    if UNKNOWN in names:
        raw = fitted.transform(ordinary).select("paragraphs", once(vector_to_array("rawPrediction")).alias("raw"))
        # No lead is below 0. Rounded ones are few, so one window counts along them.
        lead = F.round(F.greatest(*(F.col("raw")[f] for f in [base, *families_at])) - F.col("raw")[base], 4)
        leads = raw.groupBy(lead.alias("lead")).agg(F.sum("paragraphs").alias("paragraphs"))
        up_to = leads.select("lead", F.sum("paragraphs").over(Window.orderBy("lead")).alias("up_to"))
        model.lead = up_to.where(F.col("up_to") >= total * STAYS_UNKNOWN).agg(F.min("lead")).first()[0]
    return model


def named_family(tokens: Column) -> Column:
    """The family of the longest licence name among these words, or null."""
    text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
    longest = sorted(NAMES, key=lambda name: -len(name[1]))
    return F.coalesce(*(F.when(F.contains(text, F.lit(f" {name} ")), family) for family, name in longest))


def confirmed(candidates: DataFrame) -> DataFrame:
    """Those of ``words, best, ...`` that hold most words of a notice of their family, with ``family, overlap``."""
    family = candidates.withColumn("family", once(F.coalesce(named_family(F.col("words")), F.col("best.family"))))
    overlap = F.array_max(F.array(*(
        F.when(F.col("family") == family, F.size(F.array_intersect("words", known)) / F.size(known))
        for family, known in ((f, F.array_distinct(words(F.lit(text)))) for f, text in NOTICES)
    )))
    return family.withColumn("overlap", overlap).where(F.col("overlap") >= CONFIRMED)


def licence_notices(documents: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, line_no, family, probability, overlap`` for every licence notice, on one line or wrapped over two.

    ``line_no`` is the notice's first line, counted from 0; ``probability`` is
    that of a licence against the unknown class, after calibration; ``overlap``
    is the share of the closest notice's words that the lines hold. Two lines
    are read together only if neither is a notice by itself and the first hints
    at a licence. Null and empty
    texts have no notices. Repeated rows give repeated notices.
    """
    lines = F.split(F.col(text_col), "\n")
    after = F.zip_with(lines, F.slice(lines, F.lit(2), F.size(lines)), lambda line, following: F.struct(line.alias("text"), following.alias("following")))
    split = documents.select(F.col(id_col).alias("id"), F.posexplode(after).alias("line_no", "line")).where(F.trim("line.text") != "")
    own = split.select("id", "line_no", "line.following", once(words(F.col("line.text"))).alias("words"))
    hint = F.lit(max(model.intercepts, default=0.0) + HINT)
    hits = own.select("*", once(model.hits(known_grams(F.col("words"), model.grams))).alias("hits")).where(F.size("hits") > 0)
    hits = hits.select("*", once(model.highest(F.col("hits"))).alias("highest")).where(F.col("highest") >= F.least(F.lit(model.lead), hint))
    scored = hits.select("*", once(F.array_max(model.scores(F.col("hits")))).alias("best"))
    # The line by itself, and with the line after it if that isn't blank.
    joined = F.when((F.col("best.score") >= hint) & (F.trim("following") != ""), F.concat("words", words(F.col("following"))))
    alone = F.when(F.col("best.score") > model.lead, F.col("words"))
    both = (
        scored.where((F.col("best.score") > model.lead) | (F.col("best.score") >= hint))
        .select("id", "line_no", F.posexplode(F.array(alone, joined)).alias("wrapped", "words")).where(F.col("words").isNotNull())
        .select("*", once(model.hits(known_grams(F.col("words"), model.grams))).alias("hits"))
        .select("*", once(F.array_max(model.scores(F.col("hits")))).alias("best")).where(F.col("best.score") > model.lead)
    )
    found = confirmed(both)
    # Only notices are compared with their neighbours, so little is shuffled.
    near = Window.partitionBy("id").orderBy("line_no").rangeBetween(0, 1)
    return (
        found.withColumn("single", F.min("wrapped").over(near) == 0).where((F.col("wrapped") == 0) | ~F.col("single"))
        .select("id", "line_no", "family", (1 / (1 + F.exp(model.lead - F.col("best.score")))).alias("probability"), "overlap")
    )
